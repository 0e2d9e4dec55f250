"""Exact ranks, samples and stratified splits."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from activetext.operators import ordering
from activetext.plans import relational_jobs, tables


def test_rank_rows_is_a_permutation(spark):
    # Made-up rows with repeated keys spread over several partitions.
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), "id").repartition(7)
    ranked = ordering.rank_rows(df, [F.col("k"), F.col("id")], num_partitions=5).collect()
    ranks = sorted(r[ordering.RANK] for r in ranked)
    assert ranks == list(range(1, 5001))
    by_rank = sorted(ranked, key=lambda r: r[ordering.RANK])
    assert [(r.k, r.id) for r in by_rank] == sorted((r.k, r.id) for r in ranked)


def test_take_first_both_strategies_agree(spark):
    df = spark.range(0, 3000).select(((F.col("id") * 7919) % 3001).alias("v"), "id")
    small = ordering.take_first(df, 100, [F.col("v")]).collect()
    ranked = ordering.take_first(df, 100, [F.col("v")], limit_threshold=10).collect()
    assert sorted(r.v for r in small) == sorted(r.v for r in ranked) == sorted(r.v for r in df.collect())[:100]


def test_init_rest_split(spark, sf01):
    out = relational_jobs.init_rest_split(spark, sf01, n=1000).collect()
    init = [r.id for r in out if r.split == "init"]
    rest = [r.id for r in out if r.split == "rest"]
    assert len(init) == 1000 and len(out) == tables.posts(spark, sf01).count()
    assert max(init) <= min(rest)


def test_sample_exact_size_repeatable_and_sub_bag(spark, sf01):
    posts = tables.posts(spark, sf01)
    a = relational_jobs.sample_posts(spark, sf01, n=500, seed=3).collect()
    b = relational_jobs.sample_posts(spark, sf01, n=500, seed=3).collect()
    assert len(a) == 500 and Counter(a) == Counter(b)
    assert not Counter(a) - Counter(posts.collect())
    with pytest.raises(ValueError):
        ordering.sample_exact(posts, posts.count() + 1, 1)


def test_stratified_split_sizes(spark, sf01):
    out = relational_jobs.stratified_split(spark, sf01).collect()
    n = len(out)
    val = [r for r in out if r.part == "validation"]
    assert len(val) == math.ceil(0.1 * n)
    per_class = Counter(r.target for r in out)
    val_class = Counter(r.target for r in val)
    for c, k in per_class.items():
        assert abs(val_class[c] - 0.1 * k) <= 1


def test_stratified_split3_sizes(spark, sf01):
    out = relational_jobs.stratified_split3(spark, sf01, val=0.1, test=0.2).collect()
    n = len(out)
    held = [r for r in out if r.part != "train"]
    assert len(held) == math.ceil((0.1 + 0.2) * n)
    test = [r for r in held if r.part == "test"]
    assert len(test) == math.ceil((0.2 / (0.1 + 0.2)) * len(held))


def test_allocate_within_one():
    counts = {0: 5330, 4: 6170}
    quota = ordering.allocate(counts, 0.1)
    assert sum(quota.values()) == math.ceil(0.1 * 11500)
    assert all(abs(quota[c] - 0.1 * counts[c]) <= 1 for c in counts)


def test_seed_decides_whatever_the_partitions(spark, sf01):
    posts = tables.posts(spark, sf01)
    few, many = posts.coalesce(1), posts.repartition(13, "user")
    samples = [Counter(ordering.sample_exact(df, 300, 5).collect()) for df in (few, many)]
    assert samples[0] == samples[1]
    splits = [Counter(ordering.stratified_split3(df).collect()) for df in (few, many)]
    assert splits[0] == splits[1]


def test_first_n_flag_with_ties_and_nulls(spark):
    keys = [None, None, 1, 2, 2, 2, 3, 9]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k int, row int").repartition(3)
    for n in (0, 1, 2, 3, 4, 6, 8, 20):
        rows = ordering.first_n_flag(df, n, "k", "in", "out").collect()
        assert sorted(r.row for r in rows) == list(range(len(keys)))
        chosen = sorted((r.k is not None, r.k or 0) for r in rows if r.split == "in")
        assert chosen == [(k is not None, k or 0) for k in keys[:n]]
    assert {r.split for r in ordering.first_n_flag(df.limit(0), 3, "k", "in", "out").collect()} == set()


def test_copies_are_drawn_on_their_own(spark):
    # Made-up table in which every row occurs twenty times.
    df = spark.range(0, 2000).select((F.col("id") % 100).cast("int").alias("v"), F.lit(1).alias("target"))
    drawn = Counter(r.v for r in ordering.sample_exact(df, 1000, 3).collect())
    assert sum(drawn.values()) == 1000 and all(0 < k < 20 for k in drawn.values())
    part = Counter((r.v, r.part) for r in ordering.stratified_split(df, fraction=0.5).collect())
    assert all(0 < part[v, "train"] < 20 and part[v, "train"] + part[v, "validation"] == 20 for v in range(100))
