"""Exact ordered selections without funnelling rows through one task.

``rank_rows`` numbers all rows 1..N in a given order the way a distributed
sort does it: range-partition on the order, sort inside each partition, count
the rows of each partition (one small number per partition reaches the
driver) and add the running offset of the partition to each row's position.
The positioned rows are checkpointed first, so the counts and the positions
come from one materialisation even if executors are lost.

Everything built on it (first N by id, exact-size random samples, stratified
splits) is exact at any size; only the per-partition counts and the per-class
counts of a stratified split are collected.

``take_first`` returns only the first n rows: Spark's top-k for n up to
``TOP_N_LIMIT``, above that the ranking.

Random choices follow a hash of the seed and the row's values.  Equal rows are
counted and their copies numbered, and the number is hashed too, so each copy
is drawn on its own and yet the same seed gives the same rows on any cluster.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from activetext.session import shared_dir

TOP_N_LIMIT = 100_000
RANK = "_rank"
_PID = "_pid"
_POS = "_pos"
_TIE = "_tie"
_TIE_SEED = 17
_POS_BITS = 33  # monotonically_increasing_id = partition << 33 | position


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def rank_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    num_partitions: int | None = None,
    rank_col: str = RANK,
) -> DataFrame:
    """Add ``rank_col`` = 1-based position of each row in ``order``.

    Rows equal in the order get consecutive ranks in an unspecified order: a
    random tie-break is appended, so a key shared by a large share of the
    rows is spread over several range partitions instead of landing in one.
    """
    spark = df.sparkSession
    shared_dir(spark)
    parts = _partitions(df, num_partitions)
    full_order = [*order, F.col(_TIE)]
    positioned = (
        df.withColumn(_TIE, F.rand(_TIE_SEED))
        .repartitionByRange(parts, *full_order)
        .sortWithinPartitions(*full_order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
        .drop(_TIE)
        .checkpoint(eager=True)
    )
    counts = {r[_PID]: r["count"] for r in positioned.groupBy(_PID).count().collect()}
    offsets, running = [], 0
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(pid, 0)
    offset_of = F.array(*[F.lit(o).cast("bigint") for o in offsets]) if offsets else F.array().cast("array<bigint>")
    local = F.col(_POS) - F.shiftleft(F.col(_PID).cast("bigint"), _POS_BITS)
    rank = F.element_at(offset_of, F.col(_PID) + 1) + local + 1
    return positioned.withColumn(rank_col, rank).drop(_PID, _POS)


def take_first(df: DataFrame, n: int, order: Sequence[Column | str], limit_threshold: int = TOP_N_LIMIT) -> DataFrame:
    """The first n rows in ``order`` (all rows when fewer)."""
    if n > limit_threshold:
        return rank_rows(df, order).filter(F.col(RANK) <= n).drop(RANK)
    return df.orderBy(*order).limit(n)


def _plain_columns(df: DataFrame) -> list[str]:
    """Columns of simple types; arrays and vectors are made from them and tell no rows apart."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, AtomicType)]


def _row_hash(df: DataFrame, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *[x for c in _plain_columns(df) for x in (F.col(c), F.col(c).isNull())])


def with_random_key(df: DataFrame, seed: int, key: str = "_r") -> DataFrame:
    """``df`` with a random sort key, the same for any layout of the rows, and different for copies of a row."""
    plain = _plain_columns(df)
    others = [F.first(c).alias(c) for c in df.columns if c not in plain]
    counted = df.groupBy(*plain).agg(F.count("*").alias("_copies"), *others)
    numbered = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "_copies")))
    return numbered.withColumn(key, F.xxhash64(_row_hash(df, seed), "_copy")).select(*df.columns, key)


def sample_exact(df: DataFrame, n: int, seed: int, total: int | None = None) -> DataFrame:
    """Exactly n rows drawn uniformly without replacement.

    Fails when n exceeds the number of rows.  Repeated rows are separate rows.  Only two
    hashes of each row are shuffled to draw the sample; its rows are then read in one more pass.
    """
    total = df.count() if total is None else total
    if n > total:
        raise ValueError(f"cannot sample {n} rows from {total}")
    ids = ["_h1", "_h2"]
    hashed = df.withColumns({h: _row_hash(df, seed + k) for k, h in enumerate(ids)})
    drawn = take_first(with_random_key(hashed.select(*ids), seed), n, ["_r", *ids])
    drawn = drawn.groupBy(*ids).agg(F.count("*").alias("_drawn"))
    rows = hashed.join(drawn, ids).dropDuplicates(ids)
    return rows.withColumn("_drawn", F.explode(F.sequence(F.lit(1).cast("bigint"), "_drawn"))).select(*df.columns)


def allocate(counts: dict, fraction: float, total: int | None = None) -> dict:
    """Split ceil(fraction * N) over the classes, each within 1 of its share.

    Every class first gets floor(fraction * n_c); the rest goes one by one to
    the classes with the largest remainders (ties by class value).  The
    arithmetic is plain floating point, as in common split utilities.
    """
    n = sum(counts.values()) if total is None else total
    want = min(n, math.ceil(fraction * n))
    base = {c: min(k, math.floor(fraction * k)) for c, k in counts.items()}
    left = want - sum(base.values())
    order = sorted(counts, key=lambda c: (-(fraction * counts[c] - base[c]), str(c)))
    i = 0
    while left > 0 and order:
        c = order[i % len(order)]
        if base[c] < counts[c]:
            base[c] += 1
            left -= 1
        i += 1
    return base


def stratified_ranks(df: DataFrame, by: str, seed: int) -> tuple[DataFrame, dict]:
    """Random rank of each row within its class, plus the class sizes."""
    ranked = rank_rows(with_random_key(df, seed), [F.col(by).asc_nulls_last(), F.col("_r")])
    sizes = {r[by]: r["count"] for r in ranked.groupBy(by).count().collect()}
    starts, running = {}, 0
    for cls in sorted(sizes, key=lambda c: (c is None, c)):
        starts[cls] = running
        running += sizes[cls]
    start_col = _lookup(by, starts)
    return ranked.withColumn("_class_rank", F.col(RANK) - start_col).drop(RANK, "_r"), sizes


def _lookup(by: str, mapping: dict) -> Column:
    expr = None
    for key, value in mapping.items():
        cond = F.col(by).isNull() if key is None else F.col(by) == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr if expr is not None else F.lit(0)


def stratified_split(
    df: DataFrame, by: str = "target", fraction: float = 0.1, seed: int = 7
) -> DataFrame:
    """Add ``part``: 'validation' for a stratified random fraction, else 'train'."""
    ranked, sizes = stratified_ranks(df, by, seed)
    quota = allocate(sizes, fraction)
    part = F.when(F.col("_class_rank") <= _lookup(by, quota), "validation").otherwise("train")
    return ranked.withColumn("part", part).drop("_class_rank")


def stratified_split3(
    df: DataFrame, by: str = "target", val: float = 0.1, test: float = 0.1, seed: int = 7
) -> DataFrame:
    """Add ``part``: 'train', 'validation' or 'test', stratified at both steps.

    First ceil((val + test) * N) rows are held out per class; the held-out
    part is then split again with fraction test / (val + test) into test and
    validation.  Both steps use the same random order within a class, which
    keeps each step a uniform choice.
    """
    ranked, sizes = stratified_ranks(df, by, seed)
    held = allocate(sizes, val + test)
    tests = allocate(held, test / (val + test)) if val + test > 0 else {c: 0 for c in held}
    rank = F.col("_class_rank")
    part = (
        F.when(rank <= _lookup(by, tests), "test")
        .when(rank <= _lookup(by, held), "validation")
        .otherwise("train")
    )
    return ranked.withColumn("part", part).drop("_class_rank")


def first_n_flag(df: DataFrame, n: int, key: str, inside: str, outside: str) -> DataFrame:
    """Add ``split``: ``inside`` for the n rows of smallest ``key`` (nulls first), else ``outside``.

    Only the keys are ordered, to find the n-th.  Rows on either side of it are marked as they
    are read; of the rows that share it, as many as still fit are drawn when not all do.
    """
    value = F.col(key)
    first = take_first(df.select(key), n, [value.asc()]) if n > 0 else df.select(key).limit(0)
    last = first.groupBy(key).count().orderBy(value.desc()).first()
    if last is None:
        return df.withColumn("split", F.lit(outside))
    before = F.lit(False) if last[key] is None else value.isNull() | (value < last[key])
    shares = value.eqNullSafe(F.lit(last[key]))
    tied = df.filter(shares)
    if tied.count() == last["count"]:
        return df.withColumn("split", F.when(before | shares, inside).otherwise(outside))
    tied = rank_rows(tied, []).withColumn("split", F.when(F.col(RANK) <= last["count"], inside).otherwise(outside))
    others = df.filter(~shares).withColumn("split", F.when(before, inside).otherwise(outside))
    return others.unionByName(tied.drop(RANK))
