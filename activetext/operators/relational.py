"""Relational steps of the labelling workflow: label lookup joins, checks.

All are plain DataFrame joins and aggregates; Spark picks the join strategy
(adaptive execution turns a small side into a broadcast at run time and splits
skewed partitions), and aggregates combine map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activetext.sources.schemas import LABEL_COLUMNS, POST_COLUMNS

LABEL_KEYS = ("id", "user")


def annotate(pool: DataFrame, labels: DataFrame, keys=LABEL_KEYS) -> DataFrame:
    """Label pool posts from the lookup by exact (id, user).

    Returns the distinct labelled posts; an (id, user) with two different
    labels yields two rows, unmatched rows on either side yield nothing.
    """
    joined = labels.select(*LABEL_COLUMNS).join(pool, list(keys), "inner")
    return joined.select(*POST_COLUMNS).dropDuplicates()


def annotate_one_per_key(pool: DataFrame, labels: DataFrame, keys=LABEL_KEYS) -> DataFrame:
    """One labelled row per (id, user): the joined row with the smallest label.

    ``min_by`` keeps the survivor fixed and, unlike a window, pre-aggregates
    before the shuffle, so a key repeated many times costs no single task.
    """
    joined = labels.select(*LABEL_COLUMNS).join(pool, list(keys), "inner")
    rest = [c for c in POST_COLUMNS if c not in keys]
    pick = F.struct(*rest)
    order = F.struct("target", F.coalesce("text", F.lit("")), F.coalesce("date", F.lit("")))
    return (
        joined.groupBy(*keys)
        .agg(F.min_by(pick, order).alias("r"))
        .select("r.target", *keys, "r.date", "r.flag", "r.text")
        .select(*POST_COLUMNS)
    )


def annotate_count(pool: DataFrame, labels: DataFrame, keys=LABEL_KEYS) -> DataFrame:
    """Number of joined row pairs before any deduplication.

    Counts are taken per key on each side first, so the pairs are multiplied
    out arithmetically instead of being materialised.
    """
    left = labels.groupBy(*keys).agg(F.count(F.lit(1)).alias("nl"))
    right = pool.groupBy(*keys).agg(F.count(F.lit(1)).alias("nr"))
    pairs = left.join(right, list(keys), "inner")
    return pairs.agg(F.coalesce(F.sum(F.col("nl") * F.col("nr")), F.lit(0)).cast("bigint").alias("n"))


def duplicate_keys(labels: DataFrame, keys=LABEL_KEYS) -> DataFrame:
    """Lookup keys that occur more than once, with row and distinct-label counts."""
    return (
        labels.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct("target").alias("n_targets"),
        )
        .filter(F.col("n") > 1)
        .select(*keys, "n", "n_targets")
    )


def labels_in_pool(labels: DataFrame, pool_ids: DataFrame) -> DataFrame:
    """Label rows whose id occurs in the pool (left semi join, no fan-out)."""
    return labels.join(pool_ids.select("id"), "id", "left_semi").select(*LABEL_COLUMNS)


def posts_not_in_pool(posts: DataFrame, pool_ids: DataFrame) -> DataFrame:
    """Labelled posts whose id is not in the pool (left anti join)."""
    return posts.join(pool_ids.select("id"), "id", "left_anti").select(*POST_COLUMNS)


def drop_label(posts: DataFrame) -> DataFrame:
    """Labelled posts as pool posts: every column but ``target``."""
    return posts.drop("target")


def append_rows(training: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Bag union by column name: repeats and overlaps are kept."""
    return training.select(*POST_COLUMNS).unionByName(new_rows.select(*POST_COLUMNS))


def validate_posts(posts: DataFrame) -> DataFrame:
    """Mark each labelled post good or bad, with the first failing rule.

    Rules in order: id present ('null_id'), user present ('null_user'), label
    0 or 4 ('bad_target').  Empty text, null text and null date are allowed.
    """
    reason = (
        F.when(F.col("id").isNull(), F.lit("null_id"))
        .when(F.col("user").isNull(), F.lit("null_user"))
        .when(~F.coalesce(F.col("target").isin(0, 4), F.lit(False)), F.lit("bad_target"))
    )
    return posts.select(*POST_COLUMNS).withColumn("reason", reason).select(
        *POST_COLUMNS, F.col("reason").isNull().alias("ok"), "reason"
    )


def label_counts(df: DataFrame, split: str = "split", label: str = "target") -> DataFrame:
    """Rows per (split, label): the class balance of each part of a split.

    An ordinary grouped count, combined map-side, so a part or label holding
    most rows never gathers them in one task.
    """
    return df.groupBy(split, label).agg(F.count(F.lit(1)).alias("count"))


def post_hour(date: str) -> Column:
    """The UTC hour of a post's date.

    A date reads like ``Mon Apr 06 22:19:45 PDT 2009``; one that is null, has another form
    or names no real time has no hour.
    """
    form = r"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) ([A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) PDT ([0-9]{4})\z"
    written = F.when(F.col(date).rlike(form), F.regexp_replace(date, form, "$1 $2 -07:00"))
    seconds = F.unix_seconds(F.try_to_timestamp(written, F.lit("MMM dd HH:mm:ss yyyy XXX")))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def hourly_counts(posts: DataFrame) -> DataFrame:
    """Posts per UTC hour of ``date`` and label; see :func:`post_hour`."""
    return posts.groupBy(post_hour("date").alias("hour"), "target").agg(F.count("*").alias("posts"))
