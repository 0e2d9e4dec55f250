"""Relational jobs: labelling joins, splits and samples, metrics documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activetext.operators import keyed, metrics, ordering, relational, selection
from activetext.plans import tables
from activetext.session import new_run_dir
from activetext.sources.schemas import POST_COLUMNS


def annotate(spark: SparkSession, folder: str) -> DataFrame:
    return relational.annotate(tables.pool(spark, folder), tables.labels(spark, folder))


def annotate_one_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return relational.annotate_one_per_key(tables.pool(spark, folder), tables.labels(spark, folder))


def annotate_count(spark: SparkSession, folder: str) -> DataFrame:
    return relational.annotate_count(tables.pool(spark, folder), tables.labels(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return relational.duplicate_keys(tables.labels(spark, folder))


def labels_semi(spark: SparkSession, folder: str) -> DataFrame:
    return relational.labels_in_pool(tables.labels(spark, folder), tables.pool(spark, folder))


def pool_antijoin(spark: SparkSession, folder: str) -> DataFrame:
    return relational.posts_not_in_pool(tables.posts(spark, folder), tables.pool(spark, folder))


def pool_view(spark: SparkSession, folder: str) -> DataFrame:
    return relational.drop_label(tables.posts(spark, folder))


def validate_labelled_posts(spark: SparkSession, folder: str) -> DataFrame:
    return relational.validate_posts(tables.posts(spark, folder))


def init_rest_split(spark: SparkSession, folder: str, n: int = 10_000) -> DataFrame:
    flagged = ordering.first_n_flag(tables.posts(spark, folder), n, "id", "init", "rest")
    return flagged.select("split", *POST_COLUMNS)


def sample_posts(spark: SparkSession, folder: str, n: int = 1_000, seed: int = 42) -> DataFrame:
    return ordering.sample_exact(tables.posts(spark, folder), n, seed).select(*POST_COLUMNS)


def stratified_split(spark: SparkSession, folder: str, fraction: float = 0.1,
                     seed: int = 7) -> DataFrame:
    split = ordering.stratified_split(tables.posts(spark, folder), "target", fraction, seed)
    return split.select("part", *POST_COLUMNS)


def stratified_split3(spark: SparkSession, folder: str, val: float = 0.1, test: float = 0.1,
                      seed: int = 7) -> DataFrame:
    split = ordering.stratified_split3(tables.posts(spark, folder), "target", val, test, seed)
    return split.select("part", *POST_COLUMNS)


def round_counts(spark: SparkSession, folder: str, amount: int = 5_000) -> DataFrame:
    """Pool size, rows to query and rows left for a round of ``amount``."""
    counted = tables.pool(spark, folder).agg(F.count(F.lit(1)).alias("n_pool"))
    n = F.col("n_pool")
    return counted.select(
        n.alias("n_pool"),
        F.least(n, F.lit(amount)).cast("bigint").alias("n_queried"),
        (n - F.least(n, F.lit(amount))).cast("bigint").alias("n_remaining"),
        F.when(n == 0, F.lit(None).cast("double")).otherwise(F.lit(float(amount)) / n).alias("factor"),
    )


def metrics_upsert(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    """Merge all metrics writes into a keyed document table, created if absent, and read it back."""
    root = table_root or new_run_dir(spark, "metrics")
    store = keyed.KeyedDocuments(spark, root, ["n_new_samples"], ["written_at"])
    store.merge(tables.metric_writes(spark, folder))
    return store.read()


def pool_scores_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The pool with each post's current score and its uncertainty, stored as a table."""
    path = f"{out_dir or new_run_dir(spark, 'scored-pool')}/pool"
    scored = selection.with_current_scores(tables.pool(spark, folder), tables.pool_scores(spark, folder))
    scored.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def learning_curve(spark: SparkSession, folder: str, sizes: int = 11) -> DataFrame:
    return keyed.learning_curve(keyed.metric_documents(tables.metric_writes(spark, folder)), sizes)


def evaluate_scoring_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, log loss and ranking quality of each model version's pool scores, now that labels are known."""
    return metrics.scoring_run_quality(tables.pool_scores(spark, folder), tables.labels(spark, folder))
