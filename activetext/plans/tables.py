"""The post tables of one data folder, read with pinned column types.

A data folder holds one Parquet table per name: ``tweets`` (labelled posts),
``pool_tweets`` (unlabelled pool as bulk-loaded, id as text),
``tweet_labels`` (label lookup), ``tweet_stream`` (raw topic records),
``model_metrics`` (metrics writes of training runs) and ``pool_scores``
(model scores of pool posts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activetext.sources.files import read_table
from activetext.sources.pool import parse_pool
from activetext.sources.schemas import (
    LABEL_COLUMNS,
    METRICS_SCHEMA,
    POOL_COLUMNS,
    POST_COLUMNS,
    RECORD_SCHEMA,
)

POSTS = "tweets"
RAW_POOL = "pool_tweets"
LABELS = "tweet_labels"
RECORDS = "tweet_stream"
METRIC_WRITES = "model_metrics"
POOL_SCORES = "pool_scores"


def spread(df: DataFrame) -> DataFrame:
    """Spread a table read as fewer partitions than the cluster has cores.

    A large table is read as many splits and is left alone (no shuffle); a
    table stored as a single small file would otherwise leave all but one core
    idle during per-row text work.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def posts(spark: SparkSession, folder: str) -> DataFrame:
    df = spread(read_table(spark, table_path(folder, POSTS)))
    return df.select(
        F.col("target").cast("int"), F.col("id").cast("bigint"),
        *[F.col(c).cast("string") for c in POST_COLUMNS[2:]],
    )


def raw_pool(spark: SparkSession, folder: str) -> DataFrame:
    df = spread(read_table(spark, table_path(folder, RAW_POOL)))
    return df.select(*[F.col(c).cast("string") for c in POOL_COLUMNS])


def pool(spark: SparkSession, folder: str) -> DataFrame:
    """Pool rows whose trimmed text id is a 64-bit integer, id as bigint."""
    return parse_pool(raw_pool(spark, folder))


def labels(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, table_path(folder, LABELS))
    return df.select(
        F.col("target").cast("int"), F.col("id").cast("bigint"), F.col("user").cast("string")
    ).select(*LABEL_COLUMNS)


def records(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, table_path(folder, RECORDS))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in RECORD_SCHEMA.fields])


def records_glob(folder: str) -> str:
    """Path pattern of the record files, usable as a streaming file source."""
    return table_path(folder, RECORDS) + "*"


def metric_writes(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, table_path(folder, METRIC_WRITES))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in METRICS_SCHEMA.fields])


def pool_scores(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, table_path(folder, POOL_SCORES))
    return df.selectExpr(
        "cast(id as bigint)", "cast(n_new_samples as bigint)", "cast(scored_at as timestamp)", "cast(p_pos as double)"
    )
