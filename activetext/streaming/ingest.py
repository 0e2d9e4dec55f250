"""Structured Streaming ingestion of topic records.

Source: the topic from its earliest record.  Here that is a folder (or path
pattern) of record files read as a file stream with the pinned record
schema; with the Kafka connector installed, ``fmt="kafka"`` reads the topic
itself and maps partition, offset, timestamp and value to the same columns.

Two sinks, both written from ``foreachBatch`` so every micro-batch is a batch
job on the executors and a replayed batch (after a restart) changes nothing:

- ``start_decoded_append``: decoded posts appended per record, each
  (partition, offset) stored once, invalid records to a quarantine table;
- ``start_keyed_upsert``: one current document per post id, the message with
  the greatest (received_at, partition, offset) winning.

Progress lives in the checkpoint folder; a restart resumes after the last
committed batch.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from activetext.operators.keyed import KeyedDocuments
from activetext.sources import topic
from activetext.sources.schemas import POST_COLUMNS, RECORD_SCHEMA

DECODED_COLUMNS = ("msg_partition", "msg_offset", "received_at", *POST_COLUMNS)
QUARANTINE_COLUMNS = ("msg_partition", "msg_offset", "value", "reason")


def read_topic_stream(
    spark: SparkSession, path: str | None = None, fmt: str = "parquet",
    options: dict[str, str] | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw records as a stream, from the earliest record, with pinned columns."""
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        raw = reader.options(**(options or {})).load()
        return raw.select(
            F.col("offset").alias("msg_offset"),
            F.col("partition").alias("msg_partition"),
            "topic",
            F.col("timestamp").alias("received_at"),
            F.col("value").cast("string").alias("value"),
        )
    reader = spark.readStream.format(fmt).schema(RECORD_SCHEMA).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def stream_identity(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream of a checkpoint; a new checkpoint is a new stream."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()["value"])["id"]


def _other_batches(spark: SparkSession, root: str, stream: str, batch_id: int) -> DataFrame | None:
    """What other streams and earlier batches of this one have stored."""
    try:
        stored = spark.read.parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return stored.filter((F.col("stream") != stream) | (F.col("batch_id") < batch_id))


# Up to this many topic partitions in one batch get a filter each on the
# stored keys; beyond it one offset range covers them all.
RANGE_FILTER_PARTITIONS = 64


def offset_ranges(rows: DataFrame) -> Column | None:
    """A filter that keeps stored records in the offset ranges of ``rows``.

    Offsets grow within a topic partition, so a redelivered copy lies inside
    the offset range of its own partition in the batch.  The filter goes to
    the Parquet scan of the stored keys and skips row groups outside those
    ranges.  None when ``rows`` is empty.
    """
    ranges = (
        rows.groupBy("msg_partition")
        .agg(F.min("msg_offset").alias("lo"), F.max("msg_offset").alias("hi"))
        .limit(RANGE_FILTER_PARTITIONS + 1)
        .collect()
    )
    if not ranges:
        return None
    if len(ranges) > RANGE_FILTER_PARTITIONS:
        lo, hi = rows.agg(F.min("msg_offset"), F.max("msg_offset")).first()
        return F.col("msg_offset").between(lo, hi)
    cond = None
    for r in ranges:
        part = F.col("msg_partition").eqNullSafe(F.lit(r["msg_partition"]))
        one = part & F.col("msg_offset").between(r["lo"], r["hi"])
        cond = one if cond is None else cond | one
    return cond


def append_new_records(batch: DataFrame, batch_id: int, table_root: str, quarantine_root: str, stream: str,
                       finish: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Write one micro-batch: valid records once each, as ``finish`` turns them out, invalid ones aside.

    A record that an earlier batch or another stream has stored is skipped (left
    anti join on the record key, the stored keys cut to the batch's offset ranges
    first), and the batch's own folder is overwritten, so replaying a batch gives
    the same table.  ``stream`` is the stream's identity: batch numbers start again
    with a new checkpoint, and its batches must not replace those stored before.
    """
    spark = batch.sparkSession
    decoded = topic.with_decoded(topic.dedup_records(batch)).persist()
    try:
        for root, cond, cols in (
            (table_root, F.col("reason").isNull(), DECODED_COLUMNS),
            (quarantine_root, F.col("reason").isNotNull(), QUARANTINE_COLUMNS),
        ):
            rows = decoded.filter(cond).select(*cols)
            earlier = _other_batches(spark, root, stream, batch_id)
            if earlier is not None:
                in_range = offset_ranges(rows)
                if in_range is not None:
                    stored = earlier.filter(in_range).select(*topic.RECORD_KEY)
                    rows = rows.join(stored, list(topic.RECORD_KEY), "left_anti")
            if finish is not None and root == table_root:
                rows = finish(rows)
            rows.write.mode("overwrite").parquet(f"{root}/stream={stream}/batch_id={batch_id}")
    finally:
        decoded.unpersist()


def start_decoded_append(records: DataFrame, table_root: str, quarantine_root: str,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: append_new_records(
            df, batch_id, table_root, quarantine_root, stream_identity(df.sparkSession, checkpoint)
        )
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_decoded(spark: SparkSession, table_root: str) -> DataFrame:
    return spark.read.parquet(table_root).select(*DECODED_COLUMNS)


def upsert_batch(batch: DataFrame, batch_id: int, documents: KeyedDocuments,
                 quarantine_root: str, stream: str) -> None:
    """Merge one micro-batch into the keyed post table (latest message wins).

    Merging a batch again changes nothing, so a replayed batch is merged like any other.
    """
    decoded = topic.with_decoded(topic.dedup_records(batch)).persist()
    try:
        bad = decoded.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
        bad.write.mode("overwrite").parquet(f"{quarantine_root}/stream={stream}/batch_id={batch_id}")
        valid = decoded.filter(F.col("reason").isNull())
        documents.merge(valid.select(*DECODED_COLUMNS))
    finally:
        decoded.unpersist()


def keyed_post_documents(spark: SparkSession, table_root: str) -> KeyedDocuments:
    return KeyedDocuments(
        spark, table_root, ["id"], ["received_at", "msg_partition", "msg_offset"]
    )


def start_keyed_upsert(records: DataFrame, table_root: str, quarantine_root: str,
                       checkpoint: str, available_now: bool = True) -> StreamingQuery:
    documents = keyed_post_documents(records.sparkSession, table_root)
    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: upsert_batch(
            df, batch_id, documents, quarantine_root, stream_identity(df.sparkSession, checkpoint)
        )
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
