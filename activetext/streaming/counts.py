"""Hourly counts of posts by label, corrected batch by batch.

Every batch stores the latest message of each of its posts.  A post that a newer message moves
leaves its old hour and label and is counted in the new ones; an older message or a copy changes
nothing.  Every batch also stores the sum of its changes, so the counts are a sum over a short
table, and no batch counts the posts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from activetext.operators.relational import post_hour
from activetext.sources import topic

ORDER = ["received_at", "msg_partition", "msg_offset"]
PLACE = ["hour", "target"]


def _store_changes(batch: DataFrame, batch_id: int, table: str) -> None:
    """Store the batch's latest messages, then what they change in the counts; a repeated batch replaces its own."""
    latest = batch.groupBy("id").agg(F.max(F.struct(*ORDER, *PLACE)).alias("post"))
    latest.write.mode("overwrite").parquet(f"{table}/posts/batch={batch_id}")
    stored = batch.sparkSession.read.parquet(f"{table}/posts")
    now = stored.where(F.col("batch") == batch_id).select("id", F.col("post").alias("now"))
    before = stored.where(F.col("batch") < batch_id).join(now.select("id"), "id", "left_semi")
    before = before.groupBy("id").agg(F.max("post").alias("before"))
    moved = now.join(before, "id", "left").where("before is null or now > before")
    added = "named_struct('hour', now.hour, 'target', now.target, 'posts', 1)"
    removed = "named_struct('hour', before.hour, 'target', before.target, 'posts', -1)"
    changes = moved.selectExpr(f"inline(if(before is null, array({added}), array({added}, {removed})))")
    sums = changes.groupBy(*PLACE).agg(F.sum("posts").alias("posts"))
    sums.write.mode("overwrite").parquet(f"{table}/changes/batch={batch_id}")


def start_hourly_counts(records: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the hourly counts of a topic's posts in ``table``; a checkpoint and its table belong together."""
    posts = topic.decode_records(records).select("id", *ORDER, post_hour("date").alias("hour"), "target")
    writer = posts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: _store_changes(batch, batch_id, table)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    """hour, target and the posts that are there now."""
    sums = spark.read.parquet(f"{table}/changes").groupBy(*PLACE).agg(F.sum("posts").alias("posts"))
    return sums.where("posts <> 0").select("hour", "target", "posts")
