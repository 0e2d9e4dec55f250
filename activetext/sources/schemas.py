"""Pinned schemas of the post tables, topic records and metrics documents."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

POST_COLUMNS = ("target", "id", "date", "flag", "user", "text")
POOL_COLUMNS = ("id", "date", "flag", "user", "text")
LABEL_COLUMNS = ("target", "id", "user")
METRIC_COLUMNS = ("n_new_samples", "acc", "f1_neg", "f1_pos", "loss")

# A labelled post: sentiment 0 (negative) or 4 (positive), 64-bit id, the
# post time as text (never parsed), search flag, author and text.
POST_SCHEMA = StructType(
    [
        StructField("target", IntegerType()),
        StructField("id", LongType()),
        StructField("date", StringType()),
        StructField("flag", StringType()),
        StructField("user", StringType()),
        StructField("text", StringType()),
    ]
)

# An unlabelled pool post after loading: the post without its label.
POOL_SCHEMA = StructType([f for f in POST_SCHEMA.fields if f.name != "target"])

# A pool post as bulk-loaded: every column text, the id not yet checked.
RAW_POOL_SCHEMA = StructType([StructField(c, StringType()) for c in POOL_COLUMNS])

# The label lookup.
LABEL_SCHEMA = StructType(
    [
        StructField("target", IntegerType()),
        StructField("id", LongType()),
        StructField("user", StringType()),
    ]
)

# One raw record of the message topic.
RECORD_SCHEMA = StructType(
    [
        StructField("msg_offset", LongType()),
        StructField("msg_partition", IntegerType()),
        StructField("topic", StringType()),
        StructField("received_at", TimestampType()),
        StructField("value", StringType()),
    ]
)

# The JSON object carried by a message (same fields as a labelled post).
MESSAGE_SCHEMA = POST_SCHEMA

# A metrics document written after a training step.
METRICS_SCHEMA = StructType(
    [
        StructField("n_new_samples", LongType()),
        StructField("acc", DoubleType()),
        StructField("f1_neg", DoubleType()),
        StructField("f1_pos", DoubleType()),
        StructField("loss", DoubleType()),
        StructField("written_at", TimestampType()),
    ]
)
