"""Topic records: encode posts as JSON messages and decode raw records.

A record is one message of the topic: partition, offset, broker time and a
UTF-8 JSON value.  Decoding is strict about the id: it must be a JSON integer
that fits 64 bits, because the id is the key of every table downstream.  The
other fields become null when missing or of another JSON kind.

JSON is parsed once per record into Spark's VARIANT type, which keeps the JSON
kind of each field (an id sent as the string "77" is not the integer 77).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activetext.sources.files import read_if_present
from activetext.sources.schemas import POST_COLUMNS, RECORD_SCHEMA

#: With it, an object that repeats a field name is read, and the last value counts.
REPEATED_NAMES = "spark.sql.variant.allowDuplicateKeys"
INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
RECORD_KEY = ("msg_partition", "msg_offset")
REASON_NULL_VALUE = "null_value"
REASON_NOT_JSON = "not_json"
REASON_BAD_ID = "bad_id"


def posts_to_messages(posts: DataFrame) -> DataFrame:
    """One JSON object per post in column ``value``; null fields are left out.

    The message has no key: the topic is keyed by nothing, as the posts are
    sent in file order.
    """
    cols = [c for c in POST_COLUMNS if c in posts.columns]
    return posts.select(F.to_json(F.struct(*cols)).alias("value"))


def send_messages(messages: DataFrame, path: str | None = None, fmt: str = "parquet",
                  topic: str = "posts", options: dict[str, str] | None = None) -> None:
    """Append ``messages`` (column ``value``) to a topic; all are stored when the call returns.

    ``fmt="kafka"`` sends to a broker named in ``options``.  A file format adds record files
    to the folder ``path``: each writing task is a topic partition, and offsets grow in it,
    also from one send to the next.  One sender at a time.
    """
    if fmt == "kafka":
        messages.select("value").write.format("kafka").option("topic", topic).options(**(options or {})).save()
        return
    sent = read_if_present(messages.sparkSession, path, RECORD_SCHEMA) if fmt == "parquet" else None
    last = sent.agg(F.max("msg_offset")).first()[0] if sent is not None else None
    first = 0 if last is None else last + 1
    row = F.monotonically_increasing_id()  # the task's number in the upper 31 bits, the row's in the lower 33
    messages.select(
        (row.bitwiseAND(F.lit((1 << 33) - 1)) + first).alias("msg_offset"), F.shiftright(row, 33).cast("int").alias("msg_partition"),
        F.lit(topic).alias("topic"), F.current_timestamp().alias("received_at"), "value",
    ).write.mode("append").format(fmt).options(**(options or {})).save(path)


def _kind(v: Column, field: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))


def _typed_field(v: Column, field: str, kinds: tuple[str, ...], cast: str) -> Column:
    return F.when(_kind(v, field).isin(*kinds), F.try_variant_get(v, f"$.{field}", cast))


def _decoded_fields(v: Column) -> dict[str, Column]:
    out = {
        "target": _typed_field(v, "target", INTEGER_KINDS, "int"),
        "id": _typed_field(v, "id", INTEGER_KINDS, "bigint"),
    }
    for name in ("date", "flag", "user", "text"):
        out[name] = _typed_field(v, name, ("STRING",), "string")
    return out


def with_decoded(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``reason`` (null for a valid record) and the decoded post fields."""
    value = F.col(value_col)
    # The JSON reader ignores what follows a complete value, so the value is read as the first of
    # two elements of a list.  The second is the value's own digest, which no value can contain.
    listed, mark = F.col("_listed"), F.sha2(value, 256)
    whole = F.try_variant_get(listed, "$[1]", "string") == mark
    parsed = F.col("_json")
    is_object = F.coalesce(whole & F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    id_ok = F.coalesce(_kind(parsed, "id").isin(*INTEGER_KINDS), F.lit(False))
    reason = (
        F.when(value.isNull(), F.lit(REASON_NULL_VALUE))
        .when(~is_object, F.lit(REASON_NOT_JSON))
        .when(~id_ok, F.lit(REASON_BAD_ID))
    )
    fields = _decoded_fields(parsed)
    text = F.concat(F.lit("["), value, F.lit(',"'), mark, F.lit('"]'))
    records.sparkSession.conf.set(REPEATED_NAMES, "true")
    read = records.withColumn("_listed", F.try_parse_json(text))
    return read.withColumn("_json", F.try_variant_get("_listed", "$[0]", "variant")).select(
        *records.columns,
        reason.alias("reason"),
        *[expr.alias(name) for name, expr in fields.items()],
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Valid records as typed post rows with partition, offset and arrival time."""
    decoded = with_decoded(records)
    return decoded.filter(F.col("reason").isNull()).select(
        "msg_partition", "msg_offset", "received_at", *POST_COLUMNS
    )


def quarantine_records(records: DataFrame) -> DataFrame:
    """Records that cannot be decoded, once per (partition, offset), with reason."""
    decoded = with_decoded(dedup_records(records))
    return decoded.filter(F.col("reason").isNotNull()).select(
        "msg_partition", "msg_offset", "value", "reason"
    )


def dedup_records(records: DataFrame) -> DataFrame:
    """Keep each topic record once; copies share (partition, offset).

    Copies of one record are identical, so any survivor will do; the aggregate
    runs map-side first, so a hot partition never lands whole in one task.
    """
    return records.dropDuplicates(list(RECORD_KEY))
