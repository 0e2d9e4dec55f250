"""The unlabelled pool: bulk load with a checked 64-bit id.

Pool files carry the id as text.  A row is accepted when its id, trimmed of
white space, is an optional minus sign and decimal digits that fit a signed
64-bit integer; other rows go to a quarantine table with the raw row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activetext.functions.text import WHITESPACE_CLASS
from activetext.sources.schemas import POOL_COLUMNS

INTEGER_TEXT = r"^-?[0-9]+\z"


def parse_id(c: Column | str) -> Column:
    """The trimmed text id as bigint, or null when it is not such an integer."""
    col = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(
        col, rf"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+\z", ""
    )
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast("bigint"))


def with_parsed_id(raw_pool: DataFrame) -> DataFrame:
    """Add ``id_parsed`` next to the raw text id."""
    return raw_pool.withColumn("id_parsed", parse_id("id"))


def parse_pool(raw_pool: DataFrame) -> DataFrame:
    """Accepted pool rows with a bigint id; a label column, if any, is dropped."""
    parsed = with_parsed_id(raw_pool.drop("target"))
    return parsed.filter(F.col("id_parsed").isNotNull()).select(
        F.col("id_parsed").alias("id"), *[c for c in POOL_COLUMNS if c != "id"]
    )


def rejected_pool_rows(raw_pool: DataFrame) -> DataFrame:
    """Raw pool rows whose id is not a 64-bit integer, with a reason."""
    parsed = with_parsed_id(raw_pool)
    return parsed.filter(F.col("id_parsed").isNull()).select(
        *raw_pool.columns, F.lit("bad_id").alias("reason")
    )
