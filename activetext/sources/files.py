"""Readers and writers: delimited text files and tables.

Tables are Parquet by default; any installed connector (a document index, a
lakehouse format) is reached by passing ``fmt`` and its ``options``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from activetext.sources.schemas import POST_SCHEMA

# Options for comma-separated files: header line, double-quote quoting with
# inner quotes doubled, fields kept byte for byte (no trimming), records that
# span lines, and empty and null both written as an empty field.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def read_table(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a whole table; Parquet unless another format is named."""
    reader = spark.read.format(fmt).options(**dict(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_if_present(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing has been written yet."""
    try:
        return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows as comma-separated text with a header, no row-number column."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = POST_SCHEMA,
    infer: bool = False,
) -> DataFrame:
    """Read comma-separated text with a header.

    A pinned schema is the default; ``infer=True`` lets the reader derive the
    column types from the values instead (one extra pass over the files).
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if infer:
        reader = reader.option("inferSchema", "true")
    elif schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
