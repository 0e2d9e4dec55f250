"""Near-duplicate documents by SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from activetext.llm.components import connected_components
from activetext.llm.fingerprints import close_fingerprints, majority_bits
from activetext.llm.stored import StoredTables


def shingle_hashes(text: str | None, words: int) -> list[int]:
    """XXH64 (seed 42) of every run of ``words`` words, A to Z in lower case.

    A shorter text is one run; a text without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if len(found) <= words:
        return [xxh64_intdigest(b" ".join(found), 42)] if found else []
    joined = b" ".join(found)
    ends = list(accumulate((len(w) + 1 for w in found)))
    starts = [0, *ends]
    return [xxh64_intdigest(joined[s : e - 1], 42) for s, e in zip(starts, ends[words - 1 :], strict=False)]


def text_fingerprints(texts: pd.Series, words: int) -> np.ndarray:
    """One fingerprint per text, as int64 with the same bits."""
    hashes = [np.array(shingle_hashes(t, words), np.uint64) for t in texts]
    lengths = np.array([len(h) for h in hashes], np.int64)
    return majority_bits(np.concatenate([*hashes, np.empty(0, np.uint64)]), lengths).view(np.int64)


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, pivots: int = 8
) -> DataFrame:
    """Groups of documents linked by fingerprints at most ``max_bits`` (0 to 4) bits apart.

    Returns one row per row of ``docs`` (columns ``doc_id``, ``text``; others are not
    read): doc_id, fingerprint (16 hex digits), component_id (the smallest doc_id
    reachable over links, itself included).  A null text counts as empty; texts
    without words have fingerprint zero and are linked like any other.  Repeated rows
    are returned as often as they occur; rows without doc_id are left out.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be from 0 to 4")
    tables = StoredTables(docs.sparkSession, "near-duplicates")

    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for k in range(0, len(pdf), 500):
                part = pdf.iloc[k : k + 500]
                yield pd.DataFrame({"doc_id": part["doc_id"], "print": text_fingerprints(part["text"], shingle_words)})

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    rows = tables.put(rows.mapInPandas(prints, "doc_id bigint, print bigint"))
    distinct = tables.put(rows.groupBy("print").agg(F.min("doc_id").alias("node")))
    groups = connected_components(close_fingerprints(distinct, max_bits, pivots), tables)
    named = distinct.join(groups, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return rows.join(named, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: runs of four words, four bits."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=4, max_bits=4)
