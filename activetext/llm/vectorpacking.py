"""Vector best-fit packing: sequences limited in tokens, documents and attention cost.

A piece of a document demands its length in tokens, one document, and the square of its
length in attention.  Pieces are placed from the longest to the shortest, each into the open
sequence that has room in all three and fits it best: either the least weighted norm of what
is left over, or the greatest weighted dot product of demand and room.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from math import isqrt
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activetext.llm.packing import END_OF_DOCUMENT, token_ids
from activetext.llm.stored import StoredTables

#: Pieces that one task packs together; more of them leave less room unused but take longer.
GROUP_PIECES = 16_384
SLICE_DOCUMENTS = 1000


def vector_best_fit(lengths: np.ndarray, capacity: np.ndarray, choose: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """(sequence number, offset) of every piece under the three limits in ``capacity``.

    A limit counts the more in the choice, the larger the share of it that a piece takes on average.
    """
    demand = np.stack([lengths, np.ones_like(lengths), lengths**2])
    share = demand / capacity[:, None]
    weight = share.mean(axis=1)
    number, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room, name = np.empty((3, len(lengths)), np.int64), np.empty(len(lengths), np.int64)  # of the open sequences
    least, opened, still = demand.min(axis=1), 0, 0
    for k in np.argsort(-lengths, kind="stable").tolist():
        free = room[:, :still]
        fits = np.flatnonzero((free >= demand[:, k, None]).all(axis=0))
        if len(fits):
            left = free[:, fits] / capacity[:, None]
            if choose == "norm":
                at = fits[np.argmin(weight @ (left - share[:, k, None]) ** 2)]
            else:
                at = fits[np.argmax((weight * share[:, k]) @ left)]
        else:
            at = still
            room[:, at], name[at] = capacity, opened
            still, opened = still + 1, opened + 1
        number[k], offset[k] = name[at], capacity[0] - room[0, at]
        room[:, at] -= demand[:, k]
        if (room[:, at] < least).any():  # no piece fits any more: the last open sequence takes its place
            still -= 1
            room[:, at], name[at] = room[:, still], name[still]
    return number, offset


def pack_by_vectors(
    docs: DataFrame, rank_file: str | None = None, window: int = 2048, max_documents: int | None = None,
    max_attention: int | None = None, choose: str = "norm",
) -> DataFrame:
    """Place all documents (doc_id, text; other columns are not read) in few sequences.

    A sequence holds at most ``window`` tokens, ``max_documents`` pieces and ``max_attention``,
    the sum of its pieces' squared lengths; left out, the latter two allow whatever the window
    does.  ``choose`` is ``norm`` or ``dot``.  A document is its text's token ids and an end
    token (id 0).  Only one too long for a sequence is cut: into pieces of the greatest length,
    of which the first may be shorter.  Returns one row per piece: doc_id, piece (from 0),
    start (its document's ids before it), length, ids_crc32 (of the ids as little-endian
    unsigned 32-bit numbers), sequence_id, offset (its place there, without gaps from 0).

    A null or empty text is an end token alone.  Repeated rows are packed as often as they
    occur; a row without doc_id is packed too and keeps its null.  An empty table gives no rows.
    """
    if choose not in ("norm", "dot"):
        raise ValueError(f"unknown choice {choose!r}")
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    capacity = np.array([window, max_documents or window, max_attention or window**2], np.int64)
    if capacity.min() < 1:
        raise ValueError("every limit must be at least 1")
    longest = min(window, isqrt(int(capacity[2])))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = 0
        for pdf in batches:
            for at in range(0, len(pdf), SLICE_DOCUMENTS):
                part, pieces = pdf.iloc[at : at + SLICE_DOCUMENTS], []
                for doc_id, text in zip(part["doc_id"], part["text"], strict=True):
                    ids = np.append(token_ids(text or "", rank_file), END_OF_DOCUMENT).astype("<u4")
                    ends = range((len(ids) - 1) % longest + 1, len(ids) + 1, longest)
                    for piece, end in enumerate(ends):
                        start, row = max(0, end - longest) if piece else 0, row + 1
                        pieces.append((doc_id, piece, start, end - start, crc32(ids[start:end].tobytes()), row))
                yield pd.DataFrame(pieces, columns=[*kept, "row"]).astype({"doc_id": "Int64"})

    def place(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["doc_id", "start", "row"], ignore_index=True)
        number, offset = vector_best_fit(pdf["length"].to_numpy(), capacity, choose)
        pdf["sequence_id"] = (pdf["part"].to_numpy(np.int64) << 32) + number
        return pdf.assign(offset=offset, doc_id=pdf["doc_id"].astype("Int64"))[[*kept, "sequence_id", "offset"]]

    kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    texts = docs.select(F.col("doc_id").cast("string"), F.col("text").cast("string"))
    pieces = StoredTables(docs.sparkSession, "vector-packing").put(texts.mapInPandas(cut, f"{schema}, row bigint"))
    groups = max(1, pieces.count() // GROUP_PIECES)
    part = F.pmod(F.hash("doc_id", "start", "row"), F.lit(groups))
    dealt = pieces.withColumn("part", part).groupBy("part")
    return dealt.applyInPandas(place, f"{schema}, sequence_id bigint, offset bigint")


def densely_packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 2048 tokens."""
    return pack_by_vectors(spark.read.parquet(f"{folder}/documents.parquet"))
