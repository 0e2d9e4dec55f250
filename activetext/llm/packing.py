"""Packing of tokenised documents into fixed windows by best-fit decreasing."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from activetext.llm.stored import StoredTables

#: How byte-level BPE cuts text before it merges bytes, and its one special token.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
END_OF_DOCUMENT = 0
GROUP_PIECES = 16_384


@lru_cache(maxsize=2)
def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file (a base64 token and its id on each line)."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


@lru_cache(maxsize=2)
def load_tokenizer(rank_file: str) -> Tokenizer:
    """The same tokenizer from the JSON file beside a rank file; slower, but it reads every text."""
    return Tokenizer.from_file(f"{os.path.splitext(rank_file)[0]}.json")


def token_ids(text: str, rank_file: str) -> np.ndarray:
    """The ids of a text."""
    try:
        return load_encoding(rank_file).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # a run of about a million spaces is too long for its pattern search
        return np.array(load_tokenizer(rank_file).encode(text, add_special_tokens=False).ids, np.uint32)


class OpenWindows:
    """Windows by remaining capacity, in a segment tree that finds the tightest fit."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.by_capacity: list[list[int]] = [[] for _ in range(window + 1)]

    def _count(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.tree[node] += change
            node >>= 1

    def add(self, capacity: int, window_id: int) -> None:
        self.by_capacity[capacity].append(window_id)
        self._count(capacity, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (capacity, id) of a window with the least capacity of at least ``length``."""
        tree, node = self.tree, length + self.leaves
        while not tree[node]:
            while node & 1:  # a right child: what lies to its right belongs to an ancestor
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._count(capacity, -1)
        return capacity, self.by_capacity[capacity].pop()


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(window number, offset) of every piece; longer pieces are placed first, each where it fits tightest."""
    number, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_windows, opened = OpenWindows(window), 0
    for k in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[k])
        found = open_windows.take(length)
        if found is None:
            found, opened = (window, opened), opened + 1
        capacity, number[k] = found
        offset[k] = window - capacity
        if capacity > length:
            open_windows.add(capacity - length, int(number[k]))
    return number, offset


def pack_documents(
    docs: DataFrame, rank_file: str | None = None, window: int = 1024, with_ids: bool = False
) -> DataFrame:
    """Place all documents (doc_id, text; other columns are not read) in sequences of at most ``window`` tokens.

    A document is its text's token ids and an end token (id 0); it is cut into full
    windows and a rest, and the rests share windows.  Returns one row per piece: doc_id,
    start (its document's ids before it), length, ids_crc32 (of the ids as little-endian
    unsigned 32-bit numbers), doc_tokens, sequence_id, offset, and with ``with_ids`` those
    bytes as ids.  A null or empty text is an end token alone.  Repeated rows are packed as often
    as they occur; a row without doc_id is packed too and keeps its null.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = 0
        for pdf in batches:
            for at in range(0, len(pdf), 1000):
                part, pieces = pdf.iloc[at : at + 1000], []
                for doc_id, text in zip(part["doc_id"], part["text"], strict=True):
                    ids = np.append(token_ids(text or "", rank_file), END_OF_DOCUMENT).astype("<u4")
                    for start in range(0, len(ids), window):
                        piece = ids[start : start + window]
                        row += 1
                        pieces.append((doc_id, start, len(piece), crc32(piece.tobytes()), len(ids), row)
                                      + (piece.tobytes(),) * with_ids)
                out = pd.DataFrame(pieces, columns=names)
                yield out.astype({"doc_id": "Int64"})

    tables = StoredTables(docs.sparkSession, "packing")
    schema = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, row bigint"
    schema += ", ids binary" * with_ids
    names = [c.split()[0] for c in schema.split(", ")]
    texts = docs.select(F.col("doc_id").cast("string"), F.col("text").cast("string"))
    pieces = tables.put(texts.mapInPandas(cut, schema))
    groups = max(1, pieces.count() // GROUP_PIECES)

    def place(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["doc_id", "start", "row"], ignore_index=True)
        number, offset = best_fit_decreasing(pdf["length"].to_numpy(), window)
        pdf["sequence_id"] = (pdf["part"].to_numpy(np.int64) << 32) + number
        return pdf.assign(offset=offset, doc_id=pdf["doc_id"].astype("Int64"))[result]

    kept = [c for c in names if c not in ("row", "ids")]
    result = [*kept, "sequence_id", "offset"] + ["ids"] * with_ids
    out = ", ".join([f"{c} bigint" for c in result if c != "ids"] + ["ids binary"] * with_ids)
    part = F.pmod(F.hash("doc_id", "start", "row"), F.lit(groups))
    return pieces.withColumn("part", part).groupBy("part").applyInPandas(place, out)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
