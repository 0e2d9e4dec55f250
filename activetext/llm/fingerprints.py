"""64-bit similarity fingerprints and the search for close ones.

Two fingerprints that differ in at most four bits agree on two of six blocks of
bits, so every such pair meets under one of fifteen block-pair keys.  Rows are
dealt into slots by key; a slot with too many rows is cut into chunks, and each
pair of chunks is searched on its own, so no task holds an unbounded group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_WIDTHS = (11, 11, 11, 11, 10, 10)
CHUNK_ROWS = 16_384
BROADCAST_SLOTS = 10_000
#: One byte's bits, each in a byte of its own.
_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]


def majority_bits(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One fingerprint per run of hashes: the bits set in over half of the run.

    ``lengths`` are the runs' lengths in order; an empty run gives 0.
    """
    out = np.zeros(len(lengths), np.uint64)
    full = np.flatnonzero(lengths)
    if not len(full):
        return out
    size = lengths[full]
    parts = -(-size // 255)  # a byte lane counts up to 255
    first = np.cumsum(parts) - parts
    start = np.repeat(np.cumsum(size) - size - 255 * first, parts) + 255 * np.arange(parts.sum())
    octets = np.ascontiguousarray(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    counts = np.empty((len(full), 64), np.int64)
    for k in range(8):
        lanes = np.add.reduceat(_LANES[octets[:, k]], start).view(np.uint8).reshape(-1, 8)
        counts[:, 8 * k : 8 * k + 8] = np.add.reduceat(lanes.astype(np.int64), first, axis=0)
    out[full] = np.packbits(2 * counts > size[:, None], axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def block_keys(print_col: str) -> F.Column:
    """The fifteen block-pair keys of a fingerprint held as bigint."""
    starts = np.cumsum((0,) + BLOCK_WIDTHS[:-1]).tolist()
    part = [
        F.shiftrightunsigned(print_col, s).bitwiseAND(F.lit((1 << w) - 1))
        for s, w in zip(starts, BLOCK_WIDTHS, strict=True)
    ]
    return F.array(*[
        (F.lit(k << 22) + F.shiftleft(part[i], 11) + part[j]).cast("int")
        for k, (i, j) in enumerate(combinations(range(len(part)), 2))
    ])


def pivot_fingerprints(n: int) -> np.ndarray:
    """``n`` fixed reference fingerprints."""
    return np.random.default_rng(20_240).integers(0, 2**64, n, dtype=np.uint64)


def join_sets(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Set labels after joining the sets of ``a`` and ``b``; a set's label is its smallest row."""
    while True:
        x, y = label[a], label[b]
        if (x == y).all():
            return label
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(label, nxt := label[label]):
            label = nxt


def close_rows(key: np.ndarray, prints: np.ndarray, max_bits: int, pivots: int) -> Iterator[tuple]:
    """Row pairs (a, b, still) under one key whose fingerprints differ in at most ``max_bits`` bits.

    The distances of every row to the pivots are tabulated first.  By the triangle
    inequality, rows whose distances to any pivot differ by more than ``max_bits``
    can't be close: rows sorted by the first pivot meet only while they are in reach,
    the others drop pairs one pivot at a time, and the survivors are verified.
    ``send`` back set labels, and pairs already in one set are passed over.
    """
    table = np.stack([np.bitwise_count(prints ^ p).astype(np.int8) for p in pivot_fingerprints(pivots)])
    order = np.lexsort((table[0], key))
    key, prints, table = key[order], prints[order], table[:, order]
    a, step, label = np.arange(len(key)), 1, None
    while len(a := a[a + step < len(key)]):
        b = a + step
        reach = (key[a] == key[b]) & (table[0][b] - table[0][a] <= max_bits)
        a = x = a[reach]
        y = b[reach]
        if label is not None:
            apart = label[order[x]] != label[order[y]]
            x, y = x[apart], y[apart]
        for row in table[1:]:
            near = np.abs(row[x] - row[y]) <= max_bits
            x, y = x[near], y[near]
        near = np.bitwise_count(prints[x] ^ prints[y]) <= max_bits
        if near.any():
            label = yield order[x[near]], order[y[near]]
        step += 1


def _links_in_chunk(pdf: pd.DataFrame, max_bits: int, pivots: int) -> pd.DataFrame:
    node = pdf["node"].to_numpy()
    label = np.arange(len(node))
    search = close_rows(pdf["key"].to_numpy(), pdf["print"].to_numpy().view(np.uint64), max_bits, pivots)
    found = next(search, None)
    while found:
        label = join_sets(label, *found)
        try:
            found = search.send(label)
        except StopIteration:
            break
    moved = np.flatnonzero(label != np.arange(len(node)))
    return pd.DataFrame({"a": node[moved], "b": node[label[moved]]})


def in_chunks(rows: DataFrame, slot: F.Column, chunk_by: str, chunk_rows: int) -> DataFrame:
    """``rows`` with ``slot``, ``i`` and ``j``, such that any two rows of a slot meet in one (slot, i, j).

    ``rows`` is read twice.  A slot of up to twice ``chunk_rows`` rows is one chunk.  A larger
    one is cut into chunks by the hash of ``chunk_by``, and a row goes to every pair of chunks
    that holds its own.
    """
    rows = rows.withColumn("slot", slot)
    large = rows.groupBy("slot").count().where(F.col("count") > 2 * chunk_rows)
    large = large.select("slot", F.ceil(F.col("count") / chunk_rows).cast("int").alias("chunks"))
    known = large.limit(BROADCAST_SLOTS + 1).collect()
    if not known:
        return rows.select("*", F.lit(0).alias("i"), F.lit(0).alias("j"))
    if len(known) <= BROADCAST_SLOTS:
        large = F.broadcast(rows.sparkSession.createDataFrame(known, large.schema))
    own = F.pmod(F.hash(F.lit("chunk"), chunk_by), F.coalesce("chunks", F.lit(1)))
    dealt = rows.join(large, "slot", "left").withColumn("own", own)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("chunks", F.lit(1)) - 1)))
    return dealt.select(*rows.columns, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))


def close_fingerprints(prints: DataFrame, max_bits: int, pivots: int = 8) -> DataFrame:
    """Links (a, b) that connect the same rows as all pairs of close fingerprints do.

    ``prints`` is a stored table of distinct rows (node, print).  Pairs up to four bits
    apart are all found; with a larger ``max_bits``, wider pairs are found where they
    agree on two blocks.  A dense group gives a spanning forest, not all its pairs.
    """
    slots = max(1, prints.count() * 15 // CHUNK_ROWS)
    keyed = prints.select("node", "print", F.explode(block_keys("print")).alias("key"))
    dealt = in_chunks(keyed, F.pmod(F.hash("key"), F.lit(slots)), "print", CHUNK_ROWS)
    return dealt.groupBy("slot", "i", "j").applyInPandas(
        lambda pdf: _links_in_chunk(pdf, max_bits, pivots),
        f"a {dict(prints.dtypes)['node']}, b {dict(prints.dtypes)['node']}",
    )
