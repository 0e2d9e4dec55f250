"""Small tables of bits that tell tasks which hashed values are worth passing on.

Every value that was marked is recognised; a few others are by chance, so whoever reads
on must sort them out.  A table has a bounded size, whatever the number of values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits per marked value, and bits in all (32 MB).
BITS_PER_VALUE = 32
MOST_BITS = 1 << 28
#: Words of 64 bits in a block.
BLOCK_WORDS = 1 << 13


def _blocks(batches: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    """The words of each block put in their places."""
    blocks: dict[int, np.ndarray] = {}
    for pdf in batches:
        for block, part in pdf.groupby("block"):
            blocks.setdefault(block, np.zeros(words, "<i8"))[part["at"].to_numpy() % words] = part["bits"].to_numpy()
    yield pd.DataFrame({"block": list(blocks), "bits": [b.tobytes() for b in blocks.values()]})


def mark_table(values: DataFrame) -> np.ndarray:
    """Marks for the hashes (bigint) in the only column of ``values``, which is read twice.

    Tasks put whole blocks together, so the driver gets the bytes of the table and no row per word.
    """
    size = min(MOST_BITS, 1 << (values.count() * BITS_PER_VALUE + 64).bit_length())
    words = min(BLOCK_WORDS, size // 64)
    bits = values.toDF("value").selectExpr(f"value & {size - 1}L as bit").groupBy(F.expr("cast(bit >> 6 as int)").alias("at"))
    bits = bits.agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits"))
    bits = bits.withColumn("block", F.expr(f"cast(at div {words} as int)")).repartition("block")
    blocks = bits.mapInPandas(lambda rows: _blocks(rows, words), "block int, bits binary").toArrow()
    table = np.zeros((size // 64 // words, words), "<i8")
    for block, part in zip(blocks["block"], blocks["bits"], strict=True):
        table[block.as_py()] = np.frombuffer(part.as_buffer(), "<i8")
    return table.reshape(-1).view(np.uint8)


def marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes (int64) have a mark."""
    bit = hashes & (len(table) * 8 - 1)
    return (table[bit >> 3] >> (bit & 7) & 1).astype(bool)
