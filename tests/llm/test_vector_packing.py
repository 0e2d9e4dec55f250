"""Vector best-fit packing on small invented documents: every id once, no limit exceeded, little room left."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from activetext.llm import vectorpacking
from tests.llm.test_operators import TEXTS, prose

CLASHING = "doc_id bigint, text string, piece string, part string, row int, length string"


@pytest.fixture(scope="module")
def docs(spark):
    """Columns beside text clash with names that the operator uses inside."""
    rows = TEXTS + [(k, prose(k, k % 90)) for k in range(20, 400)]
    return spark.createDataFrame([(i, t, "x", "y", 0, "z") for i, t in rows], CLASHING)


def checked_sequences(rows, window, max_documents=None, max_attention=None):
    """The pieces by sequence, after a check of their places and of all limits."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append(r)
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        ends = np.cumsum([0, *[r.length for r in pieces]])
        assert [r.offset for r in pieces] == ends[:-1].tolist() and ends[-1] <= window
        assert len(pieces) <= (max_documents or window)
        assert sum(r.length**2 for r in pieces) <= (max_attention or window**2)
    return sequences


@pytest.mark.parametrize("choose", ["norm", "dot"])
def test_every_id_is_in_one_piece(docs, choose):
    rows = vectorpacking.pack_by_vectors(docs, window=256, choose=choose).collect()
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    want, total = [], 0
    for r in docs.select("doc_id", "text").collect():
        ids = np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0], "<u4")
        first = len(ids) % 256 or 256
        bounds = [0, *range(min(first, len(ids)), len(ids) + 1, 256)]
        want += [(r.doc_id, k, s, e - s, crc32(ids[s:e].tobytes())) for k, (s, e) in enumerate(zip(bounds, bounds[1:]))]
        total += len(ids)
    assert Counter(tuple(r)[:5] for r in rows) == Counter(want)
    assert len(checked_sequences(rows, 256)) <= total / 256 * 1.02 + 1


def test_every_limit_holds(docs):
    limits = dict(window=512, max_documents=3, max_attention=90_000)
    rows = vectorpacking.pack_by_vectors(docs, **limits).collect()
    assert max(r.length for r in rows) == 300  # a longer piece would cost more attention than a sequence may
    checked_sequences(rows, **limits)


def test_empty_table_and_wrong_settings(docs):
    assert vectorpacking.pack_by_vectors(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        vectorpacking.pack_by_vectors(docs, choose="first")
    with pytest.raises(ValueError):
        vectorpacking.pack_by_vectors(docs, window=-1)
