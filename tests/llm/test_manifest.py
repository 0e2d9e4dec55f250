"""The Merkle manifest against a plain recursive one, on invented rows."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from activetext.llm import manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, size string, tree int, node string, pos int"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, more=0):
    values = [row[0], row[1], row[2], None if row[3] is None else row[3] + more, row[4]]
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """(top, for every node its siblings as (is left, digest), None where it is alone)."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    pairs = [nodes[k : k + 2] for k in range(0, len(nodes), 2)]
    top, above = tree([h(*p) for p in pairs])
    paths = []
    for k in range(len(nodes)):
        pair = pairs[k // 2]
        paths.append([(k % 2 == 1, pair[1 - k % 2]) if len(pair) == 2 else None, *above[k // 2]])
    return top, paths


def expected(rows):
    by_lang = {}
    for row in rows:
        by_lang.setdefault(row[2], []).append(row)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    for rows_of in by_lang.values():
        rows_of.sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
    tops = {lang: tree([leaf(r) for r in by_lang[lang]]) for lang in langs}
    root, outer = tree([tops[lang][0] for lang in langs])
    out = []
    for k, lang in enumerate(langs):
        for row, inner in zip(by_lang[lang], tops[lang][1], strict=True):
            path = inner + outer[k]
            node = leaf(row, int(row[0] is not None and crc32(str(row[0]).encode()) % 7 == 0))
            for other in path:
                node = h(node) if other is None else h(other[1], node) if other[0] else h(node, other[1])
            proof = h(*[p[1] for p in path if p])
            out.append((row[0], leaf(row), tops[lang][0], root, proof, node, node == root))
    return sorted(out, key=str)


def rows_of(n):
    """Invented rows in languages of very different size, with nulls, repeats and a long text."""
    langs = ["en"] * 20 + ["de", None, "é", "fr", "fr"]
    rows = [(k, f"s{k % 3}", langs[k % len(langs)], None if k % 11 == 0 else k, None if k % 13 == 0 else "ü" * (k % 5)) for k in range(n)]
    return rows + [(3, "s0", "en", 3, "again"), (3, "s0", "en", 3, "again"), (None, None, "en", None, ""), (n, "x", "one", 9, "long " * 100_000)]


@pytest.mark.parametrize(("n", "levels"), [(230, 2), (61, 3), (40, 12)])
def test_manifest_equals_the_plain_one(spark, n, levels):
    rows = rows_of(n)
    docs = spark.createDataFrame([(*r, "a", 1, "b", 2) for r in rows], SCHEMA)
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    found = manifest.merkle_manifest(docs, tampered, block_levels=levels)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    found = sorted([tuple(r) for r in found.collect()], key=str)
    assert found == expected(rows)
    assert {r[-1] for r in found} == {True, False}


def test_one_row_is_its_own_root_and_none_gives_none(spark):
    docs = spark.createDataFrame([(1, "s", "en", 2, "ab", "a", 1, "b", 2)], SCHEMA)
    row = manifest.merkle_manifest(docs).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof_sha256 == h()
    assert manifest.merkle_manifest(docs.limit(0)).collect() == []
