"""Collocations against a plain count of all phrases, on invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from activetext.llm import collocations

SCHEMA = "lang string, text string, words string, a string, n int"


def expected(rows, least, absorbed, top, scale=2_000_000):
    counts, total = {}, Counter()
    for lang, text in rows:
        f = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            f.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = Counter()
        for p, a in candidates.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    held[p[i : i + k]] = max(held[p[i : i + k]], a)
        kept = []
        for p, a in candidates.items():
            if 100 * held[p] >= absorbed * a:
                continue
            score, _, left, right = min((scale * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], start=1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def texts():
    """Invented texts with set phrases, odd white space, control characters, nulls and a very long row."""
    rng = random.Random(5)
    words = ["Ab", "cd", "ef", "GH", "é", "x\x00y", "z\x1c", "日本", " "]
    marks = [" ", "  ", "\t", ". ", ",", "\n", "\r\n", "\x0b"]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice(marks[: rng.choice([2, 8])]) for _ in range(60))) for _ in range(150)]
    return rows + [("en", None), ("en", ""), (None, " .. "), ("de", "in set phrase now " * 5000), ("en", "a b"), ("en", "a b")]


@pytest.mark.parametrize(("least", "absorbed", "top"), [(5, 80, 2000), (2, 50, 7), (30, 101, 50)])
def test_phrases_equal_a_plain_count(spark, least, absorbed, top):
    rows = texts()
    docs = spark.createDataFrame([(*r, "x", "y", 0) for r in rows], SCHEMA).repartition(5)
    found = collocations.collocations(docs, least, absorbed, top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, least, absorbed, top)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
