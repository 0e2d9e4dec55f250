"""Licence statements and benchmark items inside texts against plain searches of every place; linked pseudonyms."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from activetext.llm import decontamination, licences, pseudonyms


def words_of(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def closest(runs: list[tuple]) -> list[tuple]:
    """Runs (-dice, -length, licence, start) without those that overlap a better one."""
    return [a for a in runs if not any(b < a and b[3] <= a[3] - a[1] and a[3] <= b[3] - b[1] for b in runs)]


def closest_statements(text: str, dice: float = 0.8) -> dict[str, float]:
    """Licences of a text by comparing every run of words with every template."""
    words, found, out = words_of(text), [], {}
    pairs = list(zip(words, words[1:], strict=False))
    for licence, template in licences.TEMPLATES:
        known, runs = words_of(template), []
        length, known = len(known) - 1, set(zip(known, known[1:], strict=False))
        for start in range(max(len(pairs) - length, 0) + 1):
            run = set(pairs[start : start + length])
            score = 2 * len(run & known) / (len(run) + len(known))
            if score >= dice:
                runs.append((-score, -length, licence, start))
        found += closest(runs)
    for score, _, licence, _ in closest(found):
        out[licence] = max(out.get(licence, 0), -score)
    return out


def test_statements_anywhere_in_a_text(spark):
    # Invented texts: statements in the middle of long lines, some with a word changed, dropped or added.
    rng, texts = random.Random(3), ["Copyright 2024 Example Ltd. Released under the MIT License. Have fun."]
    for k in range(120):
        words = [f"w{rng.randrange(50)}" for _ in range(40)]
        for _ in range(k % 3):
            statement = rng.choice(licences.TEMPLATES)[1].split()
            at = rng.randrange(len(statement))
            statement[at : at + rng.randrange(2)] = rng.choice(([], ["other"], [statement[at]]))
            place = rng.randrange(len(words))
            words[place:place] = statement
        texts.append(rng.choice((" ", "\n")).join(words))
    texts.append("word " * 50_000 + "All rights reserved.")
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id bigint, text string, licence string")
    templates = spark.createDataFrame(licences.TEMPLATES, "licence string, text string")
    got = {}
    for r in licences.licence_statements(docs.union(docs.limit(3)), templates).collect():
        got.setdefault(r.doc_id, {})[r.licence] = pytest.approx(r.dice)
    assert got[0] == {"MIT": 1.0} and got[len(texts) - 1] == {"proprietary": 1.0}
    assert got == {k: found for k, t in enumerate(texts) if (found := closest_statements(t))}


@pytest.mark.parametrize("broadcast", [500_000, 0])
def test_items_of_all_sizes_against_a_plain_search(spark, monkeypatch, broadcast):
    monkeypatch.setattr(decontamination, "BROADCAST_SHINGLES", broadcast)
    rng = random.Random(5)
    items = [[f"i{rng.randrange(500)}" for _ in range(n)] for n in (3, 5, 6, 9, 14, 30, 60, 150, 400)]
    docs = []
    for _ in range(60):
        item, words = rng.choice(items), [f"d{rng.randrange(500)}" for _ in range(rng.randrange(200))]
        cut = item[rng.randrange(1 + len(item) // 3) :]
        place = rng.randrange(len(words) + 1)
        docs.append(words[:place] + cut + words[place:])

    def runs(words):
        return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}

    want = {
        (d, i): len(runs(doc) & runs(item)) / len(runs(item))
        for d, doc in enumerate(docs) for i, item in enumerate(items)
        if runs(item) and len(runs(doc) & runs(item)) >= 0.8 * len(runs(item))
    }
    got = decontamination.benchmark_overlaps(
        spark.createDataFrame([(k, " ".join(d)) for k, d in enumerate(docs)], "doc_id bigint, text string"),
        spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id bigint, text string"),
    ).collect()
    assert want and {(r.doc_id, r.item_id): r.containment for r in got} == pytest.approx(want)


def test_short_items_do_not_widen_the_sketch_for_long_ones(spark):
    cutoffs = [Row(size_class=1, cutoff=90), Row(size_class=5, cutoff=30), Row(size_class=9, cutoff=20)]
    doc = spark.range(1).select(F.sequence(F.lit(1), F.lit(100)).cast("array<bigint>").alias("doc"))
    found = doc.select(F.explode(decontamination.size_sketches(F.col("doc"), cutoffs, 0.8)).alias("s")).select("s.*")
    assert dict(found.groupBy("size_class").count().collect()) == {1: 90, 5: 30}  # no item of 512 shingles fits in


def test_all_ways_to_write_a_value_stay_linked():
    # Invented numbers and dates.
    def digits(text):
        return re.sub(r"\D", "", pseudonyms.pseudonymised(text, b"key")[0])[-10:]

    phones = ["+15550107788", "+1 555 010 7788", "+1 (555) 010-7788", "(555) 010-7788", "555-010-7788"]
    assert len({digits(p) for p in phones}) == 1 and digits(phones[0]) != "5550107788"
    assert pseudonyms.pseudonymised(phones[0], b"key")[0].startswith("+1")
    german = [pseudonyms.pseudonymised(p, b"key")[0] for p in ("+49 151 2345 6789", "+4915123456789")]
    assert german[0].replace(" ", "") == german[1] and german[1].startswith("+49")
    for year, month, day in ((1991, 12, 13), (2004, 2, 29), (1999, 1, 31)):
        ways = [f"{year}-{month:02}-{day:02}", f"{month:02}/{day:02}/{year}", f"{day:02}/{month:02}/{year}", f"{day:02}.{month:02}.{year}"]
        iso, us, slashes, dots = (re.findall(r"\d+", pseudonyms.pseudonymised(w, b"key")[0]) for w in ways)
        assert iso == [us[2], us[0], us[1]] == slashes[::-1] == dots[::-1] and iso != [str(year), f"{month:02}", f"{day:02}"]
