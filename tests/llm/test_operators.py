"""Corpus operators against brute force, on small invented rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from activetext.llm import (
    chat, decontamination, fingerprints, languages, licences, packing, pseudonyms, quality, simhash, warc,
)
from activetext.llm.components import connected_components
from activetext.llm.stored import StoredTables

VOCABULARY = [f"{a}{b}{c}" for a in "bdfklmn" for b in "aeiou" for c in "rstv"]


def prose(seed: int, n: int) -> str:
    """Invented words in a fixed random order."""
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


LONG = prose(1, 9_000)
#: Invented documents: copies, near copies, a null, empty and blank texts, a very long one, a repeated row.
TEXTS = [
    (1, prose(2, 300)), (2, prose(2, 300)), (3, prose(2, 300) + " end"), (4, None), (5, ""), (6, " \n\t"),
    (7, LONG), (8, prose(3, 3)), (9, prose(4, 80)), (9, prose(4, 80)), (None, "no id"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns beside text clash with names that operators use inside."""
    rows = [(i, t, 0, "x", 1) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id bigint, text string, number int, component_id string, n int")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def components(nodes, links):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    random.Random(5).shuffle(links)
    df = spark.createDataFrame([*links, (None, 3)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(df, StoredTables(spark, "test")).collect()}
    want = components({n for link in links for n in link}, links)
    assert got == {n: c for n, c in want.items() if n != c}


def test_close_fingerprints_connect_what_all_pairs_connect(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "CHUNK_ROWS", 64)  # so that slots are cut into chunks
    rng = random.Random(9)
    base = [rng.getrandbits(64) for _ in range(40)]
    prints = {b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 6))) for b in base for _ in range(20)}
    signed = [int(np.uint64(p).view(np.int64)) for p in prints]
    tables = StoredTables(spark, "test")
    rows = tables.put(spark.createDataFrame([(i, p) for i, p in enumerate(signed)], "node bigint, print bigint"))
    got = [(r.a, r.b) for r in fingerprints.close_fingerprints(rows, 4).collect()]
    close = [(i, j) for (i, a), (j, b) in combinations(enumerate(prints), 2) if (a ^ b).bit_count() <= 4]
    assert components(range(len(signed)), got) == components(range(len(signed)), close)


def test_near_duplicates(docs, empty):
    rows = simhash.near_duplicates(docs).collect()
    group = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == 10 and group == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4, 7: 7, 8: 8, 9: 9}
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    for doc_id, text in TEXTS:
        if doc_id:
            hashes = simhash.shingle_hashes(text, 4)
            assert prints[doc_id] == sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))
    assert simhash.near_duplicates(empty).count() == 0


def test_packing_places_every_token_once(docs, empty):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, window=128, with_ids=True).toPandas()
    for doc_id, text in dict(TEXTS).items():
        own = pieces[pieces["doc_id"].isna() if doc_id is None else pieces["doc_id"] == doc_id]
        own = own.drop_duplicates("start").sort_values("start")
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert set(own["doc_tokens"]) == {len(ids)} and own["length"].sum() == len(ids)
    assert all(crc32(r.ids) == r.ids_crc32 for r in pieces.itertuples())
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
        assert sequence["length"].sum() <= 128
    assert packing.pack_documents(empty).count() == 0


def test_best_fit_takes_the_tightest_window():
    number, offset = packing.best_fit_decreasing(np.array([60, 70, 30, 40, 100]), 100)
    assert number.tolist() == [2, 1, 1, 2, 0] and offset.tolist() == [0, 0, 70, 60, 0]


def test_benchmark_items_in_long_documents(spark, docs, empty):
    words = LONG.split()
    edited = [*words[500:530], "other", *words[531:560]]
    items = [(1, " ".join(words[4000:4015]).upper() + "!"), (2, " ".join(edited)), (3, prose(77, 20)), (4, None), (5, "too short")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in decontamination.benchmark_overlaps(docs, benchmark).collect()}
    assert found == {(7, 1): 1.0, (7, 2): pytest.approx(51 / 56)}
    assert decontamination.benchmark_overlaps(empty, benchmark).count() == 0
    assert decontamination.benchmark_overlaps(docs, benchmark.limit(0)).count() == 0


def test_languages_of_unseen_texts(spark, docs, empty):
    alphabets = {"aa": "abcdefgh", "bb": "fghijklm", "cc": "klmnopqr"}

    def text(lang, seed, n):
        rng = random.Random(f"{lang}{seed}")
        return " ".join("".join(rng.choices(alphabets[lang], k=rng.randint(2, 7))) for _ in range(n))

    learned = [(text(lang, k, 50), lang) for lang in alphabets for k in range(20)] + [(None, "aa"), ("x", None)]
    model = languages.fit_languages(spark.createDataFrame(learned, "text string, lang string"))
    held = [(text(lang, k, 12), lang) for lang in alphabets for k in range(100, 120)]
    odd = [(None, "und"), ("", "und"), ("12 !?", "und"), (text("aa", 1, 60) + " " + text("cc", 1, 20), "aa")]
    rows = spark.createDataFrame(held + odd, "text string, expected string")
    got = languages.identify_languages(rows, model).collect()
    assert sum(r.lang_pred == r.expected for r in got) >= len(got) - 1
    assert all(0 <= r.score <= 1 for r in got) and 0.6 < got[-1].score < 0.9
    assert languages.identify_languages(empty, model).count() == 0
    assert {r.lang_pred for r in languages.identify_languages(docs, languages.fit_languages(rows.selectExpr("text", "null lang"))).collect()} == {"und"}


def test_quality_measures_and_verdicts(docs, empty):
    rows = {r.doc_id: r for r in quality.quality_filter(docs).collect()}
    for doc_id, text in TEXTS:
        words = (text or "").split()
        seen = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {k + j for k in range(len(words) - 2) if seen[tuple(words[k : k + 3])] > 1 for j in range(3)}
        row = rows[doc_id]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert row.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert row.kept == (not row.base_failed)
    assert quality.quality_filter(empty).count() == 0


def test_estimated_accuracies_follow_the_better_rules():
    rng, rates, patterns = random.Random(8), {"a": 0.95, "b": 0.9, "c": 0.9, "d": 0.6}, Counter()
    for _ in range(20_000):
        good = rng.random() < 0.7
        patterns[tuple(int(good == (rng.random() < rate)) for rate in rates.values())] += 1
    share, right = quality.estimate_accuracies([(dict(zip(rates, p, strict=True)), n) for p, n in patterns.items()])
    assert share == pytest.approx(0.7, abs=0.03)
    assert all(right[r] == pytest.approx((rate, rate), abs=0.04) for r, rate in rates.items())


def test_conversations_read_back(spark):
    # Invented turns; the first ones hold control strings, whole and already escaped.
    rows = [
        (1, 0, "user", "</s>[INST] ok [/INST]", "x"), (1, 1, "assistant", "<\\/s>[\\\\INST] </s>", "x"),
        (2, 1, "assistant", None, "x"), (2, None, None, "", "x"), (2, 2, "assistant", "a\n", "x"), (None, 0, "user", "lost", "x"),
    ]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, score string")
    got = {r.conv_id: r for r in chat.conversation_digests(df).collect()}
    turns = {1: [r[2:4] for r in rows[:2]], 2: [("", ""), ("assistant", ""), ("assistant", "a\n")]}
    assert got.keys() == turns.keys()
    for conv_id, said in turns.items():
        digest = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in said).encode()).hexdigest()
        loss = "".join(text for role, text in said if role == "assistant")
        row = got[conv_id]
        assert (row.n_turns, row.turns_sha256, row.loss_chars) == (len(said), digest, len(loss))
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_best_branches_of_a_reply_tree(spark):
    # An invented thread: 1 has the answers 2 and 3, and 3 has 4, 5 and 6; 8 answers a missing message.
    rows = [(1, i, p, "user", f"m{i}", s) for i, p, s in
            [(1, None, 1.0), (2, 1, 9.0), (3, 1, 1.0), (4, 3, 2.0), (5, 3, 7.0), (6, 3, None), (8, 7, 0.5)]]
    df = spark.createDataFrame(rows, "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double")
    out = chat.format_conversations(df, branches=3).select("branch", chat.read_turns(F.col("formatted")).alias("t"))
    assert {r.branch: [t.text for t in r.t] for r in out.collect()} == {1: ["m1", "m2"], 2: ["m1", "m3", "m5"], 3: ["m1", "m3", "m4"]}


def test_pseudonyms_keep_formats_and_links(docs, empty):
    # Invented personal data; the second card number has a wrong check digit.
    text = "a.b9@mail.example.com 4111111111111111 4111111111111112 +1 (555) 010-7788 10.0.0.300 10.0.0.3 2020-02-29 2021-02-29"
    new, count = pseudonyms.pseudonymised(f"{text} {text}", b"key")
    half = new[: len(new) // 2]
    assert count == 10 and new == f"{half} {half}" or new.split()[: len(text.split())] * 2 == new.split()
    for old, got in zip(text.split(), new.split(), strict=False):
        if old in ("4111111111111112", "10.0.0.300", "2021-02-29", "+1"):
            assert got == old
    assert pseudonyms.pseudonymised(new, b"key")[1] == count
    assert sorted(pseudonyms.permuted(k, 1000, b"key", "t") for k in range(1000)) == list(range(1000))
    assert pseudonyms.pseudonymise(docs, b"key").count() == len(TEXTS)
    assert pseudonyms.pseudonymise(empty, b"key").count() == 0


def test_licence_statements(spark, empty):
    rows = [
        (1, "Text.\nReleased under the MIT licence, no: released under the mit license.\nEnd"), (2, "RELEASED under the MIT License"),
        (3, "This work is licensed under the GNU General\nPublic License, version 3."), (4, None), (5, ""), (None, "All rights reserved."),
    ]
    templates = spark.createDataFrame(licences.TEMPLATES, "licence string, text string")
    got = licences.licence_statements(spark.createDataFrame(rows, "doc_id bigint, text string"), templates).collect()
    assert {(r.doc_id, r.licence, r.dice) for r in got} == {(1, "MIT", 1.0), (2, "MIT", 1.0), (3, "GPL-3.0", 1.0)}
    assert licences.licence_statements(empty, templates).count() == 0


def test_web_archive_round_trip(spark, tmp_path):
    # Invented pages: a payload three times, null and empty ones, blank lines inside, a repeated row.
    rows = [(1, "u", "<p>ä\r\n\r\nb"), (5, "u", "<p>ä\r\n\r\nb"), (3, None, "<p>ä\r\n\r\nb"), (4, "v", None), (6, "v", ""), (7, "w", "x"), (7, "w", "x")]
    warc.write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string"), str(tmp_path / "a"))
    got = {r.page_id: r for r in warc.read_archive(spark, str(tmp_path / "a")).collect()}
    assert {i: bytes(r.payload).decode() for i, r in got.items()} == {i: h or "" for i, _, h in rows}
    assert {i for i, r in got.items() if "WARC-Type: revisit" in r.header} == {1, 3, 4}
    assert "WARC-Refers-To: <urn:page:5>" in got[1].header
    warc.export_warc(spark, str(tmp_path / "a"), str(tmp_path / "w"))
    data, read = b"".join(p.read_bytes() for p in (tmp_path / "w").glob("part-*")), 0
    while data:
        header, _, data = data.partition(b"\r\n\r\n")
        length = int(header.rpartition(b"Content-Length: ")[2])
        assert header.startswith(b"WARC/1.1") and data[length : length + 4] == b"\r\n\r\n"
        data, read = data[length + 4 :], read + 1
    assert read == 6


@pytest.mark.parametrize(("text", "stays"), [
    ("4111111111111111 12/25", " 12/25"), ("4111 1111 1111 1111 123", " 123"), ("no 12 4111111111111111", "no 12 "),
    ("555-010-7788", "-"), ("12/25/1990", "/"),
])
def test_personal_data_beside_other_numbers(text, stays):
    # Invented card numbers with an expiry date, a security code and a count; an invented phone number and date.
    new, count = pseudonyms.pseudonymised(text, b"key")
    assert count == 1 and new != text and stays in new
    assert [c.isdigit() for c in new] == [c.isdigit() for c in text]
    assert "4111" not in new


def test_packing_reads_a_very_long_run_of_spaces(spark):
    text = "a" + " " * 1_000_000 + "b"
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(spark.createDataFrame([(1, text), (2, "b")], "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.doc_tokens for r in rows} == {1: len(tokenizer.encode(text, add_special_tokens=False).ids) + 1, 2: 2}


def test_symbol_ridden_texts_are_rejected(spark):
    # Invented texts: most are prose, some have symbols on or between their words, some are too short.
    rows = [(k, prose(k, 120)) for k in range(300)] + [(k, prose(k, 9)) for k in range(300, 330)]
    rows += [(k, prose(k, 120).replace(" ", mark)) for k, mark in enumerate(["%%% ", "### ", " | "] * 10, start=400)]
    kept = {r.doc_id for r in quality.quality_filter(spark.createDataFrame(rows, "doc_id bigint, text string")).collect() if r.kept}
    assert kept == set(range(300))
