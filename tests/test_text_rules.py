"""Text rules on Spark equal a plain-Python model of the same rules."""

from __future__ import annotations

import contextlib
import io

import pytest

from activetext.functions import text as T
from activetext.operators import features
from activetext.plans import tables

from . import text_model as M

# Made-up strings for the test: tags across line breaks, Unicode spaces,
# shadowed emoticons, slang with punctuation attached, and empty input.
EDGE = [
    None, "", "..", ". .", "a , b", "x\ny", "<b\n>", "<b\r>z", "a b", "a\u001cb",
    "lol", "afk,", "nice ;D", ";d", "hi:)", ":) lol", " <b>gr8</b> https://t.co/abc",
    " :-( idc", " www.x.com/y btw", " O:-) (:-D", " :-:) afk,", " @@ <(-_-)> u",
    "　LOL stats", "http://a\u001cb c", "(www.q.org/x) ok", "Σ ΣΑΣ İ",
    "tab\tsep\x0bvt\x0cff\rcr", "  lead and trail  ", "été \U0001F600",
]

RULES = [
    ("strip_html", T.strip_html, M.strip_html),
    ("strip_url", T.strip_url, M.strip_url),
    ("replace_emoticons", T.replace_emoticons, M.replace_emoticons),
    ("expand_slang", T.expand_slang, M.expand_slang),
    ("strip_punctuation", T.strip_punctuation, M.strip_punctuation),
    ("clean_text", T.clean_text, M.clean_text),
]


@pytest.mark.parametrize("name,spark_rule,model_rule", RULES)
def test_rule_on_edge_strings(spark, name, spark_rule, model_rule):
    df = spark.createDataFrame([(s,) for s in EDGE], "t string")
    got = [r[0] for r in df.select(spark_rule("t")).collect()]
    assert got == [model_rule(s) for s in EDGE]


def test_tokenize_on_edge_strings(spark):
    df = spark.createDataFrame([(s,) for s in EDGE], "t string")
    got = [list(r[0]) for r in df.select(T.tokenize(T.clean_text("t"))).collect()]
    assert got == [M.tokenize(M.clean_text(s)) for s in EDGE]


def test_fixture_examples(spark):
    cases = {
        ":) lol": "emojismile laughing out loud",
        "a , b": "a  b",
        ":-:) afk,": "emojivampiremojismile afk",
        "O:-) (:-D": "oemojismile emojismile",
        "@@ <(-_-)> u": "emojieyeroll you",
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = dict(df.select("t", T.clean_text("t")).collect())
    assert got == cases
    tokens = spark.createDataFrame([("",), (" ",), ("a  b ",)], "t string")
    assert [list(r[0]) for r in tokens.select(T.tokenize("t")).collect()] == [[""], [], ["a", "", "b"]]


def test_whole_table_matches_model(spark, sf01):
    rows = tables.posts(spark, sf01).select(
        "text", T.clean_text("text").alias("c"), T.tokenize(T.clean_text("text")).alias("k")
    ).collect()
    bad = [r.text for r in rows if r.c != M.clean_text(r.text) or list(r.k) != M.tokenize(M.clean_text(r.text))]
    assert not bad, bad[:3]


def test_stop_words_keep_order_and_empty_tokens(spark):
    df = spark.createDataFrame([(["i", "", "Love", "THE", "rain", "the"],)], "t array<string>")
    assert list(df.select(T.remove_stop_words("t")).first()[0]) == ["", "Love", "rain"]


def test_hashing_matches_murmur3(spark, sf01):
    from activetext.operators.features import hashed_counts, with_tokens

    rows = hashed_counts(with_tokens(tables.posts(spark, sf01)).select("id", "tokens")).collect()
    for r in rows[:3000]:
        counts: dict[int, float] = {}
        for tok in r.tokens:
            b = M.bucket(tok)
            counts[b] = counts.get(b, 0.0) + 1.0
        assert list(r.buckets) == sorted(counts)
        assert list(r.counts) == [counts[b] for b in sorted(counts)]


def test_code_point_length_counts_null_as_zero(spark):
    df = spark.createDataFrame([(None,), ("\U0001F600a",)], "t string")
    assert [r[0] for r in df.select(T.code_point_length("t")).collect()] == [0, 2]


def test_cleaning_runs_without_python_workers(spark, sf01):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        tables.posts(spark, sf01).select(T.clean_text("text")).explain()
    plan = out.getvalue()
    assert "Project" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_features_are_made_from_texts_counted_once(spark, tmp_path, capsys):
    # Invented posts, with a null and an empty text and a repeated row.
    rows = [(1, "Good :) day"), (2, None), (3, ""), (4, "good <b>day</b> day"), (4, "good <b>day</b> day")]
    df = spark.createDataFrame(rows, "id bigint, text string")
    model, got = features.fit_featurize(df, str(tmp_path / "counts"))
    assert got.columns == ["id", "text", "features"]
    want = features.featurize(features.fit_features(df), df)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) == sorted(map(str, features.featurize(model, df).collect()))
    got.explain()
    assert "regexp_replace" not in capsys.readouterr().out
