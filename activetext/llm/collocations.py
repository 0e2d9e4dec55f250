"""Phrases whose words occur together far more often than apart.

Every word starts one window of up to four words, the longest that stays within its piece of
text; a shorter one is filled up with padding.  Only these windows are counted.  How often a
shorter phrase occurs is the sum over the windows that begin with it, which a ROLLUP over the
window's columns gives for all lengths at once.

Most windows occur once or twice, and would fill the shuffle for nothing.  So it is found out
first where they may end early: pairs of neighbouring words are counted by their hashes, then
triples of frequent pairs.  The frequent ones are marked in small bit tables; a run without a mark
is in no phrase that is wanted, and a window ends before its last word.  A run that shares a mark
by chance only makes a window longer, not a count wrong.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from activetext.llm.marks import mark_table, marked
from activetext.llm.stored import StoredTables

LONGEST = 4
NO_LANGUAGE = "und"
WORDS = [f"w{k}" for k in range(1, LONGEST + 1)]
#: Parts that a language's phrases are ranked in first.
RANK_PARTS = 64
SLICE_CHARS = 1_000_000
#: A byte that UTF-8 never uses stands for the end of a piece.
BREAK = b"\xff"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 10)


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """(lang, word codes, vocabulary) of groups of texts in one language; code 0 ends a piece."""
    for pdf in batches:
        for lang, texts in pdf.groupby("lang")["text"]:
            size = texts.str.len().cumsum() // SLICE_CHARS
            for _, part in texts.groupby(size):
                raw = BREAK.join(t.encode("utf-8", "surrogatepass").translate(_PLAIN) for t in part)
                words = [BREAK, *raw.replace(BREAK, b" \xff ").split(), *[BREAK] * LONGEST]
                yield lang, *pd.factorize(np.array(words, object))


def _known_runs(
    lang: str, codes: np.ndarray, vocabulary: np.ndarray, marks: list[np.ndarray]
) -> tuple[list[np.ndarray], np.ndarray]:
    """Which runs of two words, three and so on, by their first words, may be frequent; and hashes of the last.

    The runs lie in one piece, and their shorter runs are all marked; the last are one word
    longer than those that ``marks`` has tables for.
    """
    seed = xxh64_intdigest(lang.encode("utf-8", "surrogatepass")) & 0xFFFFFFFF
    word = np.array([xxh64_intdigest(w, seed) for w in vocabulary], np.uint64)[codes]
    run, may, found = word, codes > 0, []
    for table in [*marks, None]:
        may = may[:-1] & may[1:]
        run = (run[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ word[1 - len(run) :]) * np.uint64(0xD6E8FEB86659FD93)
        run ^= run >> np.uint64(32)
        if table is not None:
            may &= marked(table, run.view(np.int64))
        found.append(may)
    return found, run.view(np.int64)


def _count_runs(batches: Iterator[pd.DataFrame], marks: list[np.ndarray]) -> Iterator[pd.DataFrame]:
    """Hashes of the runs one word longer than the marked ones, with their counts."""
    for lang, codes, vocabulary in _slices(batches):
        found, run = _known_runs(lang, codes, vocabulary, marks)
        run, n = np.unique(run[found[-1]], return_counts=True)
        yield pd.DataFrame({"run": run, "n": n.astype(np.int32)})


def _count_windows(batches: Iterator[pd.DataFrame], marks: list[np.ndarray]) -> Iterator[pd.DataFrame]:
    """The longest windows that may be frequent, with their counts."""
    for lang, codes, vocabulary in _slices(batches):
        n = len(codes) - LONGEST
        found, _ = _known_runs(lang, codes, vocabulary, marks)
        lead = {w: np.where(may[:n], codes[k : k + n], 0) for k, (w, may) in enumerate(zip(WORDS, [codes > 0, *found], strict=True))}
        windows = pd.DataFrame(lead)
        windows = windows[windows["w1"] > 0].groupby(WORDS, sort=False).size().reset_index(name="n")
        text = np.array(["", *[w.decode("utf-8", "surrogatepass") for w in vocabulary[1:]]], object)
        yield windows.assign(lang=lang, **{w: text[windows[w]] for w in WORDS})[["lang", *WORDS, "n"]]


def frequent_runs(texts: DataFrame, tables: StoredTables, least: int) -> list[np.ndarray]:
    """A bit table for runs of two words and one for three, with marks for all that occur ``least`` times or more."""
    marks: list[np.ndarray] = []
    for _ in range(2, LONGEST):
        known = texts.sparkSession.sparkContext.broadcast(marks)
        runs = texts.mapInPandas(lambda batches, known=known: _count_runs(batches, known.value), "run bigint, n int")
        runs = tables.put(runs.groupBy("run").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("run"))
        marks = [*marks, mark_table(runs)]
    return marks


def phrase_counts(texts: DataFrame, tables: StoredTables, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases (lang, words, a) of up to four words that occur ``least`` times, and all words (lang, n)."""
    marks = texts.sparkSession.sparkContext.broadcast(frequent_runs(texts, tables, least))
    schema = ", ".join(["lang string", *[f"{w} string" for w in WORDS], "n bigint"])
    windows = texts.mapInPandas(lambda batches: _count_windows(batches, marks.value), schema)
    windows = windows.groupBy("lang", *WORDS).agg(F.sum("n").alias("n"))
    sums = windows.rollup("lang", *WORDS).agg(F.sum("n").alias("a"))
    # What is rolled up is null, padding is empty: a phrase's own row has nothing but words.
    padded = F.exists(F.array(*WORDS), lambda w: w == "")
    words = F.filter(F.array(*WORDS), lambda w: w.isNotNull())
    sums = sums.where(F.col("lang").isNotNull() & ~F.coalesce(padded, F.lit(False)))
    sums = tables.put(sums.where(F.col("w1").isNull() | (F.col("a") >= least)).select("lang", words.alias("words"), "a"))
    return sums.where(F.size("words") > 0), sums.where(F.size("words") == 0).select("lang", F.col("a").alias("n"))


def _parts(shortest: int) -> Column:
    """All shorter runs of a phrase's words, of ``shortest`` words at least."""
    size = F.size("words")
    return F.flatten(F.transform(F.sequence(F.lit(shortest), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda start: F.slice("words", start, n)
    )))


def collocations(
    docs: DataFrame, least: int = 30, absorbed: int = 80, top: int = 2000, scale: int = 2_000_000
) -> DataFrame:
    """The ``top`` best phrases of two to four words per language of ``docs`` (lang, text).

    Texts are lower-cased (A to Z) and cut into pieces at ``.,;:!?`` and line ends, pieces into
    words at spaces and tabs.  A phrase that occurs ``a`` >= ``least`` times is cut in two where
    its parts, l and r times found, give the lowest score, floor(scale * a / (l + r)).  It is
    dropped where a longer phrase of at least ``absorbed`` percent of its count holds it.
    Returns lang, rank (from 1), phrase, a, l, r, n (words of the language), score.

    A null text is empty and a null lang ``und``; other columns are not read.  Repeated rows
    count each time.  Ties go to the more frequent, then to the lesser phrase in byte order.
    """
    tables = StoredTables(docs.sparkSession, "collocations")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE))
    texts = docs.select(lang.alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    phrases, totals = phrase_counts(texts, tables, least)
    candidates = phrases.where(F.size("words") > 1)

    cuts = F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda k: F.struct(
        k.alias("k"), F.slice("words", F.lit(1), k).alias("first"), F.slice("words", k + 1, F.size("words") - k).alias("rest"),
    ))
    cut = candidates.select("lang", "words", "a", F.explode(cuts).alias("cut")).select("lang", "words", "a", "cut.*")
    for part, count in (("first", "l"), ("rest", "r")):
        cut = cut.join(phrases.select("lang", F.col("words").alias(part), F.col("a").alias(count)), ["lang", part])
    exact = F.expr(f"cast((cast(a as decimal(20, 0)) * {scale}BD) div (cast(l as decimal(20, 0)) + r) as bigint)")
    lowest = F.min(F.struct(exact.alias("score"), "k", "l", "r")).alias("s")
    scored = cut.groupBy("lang", "words", "a").agg(lowest).select("lang", "words", "a", "s.l", "s.r", "s.score")

    held = candidates.where(F.size("words") > 2).select("lang", F.explode(_parts(2)).alias("words"), "a")
    held = held.groupBy("lang", "words").agg(F.max("a").alias("longer"))
    scored = scored.join(held, ["lang", "words"], "left")
    share = F.expr(f"cast(longer as decimal(20, 0)) * 100BD >= cast(a as decimal(20, 0)) * {absorbed}BD")
    scored = scored.where(~F.coalesce(share, F.lit(False))).withColumn("phrase", F.array_join("words", " "))

    best = scored.withColumn("part", F.pmod(F.hash("phrase"), F.lit(RANK_PARTS)))
    for group in (["lang", "part"], ["lang"]):  # the best of every part first, so that no task ranks a whole language
        order = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of each language in all documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
