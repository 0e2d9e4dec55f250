"""Language identification as mixture inference.

A document's words are drawn from a mixture of languages.  Letter trigrams, learned
from labelled texts, give every word a likelihood under each language; expectation-
maximisation estimates the document's language proportions from them, and languages
are added to a document's set only while the penalised likelihood rises.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKETS = 1 << 15
#: Labelled texts per language that the model is fitted on, about.
FIT_ROWS = 4_000
SLICE_CHARS = 1_000_000
ROUNDS = 10
#: Log-likelihood that one more language must add, besides half the log of the number of words.
PENALTY = 3.0


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed letter trigrams of all words, the place where each word starts, and words per text.

    A trigram may begin at the gap before a word and end at the gap behind it.
    """
    joined = "\n".join(texts).lower() + "\n\n"
    code = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[code]
    code = np.where(letter, code, 0).astype(np.uint32)
    before = np.concatenate([[np.uint32(0)], code[:-1]])
    mixed = (before * np.uint32(0x9E3779B1) ^ code * np.uint32(0x85EBCA77)) + np.roll(code, -1) * np.uint32(0xC2B2AE3D)
    mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(17)
    starts = letter & (before == 0)
    ends = np.cumsum([len(t.lower()) + 1 for t in texts])
    words = np.diff(np.concatenate([[0], np.cumsum(starts)[ends - 1]]))
    place = np.cumsum(letter)[starts] - 1
    return mixed[letter], place, words


def _slices(texts: pd.Series) -> Iterator[list[str]]:
    """Consecutive texts of about ``SLICE_CHARS`` characters together, one text at least."""
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= SLICE_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of the hashed trigrams (buckets by languages)."""

    languages: list[str]
    log_probability: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of each text; undetermined, 0 without a letter."""
        grams, place, words = _trigrams(texts)
        out, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        some = np.flatnonzero(words)
        if len(some) and self.languages:
            likelihood = np.stack([np.add.reduceat(row[grams], place) for row in self.log_probability], axis=1)
            best, score[some] = _main_language(likelihood / 3, words[some])  # a letter is in three trigrams
            out[some] = np.array(self.languages, object)[best]
        return out.tolist(), score


def _main_language(likelihood: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Most used language of each text and its share, from the words' log-likelihoods."""
    first = np.cumsum(words) - words
    alone = np.add.reduceat(likelihood, first, axis=0)
    top = likelihood.max(axis=1, keepdims=True)
    weight, n = np.exp(likelihood - top), alone.shape[1]
    base = np.add.reduceat(top[:, 0], first)

    def fit(allowed: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Proportions of the allowed languages in the texts ``of``, and the log-likelihood."""
        rows = np.repeat(np.isin(np.arange(len(words)), of), words)
        size, part = words[of], weight[rows]
        start = np.cumsum(size) - size
        share = allowed / allowed.sum(axis=1, keepdims=True)
        for _ in range(ROUNDS):
            joint = part * np.repeat(share, size, axis=0)
            total = joint.sum(axis=1, keepdims=True)
            share = np.add.reduceat(joint / np.maximum(total, 1e-300), start, axis=0) / size[:, None]
        total = (part * np.repeat(share, size, axis=0)).sum(axis=1)
        return share, np.add.reduceat(np.log(np.maximum(total, 1e-300)), start) + base[of]

    everything = np.arange(len(words))
    ranked = np.argsort(-fit(np.ones_like(alone), everything)[0], axis=1, kind="stable")
    chosen = np.zeros_like(alone)
    chosen[everything, alone.argmax(axis=1)] = 1
    share, reached, growing = chosen.copy(), alone.max(axis=1), everything
    for size in range(2, n + 1):
        wider = np.zeros((len(growing), n))
        np.put_along_axis(wider, ranked[growing, :size], 1, axis=1)
        shares, value = fit(wider, growing)
        better = value - reached[growing] > PENALTY + 0.5 * np.log(words[growing])
        growing, shares, value = growing[better], shares[better], value[better]
        share[growing], reached[growing] = shares, value
        if not len(growing):
            break
    best = share.argmax(axis=1)
    sure = np.exp(alone - alone.max(axis=1, keepdims=True))
    sure = np.where(share.max(axis=1) < 1, 1, sure.max(axis=1) / sure.sum(axis=1))
    return best, np.minimum(share[everything, best] * sure, 1)


def fit_languages(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> LanguageModel:
    """Learn trigram frequencies from rows (text, lang).

    About ``fit_rows`` texts of each language are drawn; rows with a null text or lang
    are left out.  Without any row the model knows no language.
    """
    labelled = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).dropna()
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32))
    drawn = labelled.sampleBy("lang", {k: min(1.0, fit_rows / n) for k, n in sizes.items()}, seed=7)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for lang, texts in pdf.groupby("lang")["text"]:
                found = sum(np.bincount(_trigrams(part)[0], minlength=BUCKETS) for part in _slices(texts))
                seen = np.flatnonzero(found)
                yield pd.DataFrame({"lang": lang, "gram": seen, "n": found[seen]})

    counts = drawn.mapInPandas(count, "lang string, gram int, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = counts.toPandas()  # at most one row per language and bucket
    languages = sorted(sizes)
    seen = np.full((len(languages), BUCKETS), 0.05)
    seen[[languages.index(x) for x in table["lang"]], table["gram"]] += table["n"]
    return LanguageModel(languages, np.log(seen / seen.sum(axis=1, keepdims=True)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and score from ``text`` alone; columns of these names are replaced.

    lang_pred is a language of the model, or ``und`` with score 0 where the text is null or
    has no letter.  score is the share of the text in that language, lowered where a text in
    one language could be in another.  Whole texts are read; repeated rows stay.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        parts = [model.predict(part) for part in _slices(texts)]
        return pd.DataFrame({
            "lang_pred": [x for langs, _ in parts for x in langs],
            "score": np.concatenate([scores for _, scores in parts] or [np.zeros(0)]),
        })

    docs = docs.drop("lang_pred", "score").withColumn("_found", predict(F.col("text").cast("string")))
    return docs.select(*[c for c in docs.columns if c != "_found"], "_found.lang_pred", "_found.score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the four fifths of them that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")
