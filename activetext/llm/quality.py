"""Quality filtering by weak supervision.

Rules vote good or bad on a document, or abstain.  Expectation-maximisation over the
counts of vote patterns estimates how often each rule is right about good and about bad
documents, and the posterior probability of a good document decides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activetext.llm.stored import StoredTables

SPACE = r"[\x20\x09-\x0D]+"
ROUNDS = 30
MIN_WORDS = 50


def measures(docs: DataFrame) -> DataFrame:
    """Counts over each whole text: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, and more."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", text.alias("t")).select(
        "doc_id", "t", F.array_remove(F.split("t", SPACE), "").alias("w"),
        F.filter(F.split("t", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    windows = F.when(F.size("w") < 3, F.array().cast("array<int>")).otherwise(F.sequence(F.lit(0), F.size("w") - 3))
    hashed = F.transform(windows, lambda i: F.struct(
        F.xxhash64(F.get("w", i), F.get("w", i + 1), F.get("w", i + 2)).alias("h"), i.alias("i")
    ))
    rows = rows.select(
        "doc_id", F.size("w").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("w", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("t", F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.regexp_count("t", F.lit(r"\p{L}[#*$%&|<>]|[#*$%&|<>]\p{L}")).cast("bigint").alias("n_joined_symbols"),
        F.regexp_count("t", F.lit(r"\p{Lu}")).cast("bigint").alias("n_capitals"),
        F.regexp_count("t", F.lit(r"[!?|]")).cast("bigint").alias("n_marks"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.sort_array(hashed).alias("s"),
    )

    def same(j: Column, x: Column) -> Column:
        return F.coalesce(F.get("s", j)["h"] == x["h"], F.lit(False))

    repeated = F.filter("s", lambda x, j: same(j - 1, x) | same(j + 1, x))
    rows = rows.withColumn("p", F.sort_array(F.transform(repeated, lambda x: x["i"]))).drop("s")
    covered = F.aggregate(F.transform("p", lambda i, j: F.least(F.lit(3), F.coalesce(F.get("p", j + 1) - i, F.lit(3)))),
                          F.lit(0).cast("bigint"), lambda total, n: total + n)
    return rows.withColumn("n_repeat_words", covered).drop("p")


def votes() -> dict[str, Column]:
    """The rules: 1 good, 0 bad, null where a rule has no opinion."""
    def share(part: str, whole: str, good: float, bad: float) -> Column:
        value = F.col(part) / F.greatest(F.col(whole), F.lit(1))
        return F.when(value <= good, 1).when(value >= bad, 0)

    length = F.col("word_chars") / F.greatest("n_words", F.lit(1))
    return {
        "long_enough": F.when(F.col("n_words") >= 2 * MIN_WORDS, 1).when(F.col("n_words") < MIN_WORDS, 0),
        "word_length": F.when(length.between(3, 10), 1).otherwise(0),
        "few_symbols": share("n_symbols", "n_words", 0.02, 0.1),
        "clean_words": share("n_joined_symbols", "n_words", 0.01, 0.05),
        "few_capitals": share("n_capitals", "word_chars", 0.1, 0.3),
        "few_marks": share("n_marks", "n_words", 0.05, 0.2),
        "new_lines": share("n_dup_lines", "n_lines", 0.1, 0.3),
        "new_phrases": share("n_repeat_words", "n_words", 0.2, 0.5),
    }


Accuracies = dict[str, tuple[float, float]]


def estimate_accuracies(patterns: list[tuple[dict[str, int | None], int]]) -> tuple[float, Accuracies]:
    """(share of good documents, {rule: (P(good vote | good), P(bad vote | bad))}) by expectation-maximisation.

    ``patterns`` are the combinations of votes with their numbers of documents.  Every
    estimate carries ten documents' worth of the starting belief that rules are right
    more often than not, and seldom vote against a good document.
    """
    rules = list(patterns[0][0]) if patterns else []
    good, right = 0.9, {r: (0.99, 0.6) for r in rules}
    for _ in range(ROUNDS):
        belief = [(votes, n, 1 / (1 + math.exp(-log_odds(votes, good, right)))) for votes, n in patterns]
        good = (sum(n * p for _, n, p in belief) + 9) / (sum(n for _, n, _ in belief) + 10)
        for r in rules:
            on_good = [sum(n * p for votes, n, p in belief if votes[r] == v) for v in (0, 1)]
            on_bad = [sum(n * (1 - p) for votes, n, p in belief if votes[r] == v) for v in (0, 1)]
            right[r] = (on_good[1] + 9.9) / (sum(on_good) + 10), (on_bad[0] + 6) / (sum(on_bad) + 10)
    return good, right


def evidence(on_good: float, on_bad: float) -> tuple[float, float]:
    """What a bad and a good vote of a rule add to the log-odds of a good document."""
    return math.log((1 - on_good) / on_bad), math.log(on_good / (1 - on_bad))


def log_odds(votes: dict[str, int | None], good: float, right: Accuracies) -> float:
    """Log-odds of a good document with these votes."""
    cast = [evidence(*right[r])[v] for r, v in votes.items() if v is not None]
    return math.log(good / (1 - good)) + sum(cast)


def posterior(good: float, right: Accuracies) -> Column:
    """Probability of a good document from its votes."""
    total = F.lit(math.log(good / (1 - good)))
    for rule, accuracy in right.items():
        on_bad_vote, on_good_vote = evidence(*accuracy)
        total += F.when(F.col(rule) == 1, on_good_vote).when(F.col(rule) == 0, on_bad_vote).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def quality_filter(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """A verdict for every row of ``docs`` (doc_id, text; other columns are not read).

    Returns doc_id, the counts of :func:`measures`, base_failed (under 50 words, or over half
    of the words in repeated phrases), quality (posterior probability of a good document)
    and kept.  A null text has no words and fails; repeated rows are judged each.
    """
    tables, rules = StoredTables(docs.sparkSession, "quality"), votes()
    rows = tables.put(measures(docs).select("*", *[vote.alias(name) for name, vote in rules.items()]))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    # The base checks remove the others anyway, and would be all that a bad document is taken for.
    patterns = rows.where(~failed).groupBy(*rules).count().collect()  # at most 3 to the number of rules
    quality = posterior(*estimate_accuracies([({r: p[r] for r in rules}, p["count"]) for p in patterns]))
    rows = rows.select("*", failed.alias("base_failed"), quality.alias("quality")).drop(*rules)
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict on every document."""
    rows = quality_filter(spark.read.parquet(f"{folder}/documents.parquet"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       "base_failed", "kept", "quality")
