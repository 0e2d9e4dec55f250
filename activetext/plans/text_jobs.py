"""Text jobs over the labelled posts: cleaning steps, tokens and term tables.

Each job takes a session and a data folder and returns a DataFrame; nothing
is collected.  Every row of ``tweets`` is a document (repeats count again).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from activetext.functions import text as T
from activetext.operators import features as FT
from activetext.plans import tables
from activetext.session import new_run_dir


def _text_step(spark: SparkSession, folder: str, step) -> DataFrame:
    return tables.posts(spark, folder).select("id", step("text").alias("text_out"))


def strip_html(spark: SparkSession, folder: str) -> DataFrame:
    return _text_step(spark, folder, T.strip_html)


def strip_url(spark: SparkSession, folder: str) -> DataFrame:
    return _text_step(spark, folder, T.strip_url)


def replace_emoticons(spark: SparkSession, folder: str) -> DataFrame:
    return _text_step(spark, folder, T.replace_emoticons)


def expand_slang(spark: SparkSession, folder: str) -> DataFrame:
    return _text_step(spark, folder, T.expand_slang)


def strip_punctuation(spark: SparkSession, folder: str) -> DataFrame:
    return _text_step(spark, folder, T.strip_punctuation)


def lowercase(spark: SparkSession, folder: str) -> DataFrame:
    return _text_step(spark, folder, T.lowercase)


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    return tables.posts(spark, folder).select("id", T.clean_text("text").alias("text_clean"))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    return tables.posts(spark, folder).select(
        "id", T.tokenize(T.clean_text("text")).alias("tokens")
    )


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    tokens = T.tokenize(T.clean_text("text"))
    return tables.posts(spark, folder).select("id", T.remove_stop_words(tokens).alias("filtered"))


def hashing_tf(spark: SparkSession, folder: str) -> DataFrame:
    tokenized = FT.with_tokens(tables.posts(spark, folder)).select("id", "tokens")
    return FT.hashed_counts(tokenized).select("id", "buckets", "counts")


def _tokenized(spark: SparkSession, folder: str) -> DataFrame:
    return FT.with_tokens(tables.posts(spark, folder)).select("id", "tokens")


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return FT.document_frequency(_tokenized(spark, folder))


def idf(spark: SparkSession, folder: str) -> DataFrame:
    return FT.inverse_document_frequency(_tokenized(spark, folder))


def tfidf_terms(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF per (post, term).

    Both branches (document frequency per term, term counts per post) need
    the tokens, so they are written once to the shared folder and read twice
    instead of cleaning every text twice; the stored table also cuts the
    lineage.  The join by term stays a shuffle join that adaptive execution
    splits for a very frequent term, or a broadcast when the vocabulary is
    measured small.
    """
    stored = f"{new_run_dir(spark, 'post-tokens')}/tokens"
    _tokenized(spark, folder).write.parquet(stored)
    return FT.tfidf_terms(spark.read.parquet(stored), ["id"])


def top_terms(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return FT.top_terms(FT.inverse_document_frequency(_tokenized(spark, folder)), k)


def featurize_posts(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """1000-wide TF-IDF per post; the fitted model learns idf from these posts.

    The model is saved at ``model_path``, so that ``PipelineModel.load`` can apply it to other posts.
    """
    run_dir = new_run_dir(spark, "feature-model")
    posts = tables.posts(spark, folder).select("id", "target", "text")
    model, featurized = FT.fit_featurize(posts, f"{run_dir}/counts")
    model.save(model_path or f"{run_dir}/model")
    return featurized.select("id", "target", FT.features_array("features").alias("features"))


def featurize_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Pool vectors scaled by idf learned once from the labelled posts."""
    model = FT.fit_features(tables.posts(spark, folder))
    pool = tables.pool(spark, folder)
    return FT.featurize(model, pool).select("id", FT.features_array("features").alias("features"))
