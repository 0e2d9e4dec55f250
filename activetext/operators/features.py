"""Text features: cleaning, tokens, hashed term counts and TF-IDF.

Two forms of the same computation:

- an ML ``Pipeline`` (cleaner -> tokenizer -> HashingTF(1000) -> IDF) whose
  fitted model is kept and applied to other frames, so the pool and the test
  set are scaled with document frequencies learned once from labelled posts;
- relational term tables (document frequency, idf, tf-idf per term) built
  from exploded tokens with ordinary aggregates.

Hashing is MurmurHash3 (x86, 32 bit, seed 42) of each token's UTF-8 bytes,
bucket = non-negative remainder modulo the width, as Spark ML's HashingTF.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from activetext.functions import text as T

NUM_FEATURES = 1000


class TextCleaner(
    Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds ``outputCol`` = the cleaned ``inputCol`` (see ``functions.text``)."""

    @keyword_only
    def __init__(self, inputCol: str = "text", outputCol: str = "text_clean"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOutputCol(), T.clean_text(self.getInputCol()))


class WordTokenizer(
    Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds ``outputCol`` = tokens of ``inputCol`` (null read as empty text)."""

    @keyword_only
    def __init__(self, inputCol: str = "text_clean", outputCol: str = "tokens"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOutputCol(), T.tokenize(self.getInputCol()))


def feature_pipeline(
    text_col: str = "text",
    num_features: int = NUM_FEATURES,
    use_stop_words: bool = False,
    output_col: str = "features",
) -> Pipeline:
    """Cleaner, tokenizer, optional stop-word filter, hashed counts, IDF."""
    stages = [
        TextCleaner(inputCol=text_col, outputCol="text_clean"),
        WordTokenizer(inputCol="text_clean", outputCol="tokens"),
    ]
    counted = "tokens"
    if use_stop_words:
        stages.append(StopWordsRemover(inputCol="tokens", outputCol="filtered"))
        counted = "filtered"
    stages += [
        HashingTF(inputCol=counted, outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol=output_col),
    ]
    return Pipeline(stages=stages)


def fit_features(df: DataFrame, **kwargs) -> PipelineModel:
    """Learn document frequencies from ``df`` (every row is a document)."""
    return feature_pipeline(**kwargs).fit(df)


def fit_featurize(df: DataFrame, folder: str, **kwargs) -> tuple[PipelineModel, DataFrame]:
    """:func:`fit_features` and the features of the same rows, with each text cleaned and counted once.

    The hashed counts are written to the new ``folder``, and read for the document frequencies and for the features.
    """
    *stages, idf = feature_pipeline(**kwargs).getStages()
    counted = df
    for stage in stages:
        counted = stage.transform(counted)
    counted = counted.select(*df.columns, idf.getInputCol())
    counted.write.parquet(folder)
    counted = df.sparkSession.read.schema(counted.schema).parquet(folder)
    fitted = idf.fit(counted)
    return PipelineModel([*stages, fitted]), fitted.transform(counted).drop(idf.getInputCol())


def featurize(model: PipelineModel, df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply a fitted feature model; helper columns are dropped.  Rows that have features keep them."""
    if model.stages[-1].getOutputCol() in df.columns:
        return df
    out = model.transform(df)
    return out.drop(*[c for c in ("text_clean", "tokens", "filtered", "tf") if c not in keep])


def features_array(c: Column | str = "features") -> Column:
    """The feature vector as array<float> (dense, one value per bucket)."""
    return vector_to_array(F.col(c) if isinstance(c, str) else c, "float32")


def hashed_counts(df: DataFrame, tokens: str = "tokens", num_features: int = NUM_FEATURES) -> DataFrame:
    """Add ``buckets`` (ascending distinct buckets hit) and ``counts`` per bucket."""
    hashed = HashingTF(inputCol=tokens, outputCol="_tf", numFeatures=num_features).transform(df)
    vector = F.unwrap_udt("_tf")  # sparse: only the buckets that were hit, in ascending order
    return hashed.select(*df.columns, vector["indices"].alias("buckets"), vector["values"].alias("counts"))


def with_tokens(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``tokens``: cleaned, tokenized text (null text read as empty)."""
    return posts.withColumn("tokens", T.tokenize(T.clean_text(text_col)))


def document_frequency(tokenized: DataFrame, tokens: str = "tokens") -> DataFrame:
    """term, df = rows whose token list contains the term at least once."""
    terms = tokenized.select(F.explode(F.array_distinct(F.col(tokens))).alias("term"))
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def idf_column(df_col: Column, n_docs: Column) -> Column:
    """ln((N + 1) / (df + 1))."""
    return F.log((n_docs + F.lit(1)).cast("double") / (df_col + F.lit(1)).cast("double"))


def inverse_document_frequency(tokenized: DataFrame, tokens: str = "tokens",
                               n_docs: int | None = None) -> DataFrame:
    """term, df, idf over the rows of ``tokenized``."""
    n = tokenized.count() if n_docs is None else n_docs
    freq = document_frequency(tokenized, tokens)
    return freq.select("term", "df", idf_column(F.col("df"), F.lit(n)).alias("idf"))


def term_counts(tokenized: DataFrame, key_cols: list[str], tokens: str = "tokens") -> DataFrame:
    """One row per (input row, distinct term): key columns, term, tf.

    Each row's tokens are sorted and runs of equal tokens counted inside the
    row (n log n per row), so no shuffle is needed to get term frequencies.
    """
    def at(arr, i):
        return F.try_element_at(arr, i)

    s, starts = F.col("_sorted"), F.col("_starts")
    n = F.size(s)
    run_starts = F.filter(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: (i <= n) & ((i == 1) | (at(s, i) != at(s, i - 1))),
    )
    pairs = F.transform(
        starts,
        lambda i, j: F.struct(
            at(s, i).alias("term"),
            (F.coalesce(at(starts, j + 2), n + 1) - i).cast("bigint").alias("tf"),
        ),
    )
    return (
        tokenized.select(*key_cols, F.array_sort(F.col(tokens)).alias("_sorted"))
        .withColumn("_starts", run_starts)
        .select(*key_cols, F.explode(pairs).alias("p"))
        .select(*key_cols, "p.term", "p.tf")
    )


def tfidf_terms(tokenized: DataFrame, key_cols: list[str], tokens: str = "tokens",
                n_docs: int | None = None) -> DataFrame:
    """key columns, term, tf, tfidf = tf * idf(term)."""
    idf = inverse_document_frequency(tokenized, tokens, n_docs).select("term", "idf")
    counts = term_counts(tokenized, key_cols, tokens)
    return counts.join(idf, "term", "inner").select(
        *key_cols, "term", "tf", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def top_terms(idf_table: DataFrame, k: int = 20) -> DataFrame:
    """The k terms of greatest df (ties by term), ranked 1..k."""
    top = idf_table.orderBy(F.col("df").desc(), F.col("term").asc()).limit(k)
    # The window runs over at most k rows.
    w = Window.orderBy(F.col("df").desc(), F.col("term").asc())
    return top.select(F.row_number().over(w).alias("rank"), "term", "df", "idf")
