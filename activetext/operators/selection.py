"""Uncertainty sampling: which pool posts to send for labelling.

Uncertainty is 1 - the larger class probability.  Three selection rules:

- ``select_top_uncertain``: the k most uncertain rows of the whole pool, ties
  by smaller id (the default of a round).
- ``select_per_batch``: batches of ``batch_size`` rows in id order; in each,
  the ceil(n_b * f) most uncertain rows, f = amount / pool size.
- ``select_per_arrow_batch``: the same rule applied to whatever batches of
  rows the engine hands to a vectorised Python function, so the result
  depends on the physical layout.  Kept for comparison with older runs.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.window import Window

from activetext.operators.ordering import RANK, TOP_N_LIMIT, rank_rows, take_first


def uncertainty(p_pos: Column | str) -> Column:
    """1 - max(p, 1 - p) for the probability of the positive class."""
    p = F.col(p_pos) if isinstance(p_pos, str) else p_pos
    return F.lit(1.0) - F.greatest(p, F.lit(1.0) - p)


def with_current_scores(pool: DataFrame, scores: DataFrame) -> DataFrame:
    """``pool`` with n_new_samples, p_pos and u of each post's latest valid score.

    A score is valid when p_pos lies in [0, 1].  Equal times go to the model with more
    samples, then to the greater p_pos; a post without a valid score has nulls.
    """
    latest = F.struct("scored_at", "n_new_samples", "p_pos")
    current = scores.where("p_pos between 0 and 1").groupBy("id").agg(F.max(latest).alias("s"))
    current = current.select("id", "s.n_new_samples", "s.p_pos", uncertainty(F.col("s.p_pos")).alias("u"))
    return pool.join(current, "id", "left")


def query_size(amount: int, pool_rows: int) -> int:
    return max(0, min(amount, pool_rows))


def uncertainty_order(u: str = "u", key: str = "id", tiebreak: str | None = None) -> list[Column]:
    """Most uncertain first; uncertainties equal to nine decimals are ties, which go to the smaller key."""
    order = [F.round(u, 9).desc(), F.col(key).asc()]
    if tiebreak:
        order.append(F.col(tiebreak).asc())
    return order


def select_top_uncertain(
    scored: DataFrame, amount: int, u: str = "u", key: str = "id",
    tiebreak: str | None = None, pool_rows: int | None = None,
) -> DataFrame:
    """The k = min(amount, pool rows) rows of greatest uncertainty."""
    n = scored.count() if pool_rows is None else pool_rows
    k = query_size(amount, n)
    return take_first(scored, k, uncertainty_order(u, key, tiebreak))


def flag_top_uncertain(
    scored: DataFrame, amount: int, row_id: str, u: str = "u", key: str = "id",
    pool_rows: int | None = None,
) -> DataFrame:
    """Every pool row with ``query`` = True for the selected rows, else False.

    ``row_id`` tells repeated pool rows apart.  Up to ``TOP_N_LIMIT`` chosen
    rows, their ids (one long each) are broadcast to flag the pool in place;
    beyond that the whole pool is ranked instead.
    """
    n = scored.count() if pool_rows is None else pool_rows
    k = query_size(amount, n)
    order = uncertainty_order(u, key, row_id)
    if k > TOP_N_LIMIT:
        ranked = rank_rows(scored, order)
        return ranked.withColumn("query", F.col(RANK) <= k).drop(RANK)
    narrow = scored.select(F.round(u, 9).alias(u), key, row_id)
    chosen = take_first(narrow, k, order)
    marked = chosen.select(row_id, F.lit(True).alias("query"))
    return scored.join(F.broadcast(marked), row_id, "left").withColumn(
        "query", F.coalesce(F.col("query"), F.lit(False))
    )


def select_per_batch(
    scored: DataFrame, amount: int, batch_size: int = 10_000,
    u: str = "u", key: str = "id", pool_rows: int | None = None,
) -> DataFrame:
    """Per id-ordered batch, the ceil(n_b * amount / pool rows) most uncertain.

    Batches hold at most ``batch_size`` rows, so the per-batch window sorts a
    bounded group in each task.
    """
    n = scored.count() if pool_rows is None else pool_rows
    if n == 0:
        return scored.select(F.lit(0).alias("batch"), key, u).limit(0)
    f = amount / n
    ranked = rank_rows(scored, [F.col(key)])
    batched = ranked.withColumn("batch", ((F.col(RANK) - 1) / batch_size).cast("int")).drop(RANK)
    if f >= 1:
        return batched.select("batch", key, u)
    in_batch = Window.partitionBy("batch").orderBy(*uncertainty_order(u, key))
    size = Window.partitionBy("batch")
    return (
        batched.withColumn("_n", F.count(F.lit(1)).over(size))
        .withColumn("_r", F.row_number().over(in_batch))
        .filter(F.col("_r") <= F.ceil(F.col("_n") * F.lit(f)))
        .select("batch", key, u)
    )


def select_per_arrow_batch(scored: DataFrame, amount: int, u: str = "u",
                           pool_rows: int | None = None) -> DataFrame:
    """Flag the most uncertain rows inside each Arrow batch of each task.

    The fraction f = amount / pool rows is applied to every batch the engine
    hands over (at most ``spark.sql.execution.arrow.maxRecordsPerBatch``
    rows), as ceil(n_b * f) rows of that batch.
    """
    n = scored.count() if pool_rows is None else pool_rows
    f = amount / n if n else 1.0

    @pandas_udf("boolean")
    def most_uncertain_in_batch(values: pd.Series) -> pd.Series:
        size = len(values)
        if f >= 1:
            return pd.Series([True] * size)
        take = math.ceil(size * f)
        flags = pd.Series([False] * size)
        if take:
            order = values.to_numpy().argsort(kind="stable")[::-1][:take]
            flags.iloc[order] = True
        return flags

    return scored.withColumn("query", most_uncertain_in_batch(F.col(u)))
