"""Column helpers for texts cut into words."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, computed once per row.

    A filter that the optimiser moves below a projection takes the projection's expressions
    along; an array that they use for every element would then be built for every element.
    """
    return F.transform(F.array(value), body)[0]


def plain_words(text: Column) -> Column:
    """The runs of letters and digits of a text in lower case; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles(words: Column, length: int) -> Column:
    """Distinct hashes of the runs of ``length`` words; none for fewer words."""
    def of(w: Column) -> Column:
        starts = F.when(F.size(w) >= length, F.sequence(F.lit(0), F.size(w) - length))
        starts = F.coalesce(starts, F.array().cast("array<int>"))
        return F.array_distinct(F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(length)])))

    return bind(words, of)
