"""Choice of the most uncertain posts, and safe replacement of tables."""

from __future__ import annotations

import random

import pytest

from activetext.operators import selection


@pytest.mark.parametrize("amount", [1, 7, 40, 199, 500])
def test_ties_to_nine_decimals_go_to_the_smaller_id(spark, amount):
    rng = random.Random(amount)
    rows = [(k, k, rng.choice([0.1, 0.2, 0.3]) + rng.random() * 1e-12) for k in rng.sample(range(1000), 200)]
    df = spark.createDataFrame(rows, "id bigint, row bigint, u double").repartition(5)
    want = {r[0] for r in sorted(rows, key=lambda r: (-round(r[2], 9), r[0]))[:amount]}
    assert {r.id for r in selection.select_top_uncertain(df, amount).collect()} == want
    flagged = selection.flag_top_uncertain(df, amount, row_id="row").collect()
    assert {r.id for r in flagged if r.query} == want and len(flagged) == len(rows)
