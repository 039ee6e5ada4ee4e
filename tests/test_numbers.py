"""Exact sums and report numbers at the edges of their ranges."""

import pytest
from pyspark.sql import functions as F

from corate.functions import exact_sum
from corate.operators.prepare import latest_interactions


@pytest.mark.parametrize(
    "values, total",
    [
        ([0.1, 0.2], 0.3),
        ([-1.5, 0.25, -0.25], -1.5),
        ([1e-10, 1e-10], 0.0),
        ([8e9, 8e9, 8e9], 2.4e10),
        ([1e12, 0.5], 1e12 + 0.5),
        ([-3e300, 1.0], -3e300),
    ],
)
def test_exact_sum(spark, values, total):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert df.agg(exact_sum(F.col("v"))).first()[0] == total


def test_latest_interactions(spark):
    rows = [(1, 1, 5.0, "2024-01-01"), (1, 1, 0.0, "2024-01-02"), (1, 2, 3.0, "2024-01-01"), (1, 2, 4.0, "2024-01-01"), (1, 2, 4.0, "2024-01-01")]
    ratings = spark.createDataFrame(rows, "user_id long, item_id long, score double, received_at string")
    assert sorted(r[:3] for r in latest_interactions(ratings).collect()) == [(1, 1, 0.0), (1, 2, 4.0)]
