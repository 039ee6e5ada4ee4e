"""Salted joins equal plain joins, whatever keys are listed as hot."""

import pytest
from pyspark.sql import functions as F
from corate.operators.skew import copied_join, hot_keys, salted_join


@pytest.fixture(scope="module")
def big(spark):
    # Key 1 is hot and has exact repeats; key 9 has no match on the small side.
    rows = [(1, i % 7, float(i % 3)) for i in range(60)] + [(1, 0, 0.0)] * 5
    rows += [(k, k * 10, 1.0) for k in (2, 3, 4, 9)]
    return spark.createDataFrame(rows, "k long, v long, w double")


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, "e")], "k long, tag string")


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("hot_rows, max_keys", [(4, 10), (1, 1), (1000, 10)])
@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, big, small, how, hot_rows, max_keys):
    counts = big.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    hot = hot_keys(counts, "k", "n", hot_rows, max_keys)
    right = small if how == "inner" else small.dropDuplicates(["k"])
    got = salted_join(big, right, "k", how, hot)
    assert got.columns == big.join(right, "k", how).columns
    assert rows_of(got) == rows_of(big.join(right, "k", how))


def test_hot_keys_hold_a_share_of_all_rows(spark, big):
    counts = big.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    assert [(r.k, r._salts) for r in hot_keys(counts, "k", "n", 10, 5).collect()] == [(1, 7)]
    assert hot_keys(counts, "k", "n", 4, 1).count() == 0
    assert hot_keys(counts, "k", "n", 1000, 5).count() == 0


def test_unsupported_join_type(big, small):
    with pytest.raises(ValueError):
        salted_join(big, small, "k", "left", small)


def test_copied_join_deals_one_key_to_many_tasks(spark, big, small):
    copies = F.when(F.col("k") == 1, 16).otherwise(1)
    got = copied_join(big, small, "k", "v", copies)
    assert got.columns == big.join(small, "k").columns
    assert rows_of(got) == rows_of(big.join(small, "k"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = copied_join(big, small, "k", "v", copies).where("k = 1").select(F.spark_partition_id()).distinct().count()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert tasks > 1
