"""Physical plans: the shapes the recommender relies on at scale."""

import pytest
from pyspark.sql import functions as F

from corate import Params, session
from corate.operators import prepare, scoring, similarity, skew
from corate.sources import as_interactions
from corate.plans import recommender
from tests import fixtures as fx
from tests.conftest import interactions


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def parquet_rows(spark, tmp_path_factory):
    # Plans of known tiny in-memory inputs skip some operators, so read Parquet.
    path = str(tmp_path_factory.mktemp("rows") / "rows.parquet")
    interactions(spark, fx.SAMPLE_ROWS * 3).write.parquet(path)
    return spark.read.parquet(path)


def test_no_python_and_no_cartesian(spark, parquet_rows):
    prepared = recommender.prepare_interactions(parquet_rows, Params())
    nb = recommender.neighbors_from(prepared, Params())
    recs = recommender.recommendations_from(prepared, nb, Params())
    for plan in (physical(nb), physical(recs)):
        assert "EvalPython" not in plan and "ArrowEval" not in plan
        assert "Cartesian" not in plan and "NestedLoopJoin" not in plan


def test_the_user_gate_is_joined_once(spark, parquet_rows):
    prepared = recommender.prepare_interactions(parquet_rows, Params(), once=True)
    nb = recommender.neighbors_from(prepared, Params())
    for df in (nb, recommender.recommendations_from(prepared, nb, Params())):
        assert "ReadSchema: struct<user_id" not in physical(df)  # the gate and its join read users; nothing after them does
    assert "ReadSchema: struct<user_id" in physical(recommender.item_neighbors(parquet_rows, Params()))


def test_top_k_is_limited_before_the_shuffle(spark, parquet_rows):
    nb = recommender.item_neighbors(parquet_rows, Params())
    recs = recommender.recommend(parquet_rows, nb, Params())
    for df in (nb, recs):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("WindowGroupLimit") >= 2, plan


def test_pair_distinct_runs_in_join_partitions(spark, parquet_rows):
    rows = recommender.prepare_interactions(parquet_rows, Params()).rows
    pairs = similarity.distinct_pair_products(similarity.co_rated_pairs(rows, 1))
    plan = pairs._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        executed = physical(pairs)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    above_join = executed.split("SortMergeJoin")[0]
    assert "Exchange" not in above_join, executed


def test_hot_user_is_paired_by_many_buckets(spark):
    # One made-up account rates 60 items; everyone else rates two.
    rows = [(1, i, float(1 + i % 5)) for i in range(60)]
    rows += [(u, u % 60, 1.0) for u in range(2, 40)] + [(u, (u * 7) % 60, 2.0) for u in range(2, 40)]
    df = interactions(spark, rows)
    small = similarity.co_rated_pairs(df, chunk_rows=8)
    buckets = small.where(F.col("user_id") == 1).select("pair_bucket").distinct().count()
    assert buckets > 1
    whole = similarity.co_rated_pairs(df, chunk_rows=10_000)
    key = lambda r: (r.user_id, r.item_a, r.item_b, r.product)
    assert sorted(map(key, small.collect())) == sorted(map(key, whole.collect()))
    assert small.where(F.col("user_id") == 1).count() == 60 * 59 // 2


def test_hot_account_is_spread_over_tasks(spark):
    # Made-up skew: half of all rows belong to one shared account (user 0).
    rows = spark.range(0, 400_000, 1, 16).select(
        F.when(F.col("id") % 2 == 0, F.lit(0)).otherwise(F.col("id") / 8).cast("long").alias("user_id"),
        (F.col("id") % 97).alias("item_id"),
        ((F.col("id") % 5) + 1).cast("double").alias("score"),
    )
    params = Params(hot_key_rows=10_000, max_hot_keys=5)
    per_user = prepare.user_counts(rows)
    hot = skew.hot_keys(per_user, "user_id", "n_rows", params.hot_key_rows, params.max_hot_keys)
    assert [(r.user_id, r._salts) for r in hot.collect()] == [(0, 21)]
    counts = per_user.select("user_id", F.col("n_rows"))
    # Measure the join's own partitions: no broadcast, no coalescing of small ones.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = skew.salted_join(rows, counts, "user_id", "inner", hot)
        per_task = joined.where(F.col("user_id") == 0).groupBy(F.spark_partition_id()).count()
        sizes = [r["count"] for r in per_task.collect()]
        plain = rows.join(counts, "user_id")
        assert joined.count() == plain.count() == 400_000
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 200_004 and max(sizes) < 150_000, sizes
    prepared = recommender.prepare_interactions(rows, params)
    unsalted = recommender.prepare_interactions(rows, Params())
    key = lambda r: tuple(r)
    assert sorted(map(key, prepared.history.collect())) == sorted(map(key, unsalted.history.collect()))


def test_building_a_fit_runs_no_job(spark, parquet_rows):
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    model = recommender.fit(parquet_rows, Params())
    model.tagged()
    assert set(tracker.getJobIdsForGroup(None)) == before
    model.unpersist()


def test_scan_reads_three_columns_with_filters_pushed(spark, tmp_path):
    path = str(tmp_path / "ratings.parquet")
    spark.createDataFrame(
        [(1, 2, 3.0, "app", 0)], "user_id long, item_id long, score double, source string, extra int"
    ).write.parquet(path)
    rows = as_interactions(spark.read.parquet(path), on_invalid="drop")
    nb = recommender.item_neighbors(rows, Params())
    plan = nb._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for line in scans:
        assert "ReadSchema: struct<user_id:bigint,item_id:bigint,score:double>" in line, line
        assert "IsNotNull(score)" in line, line


def test_pairing_gets_tasks_by_the_pairs_it_makes(spark, monkeypatch):
    rows = interactions(spark, [(user, item, 1 + item % 3) for user in range(100) for item in range(60)])
    monkeypatch.setattr(similarity, "PAIRS_PER_TASK", 10_000)
    products = recommender.pair_products(recommender.prepare_interactions(rows, Params(), once=True))
    assert products.rdd.getNumPartitions() == 7
    assert products.count() == 100 * 60 * 59 // 2
    monkeypatch.undo()
    assert similarity.pairing_tasks(recommender.prepare_interactions(rows, Params()).rows) is None


def test_sums_and_candidates_get_tasks_by_their_number(spark, monkeypatch):
    rows = interactions(spark, [(user, item, 1 + item % 3) for user in range(100) for item in range(60)])
    monkeypatch.setattr(similarity, "PAIRS_PER_TASK", 10_000)
    monkeypatch.setattr(scoring, "CANDIDATES_PER_TASK", 20_000)
    prepared = recommender.prepare_interactions(rows, Params(), once=True)
    pairs = recommender.passing_pairs(prepared)
    assert pairs.rdd.getNumPartitions() == 7
    assert pairs.count() == 60 * 59 // 2
    contributions = recommender.contributions_from(prepared, recommender.neighbors_of_pairs(pairs))
    assert contributions.rdd.getNumPartitions() == 100 * 60 * 30 // 20_000 + 1


def test_a_large_table_gets_more_shuffle_partitions_in_a_session_of_its_own(spark, monkeypatch):
    table, before = spark.range(1000), spark.conf.get("spark.sql.shuffle.partitions")
    assert session.sized_session(spark, table) is spark
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 100)
    sized = session.sized_session(spark, table)
    assert sized.conf.get("spark.sql.shuffle.partitions") == "11"
    assert sized.conf.get("spark.sql.session.timeZone") == spark.conf.get("spark.sql.session.timeZone")
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_partitions_of_a_large_table_are_merged_into_small_ones_only(spark, monkeypatch):
    merged, before = "spark.sql.adaptive.advisoryPartitionSizeInBytes", spark.conf.get("spark.sql.shuffle.partitions")
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 100)
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        sized = session.sized_session(spark, spark.range(1000))
        assert sized.conf.get("spark.sql.shuffle.partitions") == "50"
        assert sized.conf.get(merged) == "16m" != spark.conf.get(merged)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_candidates_of_a_user_meet_in_one_task_unless_they_are_too_many(spark):
    pairs = [(user, 1, item, 0.5, 1.0) for user in range(1, 9) for item in range(100)]
    candidates = spark.createDataFrame(pairs, "user_id long, source_id long, item_id long, similarity double, score double")
    history = spark.createDataFrame([(1, 5, 3.0, True), (1, 6, 3.0, False), (2, 7, 3.0, True)], "user_id long, item_id long, score double, is_seed boolean")
    busy = spark.createDataFrame([(1, 16)], "user_id long, _salts int")
    left = scoring.drop_seen_candidates(candidates, history, 8, busy)
    assert {(u, i) for u, _, i, *_ in pairs} - {(r.user_id, r.item_id) for r in left.collect()} == {(1, 5), (2, 7)}
    assert left.count() == len(pairs) - 2
    tasks = left.select("user_id", F.spark_partition_id().alias("task")).distinct().groupBy("user_id").count().collect()
    assert all((r["count"] > 1) == (r.user_id == 1) for r in tasks) and len(tasks) == 8


def test_norms_join_the_rows_and_not_their_pairs(spark):
    rows = interactions(spark, fx.SAMPLE_ROWS)
    prepared = recommender.prepare_interactions(rows, Params())
    norms = similarity.item_squared_norms(prepared.rows)
    dots, known = (similarity.pair_dot_products(recommender.pair_products(prepared, Params(), n)) for n in (None, norms))
    assert sorted(similarity.pair_cosine(known).collect()) == sorted(similarity.pair_cosine(dots, norms).collect()) != []


def test_wanted_pairs_are_found_without_pairing_zeros(spark, monkeypatch):
    zeros = [(user, item, 0) for user in (1, 2) for item in range(10, 40)]
    rows = interactions(spark, [(1, 1, 2), (1, 2, 3), (1, 3, -1), (2, 1, 5), (2, 4, 2), (3, 5, 1), (3, 6, 1), *zeros])
    wanted = spark.createDataFrame([(1, 2), (1, 3), (1, 10), (10, 11), (1, 5), (2, 4)], "item_a long, item_b long")
    paired, products = [], recommender.pair_products
    monkeypatch.setattr(recommender, "pair_products", lambda *given: paired.append(products(*given)) or paired[-1])
    dots = recommender.dots_of_pairs(wanted, recommender.prepare_interactions(rows, Params()))
    assert sorted(map(tuple, dots.collect())) == [(1, 2, 6.0), (1, 3, -2.0), (1, 10, 0.0), (10, 11, 0.0)]
    assert paired[0].count() == 5
