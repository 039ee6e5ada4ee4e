"""Top-k per group and merging shard top-k tables."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from corate.operators.topk import merge_top_k, top_k_per_group
from tests import fixtures as fx


def shard_frame(spark, shard, scores, group=1):
    return spark.createDataFrame(
        [(shard, group, 1, float(s)) for s in scores], "shard_id int, group_id long, id long, score double"
    )


def scores_by_rank(df):
    return [r.score for r in sorted(df.collect(), key=lambda r: r["rank"])]


def test_shard_top_five_and_merge(spark):
    one = top_k_per_group(shard_frame(spark, 1, fx.SHARD_ONE), ["shard_id", "group_id"], "score", "id", 5)
    two = top_k_per_group(shard_frame(spark, 2, fx.SHARD_TWO), ["shard_id", "group_id"], "score", "id", 5)
    assert scores_by_rank(one) == [18, 11, 10, 7, 6]
    assert scores_by_rank(two) == [30, 28, 18, 10, 1]
    merged = merge_top_k([one, two], ["group_id"], "score", "id", 5)
    assert scores_by_rank(merged) == [30, 28, 18, 18, 11]
    assert sorted(r["rank"] for r in merged.collect()) == [1, 2, 3, 4, 5]


def test_ties_go_to_smaller_id_and_nulls_drop(spark):
    df = spark.createDataFrame(
        [(1, 9, 1.0), (1, 3, 1.0), (1, 5, None), (1, 4, math.nan), (1, 3, 1.0), (2, 8, 0.5)],
        "group_id long, id long, score double",
    )
    top = top_k_per_group(df, ["group_id"], "score", "id", 2)
    got = sorted((r.group_id, r["rank"], r.id) for r in top.collect())
    assert got == [(1, 1, 3), (1, 2, 3), (2, 1, 8)]


def test_merge_equals_direct_top_k(spark):
    rows = [(s % 3, g, (s * 7 + g) % 11, float((s * 13 + g * 5) % 9)) for s in range(30) for g in range(4)]
    df = spark.createDataFrame(rows, "shard_id int, group_id long, id long, score double")
    per_shard = top_k_per_group(df, ["shard_id", "group_id"], "score", "id", 3)
    merged = merge_top_k([per_shard], ["group_id"], "score", "id", 3)
    direct = top_k_per_group(df.drop("shard_id"), ["group_id"], "score", "id", 3)
    key = lambda r: (r.group_id, r["rank"], r.id, r.score)
    assert sorted(map(key, merged.collect())) == sorted(map(key, direct.collect()))


def direct_top_k(rows, k):
    """Top k per group in plain Python: score descending, then the smaller id."""
    groups = {}
    for g, i, s in rows:
        if s is not None and not math.isnan(s):
            groups.setdefault(g, []).append((i, s))
    return {
        g: [(i, s) for i, s in sorted(v, key=lambda e: (-e[1], e[0]))[:k]] for g, v in groups.items()
    }


shard_rows = st.lists(
    st.tuples(
        st.integers(0, 2),
        st.integers(1, 3),
        st.integers(1, 6),
        st.one_of(st.none(), st.just(math.nan), st.sampled_from([0.0, 1.5, 2.0, 2.0, 7.25, -1.0])),
    ),
    max_size=60,
)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=shard_rows, k=st.integers(1, 4))
def test_merged_shard_top_k_equals_direct_top_k(spark, rows, k):
    df = spark.createDataFrame(rows, "shard_id int, group_id long, id long, score double")
    per_shard = top_k_per_group(df, ["shard_id", "group_id"], "score", "id", k)
    merged = merge_top_k([per_shard], ["group_id"], "score", "id", k)
    got = {}
    for r in sorted(merged.collect(), key=lambda r: (r.group_id, r["rank"])):
        got.setdefault(r.group_id, []).append((r.id, r.score))
    assert got == direct_top_k([(g, i, s) for _, g, i, s in rows], k)
