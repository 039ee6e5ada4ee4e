"""Random small inputs: Spark results equal a direct statement of the definitions."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from corate import Params, item_neighbors, recommend
from tests import bruteforce
from tests.conftest import interactions
from tests.helpers import ranked

SCORES = [-1.0, 0.0, 0.5, 1.0, 2.0, 3.0, 4.5, 5.0]

rows_strategy = st.lists(
    st.tuples(st.integers(1, 6), st.integers(1, 7), st.sampled_from(SCORES)), min_size=0, max_size=45
)

params_strategy = st.builds(
    lambda sim, nb, seeds, n, item_rows, lo, span, boolean, chunk, hot: Params(
        min_similarity=sim,
        max_neighbors=nb,
        max_seed_items=seeds,
        num_recommendations=n,
        min_item_rows=item_rows,
        min_user_prefs=lo,
        max_user_prefs=lo + span,
        boolean_data=boolean,
        pair_chunk_rows=chunk,
        hot_key_rows=hot,
        max_hot_keys=2,
    ),
    st.sampled_from([-0.5, 0.0, 0.1, 0.4, 0.7]),
    st.integers(1, 4),
    st.integers(1, 4),
    st.integers(1, 5),
    st.integers(1, 3),
    st.integers(0, 3),
    st.integers(0, 8),
    st.booleans(),
    st.sampled_from([1, 2, 1024]),
    st.sampled_from([1, 3, 1_000_000]),
)


def close(actual, expected):
    assert set(actual) == set(expected), (actual, expected)
    for k, want in expected.items():
        got = actual[k]
        assert [g[0] for g in got] == [w[0] for w in want], (k, got, want)
        assert all(abs(g[1] - w[1]) <= 1e-9 for g, w in zip(got, want)), (k, got, want)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, params=params_strategy)
def test_matches_direct_definition(spark, rows, params):
    df = interactions(spark, rows).repartition(3)
    nb = item_neighbors(df, params)
    want_nb, _, _ = bruteforce.neighbors(rows, params)
    close(
        ranked(nb, "item_id", "neighbor_id", "similarity"),
        {i: [(j, sim) for j, sim, _ in lst] for i, lst in want_nb.items()},
    )
    recs = ranked(recommend(df, nb, params), "user_id", "item_id", "score")
    close(recs, bruteforce.recommendations(rows, params))
    for r in nb.collect():
        assert r.item_id != r.neighbor_id
