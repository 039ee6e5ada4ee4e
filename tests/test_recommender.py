"""Golden tests of the two outputs on small hand-checked inputs."""

import pytest

from corate import Params, fit, item_neighbors, recommend
from tests import fixtures as fx
from tests.conftest import interactions
from tests.helpers import assert_ranked_close, ranked


def neighbors_of(df):
    return ranked(df, "item_id", "neighbor_id", "similarity")


def recs_of(df):
    return ranked(df, "user_id", "item_id", "score")


@pytest.fixture(scope="module")
def sample(spark):
    return interactions(spark, fx.SAMPLE_ROWS)


def test_sample_neighbors(sample):
    nb = item_neighbors(sample)
    assert_ranked_close(neighbors_of(nb), fx.SAMPLE_NEIGHBORS)
    cos = {(r.item_id, r.neighbor_id): r.cosine for r in nb.collect()}
    assert cos[(1, 2)] == pytest.approx(0.836660, abs=1e-6)
    assert cos[(4, 5)] == pytest.approx(0.730297, abs=1e-6)
    assert (2, 4) not in cos and (3, 4) not in cos


@pytest.mark.parametrize(
    "params, expected",
    [
        (Params(), fx.SAMPLE_RECS_DEFAULT),
        (Params(boolean_data=True), fx.SAMPLE_RECS_BOOLEAN),
        (Params(max_seed_items=1), fx.SAMPLE_RECS_ONE_SEED),
        (Params(max_neighbors=2, num_recommendations=1), fx.SAMPLE_RECS_SHORT),
    ],
)
def test_sample_recommendations(sample, params, expected):
    nb = item_neighbors(sample, params)
    assert_ranked_close(recs_of(recommend(sample, nb, params)), expected)


def test_gates_and_zero_norm(spark):
    rows = interactions(spark, fx.GATES_ROWS)
    params = Params(min_item_rows=2, max_user_prefs=3)
    nb = item_neighbors(rows, params)
    assert_ranked_close(neighbors_of(nb), {10: [(20, 1.0)], 20: [(10, 1.0)]})
    assert nb.collect()[0].cosine == pytest.approx(0.8)
    assert recommend(rows, nb, params).count() == 0


def test_duplicate_rows(spark):
    rows = interactions(spark, fx.DUPLICATE_ROWS)
    params = Params(min_similarity=0.1)
    nb = item_neighbors(rows, params)
    assert_ranked_close(
        neighbors_of(nb),
        {10: [(30, 1.0), (20, 0.25)], 20: [(10, 1.0)], 30: [(10, 1.0)]},
    )
    cos = {(r.item_id, r.neighbor_id): r.cosine for r in nb.collect()}
    assert cos[(10, 30)] == pytest.approx(1.154701, abs=1e-6)
    assert_ranked_close(
        recs_of(recommend(rows, nb, params)), {1: [(30, 1.0)], 2: [(20, 1.0)]}
    )


def test_negative_score(spark):
    rows = interactions(spark, fx.NEGATIVE_ROWS)
    params = Params(min_similarity=0.1)
    nb = item_neighbors(rows, params)
    assert_ranked_close(
        neighbors_of(nb),
        {
            10: [(20, 1.0), (40, 0.5), (30, 0.158114)],
            20: [(10, 1.0)],
            30: [(40, 1.0), (10, 0.149071)],
            40: [(30, 1.0), (10, 0.471405)],
        },
    )
    assert_ranked_close(
        recs_of(recommend(rows, nb, params)),
        {1: [(30, 0.316228), (40, 0.0)], 2: [(20, 1.0)]},
    )


def test_inclusive_threshold_and_ties(spark):
    rows = interactions(spark, fx.TIE_ROWS)
    params = Params(min_similarity=0.5, max_neighbors=1)
    nb = item_neighbors(rows, params)
    assert_ranked_close(
        neighbors_of(nb), {10: [(20, 1.0)], 20: [(10, 1.0)], 30: [(10, 1.0)]}
    )
    assert_ranked_close(
        recs_of(recommend(rows, nb, params)), {2: [(20, 1.0)], 3: [(10, 2.0)]}
    )


def test_rare_item_takes_seed_slot(spark):
    rows = interactions(spark, fx.RARE_SEED_ROWS)
    params = Params(min_item_rows=2, max_seed_items=1)
    nb = item_neighbors(rows, params)
    assert_ranked_close(neighbors_of(nb), {10: [(20, 1.0)], 20: [(10, 1.0)]})
    assert_ranked_close(
        recs_of(recommend(rows, nb, params)), {2: [(20, 2.0)], 3: [(10, 2.0)]}
    )


def test_fit_shares_both_outputs(sample):
    model = fit(sample)
    try:
        tagged = model.tagged()
        assert tagged.columns == ["kind", "key", "id", "value", "rank"]
        kinds = {r.kind: r.n for r in tagged.groupBy("kind").count().withColumnRenamed("count", "n").collect()}
        assert kinds == {"neighbor": 16, "recommendation": 9}
        assert_ranked_close(recs_of(model.recommendations), fx.SAMPLE_RECS_DEFAULT)
    finally:
        model.unpersist()


@pytest.mark.parametrize(
    "changes",
    [
        {"max_neighbors": 0},
        {"num_recommendations": 0},
        {"max_seed_items": 0},
        {"min_user_prefs": 5, "max_user_prefs": 4},
    ],
)
def test_invalid_params_rejected(changes):
    with pytest.raises(ValueError):
        Params(**changes)
