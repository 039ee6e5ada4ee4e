"""Lists for every user and lists kept current by a stream, on small rows."""

import random

import pytest
from corate.params import DEFAULTS
from corate.plans.recommender import item_neighbors, recommend
from corate.streaming.refresh import current_lists, refresh_recommendations
from tests.conftest import interactions
from tests.fixtures import SAMPLE_ROWS


def test_streamed_batches_give_the_lists_of_all_ratings(spark, tmp_path):
    history, later = SAMPLE_ROWS[:13], SAMPLE_ROWS[13:]
    past, everything = interactions(spark, history), interactions(spark, SAMPLE_ROWS)
    neighbors = item_neighbors(everything).checkpoint()
    new, state = str(tmp_path / "new"), str(tmp_path / "state")
    for part in (later[:5], later[5:9], later[9:]):  # each call goes on where the last one stopped
        interactions(spark, part).write.mode("append").parquet(new)
        stream = spark.readStream.schema(past.schema).option("maxFilesPerTrigger", 1).parquet(new)
        refresh_recommendations(stream, past, neighbors, state)
    users = {u for u, _, _ in later}
    want = {tuple(r) for r in recommend(everything, neighbors, DEFAULTS).collect() if r["user_id"] in users}
    assert {tuple(r) for r in current_lists(spark, state).collect()} == want
