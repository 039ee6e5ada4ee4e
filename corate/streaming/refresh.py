"""Recommendation lists kept current between two fits of the model.

New ratings are read as a stream. Each batch is stored, and the users in it get
new lists from all of their ratings and the item neighbours of the last fit. A
state folder holds everything::

    progress/          how far the stream has been read
    ratings/batch=N/   the ratings of batch N
    lists/batch=N/     the lists of the users in batch N

A user's current list is the one of the last batch that has a rating of the
user. A batch repeated after a stop writes its folders anew, so no rating is
lost or counted twice. A new fit starts with a new state folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.params import DEFAULTS, Params
from corate.plans.recommender import recommend

_RATINGS = "user_id long, item_id long, score double"
_LISTS = f"{_RATINGS}, rank long"


def _batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, batch long").option("basePath", path).parquet(path)


def refresh_recommendations(
    new_ratings: DataFrame, history: DataFrame, neighbors: DataFrame, state_dir: str, params: Params = DEFAULTS
) -> DataFrame:
    """Read the stream ``new_ratings`` to its present end and return ``current_lists``.

    ``new_ratings`` and ``history`` are interactions, ``neighbors`` the table
    of the last fit. Items pass their gate when the model is fitted. Give
    ``state_dir`` again to go on where the last call stopped.
    """
    ratings, lists = f"{state_dir}/ratings", f"{state_dir}/lists"
    per_user = params.with_(min_item_rows=1)

    def refresh(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{ratings}/batch={number}")
        streamed = _batches(spark, ratings, _RATINGS).where(F.col("batch") <= number)
        users = streamed.where(F.col("batch") == number).select("user_id").distinct()
        rows = history.unionByName(streamed.drop("batch")).join(users, "user_id", "left_semi")
        recommend(rows, neighbors, per_user, once=True).write.mode("overwrite").parquet(f"{lists}/batch={number}")

    query = (
        new_ratings.writeStream.foreachBatch(refresh)
        .option("checkpointLocation", f"{state_dir}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_lists(new_ratings.sparkSession, state_dir)


def current_lists(spark: SparkSession, state_dir: str) -> DataFrame:
    """``(user_id, item_id, score, rank)``: the current list of every user with a streamed rating."""
    last = _batches(spark, f"{state_dir}/ratings", _RATINGS).groupBy("user_id").agg(F.max("batch").alias("batch"))
    return _batches(spark, f"{state_dir}/lists", _LISTS).join(last, ["user_id", "batch"], "left_semi").select("user_id", "item_id", "score", "rank")
