"""Gates, the working set, seed selection and nested history views.

Both gates run once on the raw interactions and count rows: a user qualifies
by the number of positive rows, an item by the number of rows of any sign and
any user. Zero and negative rows are dropped only from the user count and the
seed split; they stay in the working set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corate.operators.skew import salted_join


def _is_positive(score: Column) -> Column:
    # NaN compares greater than every number in Spark, so exclude it explicitly.
    return (score > 0) & ~F.isnan(score)


def positive_interactions(interactions: DataFrame) -> DataFrame:
    """Rows with ``score > 0``: the rows that decide user eligibility and seeds."""
    return interactions.where(_is_positive(F.col("score")))


def user_counts(interactions: DataFrame) -> DataFrame:
    """``(user_id, n_prefs, n_rows, n_nonzero)``: positive, all and non-zero rows per user.

    One partial-then-final aggregation; a very active account is summed map
    side and costs the shuffle one row per map task.
    """
    return interactions.groupBy("user_id").agg(
        F.count_if(_is_positive(F.col("score"))).alias("n_prefs"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("score") != 0).alias("n_nonzero"),
    )


def activity_gate(counts: DataFrame, min_user_prefs: int, max_user_prefs: int) -> DataFrame:
    """Users of ``user_counts`` whose positive row count is within both bounds."""
    floor = max(min_user_prefs, 1)  # a user without a positive row never qualifies
    return counts.where(F.col("n_prefs").between(floor, max_user_prefs))


def user_activity(interactions: DataFrame, min_user_prefs: int, max_user_prefs: int) -> DataFrame:
    """Eligible users with ``n_prefs`` (positive rows) and ``n_rows`` (all rows).

    ``n_rows`` bounds the user's rows in the working set and sizes the pair buckets.
    """
    return activity_gate(user_counts(interactions), min_user_prefs, max_user_prefs)


def item_counts(interactions: DataFrame) -> DataFrame:
    """``(item_id, n_rows)`` for every item, rows of any sign."""
    return interactions.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_rows"))


def eligible_users(interactions: DataFrame, min_user_prefs: int, max_user_prefs: int) -> DataFrame:
    """``(user_id, n_prefs)`` for users whose positive row count is within both bounds."""
    return user_activity(interactions, min_user_prefs, max_user_prefs).select("user_id", "n_prefs")


def eligible_items(interactions: DataFrame, min_item_rows: int) -> DataFrame:
    """``(item_id, n_rows)`` for items with at least ``min_item_rows`` rows of any sign."""
    return item_counts(interactions).where(F.col("n_rows") >= min_item_rows)


def rows_of_users(interactions: DataFrame, users: DataFrame, hot_users: DataFrame) -> DataFrame:
    """All rows of eligible users, any score, with the user's row counts.

    ``user_rows`` counts all of the user's rows, ``user_nonzero_rows`` those
    with a score other than zero.

    One join feeds both the working set and the seed split. The rows of the
    accounts listed in ``hot_users`` (see ``corate.operators.skew``) are spread
    over several tasks, so a shared account holding a large share of all rows,
    eligible or not, never lands in one task.
    """
    return salted_join(
        interactions.select("user_id", "item_id", "score"),
        users.select(
            "user_id",
            F.col("n_rows").alias("user_rows"),
            F.col("n_nonzero").alias("user_nonzero_rows"),
        ),
        "user_id",
        "inner",
        hot_users,
    ).select("user_id", "item_id", "score", "user_rows", "user_nonzero_rows")


def eligible_rows_sized(user_rows: DataFrame, items: DataFrame, hot_items: DataFrame) -> DataFrame:
    """The working set (``rows_of_users`` restricted to eligible items), row counts kept."""
    return salted_join(user_rows, items.select("item_id"), "item_id", "left_semi", hot_items)


def nonzero_rows_of_users(user_rows: DataFrame) -> DataFrame:
    """Rows with a score other than zero, tested above the user join like ``positive_rows_of_users``."""
    return user_rows.where(F.col("score") * F.col("user_rows") != 0)


def positive_rows_of_users(user_rows: DataFrame) -> DataFrame:
    """The positive rows of ``rows_of_users``, filtered after the join.

    The test is one expression over the score and the user's row count,
    which comes from the user side of the join, so the optimizer keeps it
    above the join instead of pushing it into the scan. The working set and
    the seed split then read one shuffle of the interactions.
    """
    # user_rows is at least 1, so the product has the sign of the score (NaN counts as 0).
    return user_rows.where(F.nanvl(F.col("score"), F.lit(0.0)) * F.col("user_rows") > 0)


def rank_seed_items(positive_rows: DataFrame, max_seed_items: int) -> DataFrame:
    """Flag each user's ``max_seed_items`` best positive rows as seeds (score desc, item asc)."""
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item_id").asc())
    return positive_rows.withColumn("is_seed", F.row_number().over(order) <= max_seed_items).select(
        "user_id", "item_id", "score", "is_seed"
    )


def latest_interactions(ratings: DataFrame) -> DataFrame:
    """``(user_id, item_id, score, received_at)``: each user's latest row for each item.

    Takes typed rows without nulls in the first three columns. Of rows received at
    the same time the highest score wins. One aggregation, combined map side.
    """
    latest = F.max(F.struct("received_at", "score")).alias("latest")
    return ratings.groupBy("user_id", "item_id").agg(latest).select("user_id", "item_id", "latest.score", "latest.received_at")


def user_histories(interactions: DataFrame) -> DataFrame:
    """``(user_id, items array<struct<item_id, score>>)``, ordered by item then score.

    A public view; the recommender itself works on flat rows. Every row of a
    user ends up in that user's single list.
    """
    return interactions.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("item_id", "score"))).alias("items")
    )


def item_raters(interactions: DataFrame) -> DataFrame:
    """Inverted index ``(item_id, users array<struct<user_id, score>>)``, ordered by user then score."""
    return interactions.groupBy("item_id").agg(
        F.array_sort(F.collect_list(F.struct("user_id", "score"))).alias("users")
    )
