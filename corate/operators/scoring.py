"""Candidate generation and scoring for user recommendations.

Each source rating ``(u, i, s)`` proposes every neighbour ``j`` of ``i`` with
contribution ``similarity(i, j) * s`` (or the similarity alone for implicit
feedback). A user's overflow items are not sources, seed items are never
candidates, and equal contributions for one ``(u, i, j)`` count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.functions import exact_sum
from corate.operators.skew import SALTS, salted_join
from corate.operators.topk import top_k_per_group

USER_PART = "user_part"

CANDIDATES_PER_TASK = 2_000_000
"""Candidates that one task sorts and adds up: several hundred bytes of memory each."""


def _history_keys(history: DataFrame, seeds: bool) -> DataFrame:
    flag = F.col("is_seed") if seeds else ~F.col("is_seed")
    return history.where(flag).select("user_id", "item_id")


def drop_overflow_sources(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Rows whose ``(user_id, item_id)`` has no overflow row in ``history``.

    Rows scored zero or below are never overflow, so they stay, unless the
    same item also has an overflow row for that user.
    """
    return rows.join(_history_keys(history, seeds=False), ["user_id", "item_id"], "left_anti")


def expand_candidates(
    sources: DataFrame, neighbors: DataFrame, hot_items: DataFrame | None = None
) -> DataFrame:
    """``(user_id, source_id, item_id, similarity, score)``: each source row times each neighbour.

    The neighbour table is bounded by items times ``max_neighbors``; it is
    broadcast when its measured size allows, and joined by shuffle otherwise.
    With ``hot_items`` (``corate.operators.skew.hot_keys``), the source rows of
    the most-rated items are spread over several tasks.
    """
    nb = neighbors.select(
        F.col("item_id").alias("source_id"), F.col("neighbor_id"), F.col("similarity")
    )
    src = sources.select("user_id", F.col("item_id").alias("source_id"), "score")
    if hot_items is None:
        joined = src.join(nb, "source_id")
    else:
        hot = hot_items.withColumnRenamed("item_id", "source_id")
        joined = salted_join(src, nb, "source_id", "inner", hot)
    return joined.select(
        "user_id", "source_id", F.col("neighbor_id").alias("item_id"), "similarity", "score"
    )


def candidate_tasks(rows: DataFrame, max_neighbors: int) -> int | None:
    """How many tasks the candidates of ``rows`` need; None if Spark's own number will do.

    Each row proposes up to ``max_neighbors`` items, in few bytes once they are
    compressed, so Spark would give a task too many. The job that counts reads ``rows`` once.
    """
    tasks = rows.count() * max_neighbors // CANDIDATES_PER_TASK + 1
    return tasks if tasks > rows.sparkSession.sparkContext.defaultParallelism else None


def drop_seen_candidates(
    candidates: DataFrame, history: DataFrame, tasks: int | None = None, busy_users: DataFrame | None = None
) -> DataFrame:
    """Candidates whose ``(user_id, item_id)`` is not one of the user's seeds.

    Only seeds are removed; overflow items and items rated zero or below may
    be recommended back. ``tasks`` (see ``candidate_tasks``) also holds for the
    sums per user and candidate that follow.

    All candidates of a user meet in one task, so that the user's best are found there. Those of
    ``busy_users`` (``corate.operators.skew.hot_keys``) are dealt to several tasks by ``user_part``,
    which depends on the user and the candidate alone. The seeds of a user are few and come as one list.
    """
    seeds = _history_keys(history, seeds=True).groupBy("user_id").agg(F.collect_set("item_id").alias("seeds"))
    parts = F.lit(1)
    if busy_users is not None:
        candidates, seeds = (side.join(F.broadcast(busy_users), "user_id", "left") for side in (candidates, seeds))
        parts = F.coalesce(F.col(SALTS), F.lit(1))
    candidates = candidates.withColumn(USER_PART, F.pmod(F.xxhash64("item_id"), parts.cast("long")).cast("int"))
    seeds = seeds.select("user_id", "seeds", F.explode(F.sequence(F.lit(0), parts - 1)).alias(USER_PART))
    if tasks:
        candidates, seeds = (side.repartition(tasks, "user_id", USER_PART) for side in (candidates, seeds))
    seen = F.coalesce(F.array_contains("seeds", F.col("item_id")), F.lit(False))
    return candidates.join(seeds.hint("shuffle_hash"), ["user_id", USER_PART], "left").where(~seen).drop("seeds", SALTS)


def _part(rows: DataFrame) -> list[str]:
    """``user_part`` if ``rows`` have it. It depends on the user and the candidate, so it may join them as a key."""
    return [USER_PART] if USER_PART in rows.columns else []


def weighted_contributions(candidates: DataFrame) -> DataFrame:
    """``contribution = similarity * score``; zero and negative scores give zero and negative."""
    return candidates.select(
        "user_id", *_part(candidates), "source_id", "item_id", (F.col("similarity") * F.col("score")).alias("contribution")
    )


def boolean_contributions(candidates: DataFrame) -> DataFrame:
    """``contribution = similarity`` whatever the score: implicit feedback."""
    return candidates.select(
        "user_id", *_part(candidates), "source_id", "item_id", F.col("similarity").alias("contribution")
    )


def distinct_contributions(contributions: DataFrame) -> DataFrame:
    """One row per distinct ``(user_id, source_id, item_id, contribution)``."""
    return contributions.dropDuplicates(["user_id", *_part(contributions), "source_id", "item_id", "contribution"])


def candidate_scores(contributions: DataFrame) -> DataFrame:
    """``(user_id, item_id, score)``: contributions summed per user and candidate.

    Each contribution is rounded to the nearest 1e-9, and the total is exact
    and does not depend on partitioning. The sum is plain:
    not divided by total similarity, and zero or negative totals are kept.
    """
    sums = contributions.groupBy("user_id", *_part(contributions), "item_id").agg(
        exact_sum(F.col("contribution")).alias("score")
    )
    return sums.drop(USER_PART)


def top_recommendations(scores: DataFrame, num_recommendations: int) -> DataFrame:
    """``(user_id, item_id, score, rank)``: each user's best candidates, no score floor."""
    return top_k_per_group(scores, ["user_id"], "score", "item_id", num_recommendations).select(
        "user_id", "item_id", "score", "rank"
    )
