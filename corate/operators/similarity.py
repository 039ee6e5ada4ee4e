"""Item-item cosine similarity over co-rated pairs.

Only pairs of items that some user rated together are ever produced (the
sparse upper triangle of ``RᵀR``), each unordered pair once, mirrored only
after the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corate.functions import safe_ratio
from corate.operators.skew import salted_join
from corate.operators.topk import top_k_per_group

PAIR_BUCKET = "pair_bucket"

SQUARES = "squares"
"""The product of both items' squared norms, in pairs made of rows that know their item's norm."""

PAIRS_PER_TASK = 1_000_000
"""Pairs that one task makes and merges: a few hundred bytes of memory each."""


def item_squared_norms(rows: DataFrame) -> DataFrame:
    """``(item_id, sq_norm)``: the sum of squared scores over all of an item's rows."""
    return rows.groupBy("item_id").agg(F.sum(F.col("score") * F.col("score")).alias("sq_norm"))


def with_norms(rows: DataFrame, norms: DataFrame, hot_items: DataFrame) -> DataFrame:
    """``rows`` with the ``sq_norm`` of their item. Pairs made of them need no join with ``norms``, and they are many more."""
    return salted_join(rows, norms, "item_id", "inner", hot_items)


def pairing_tasks(rows: DataFrame) -> int | None:
    """How many tasks ``co_rated_pairs`` needs for ``rows(user_id, ..., user_rows)``; None if Spark's own number will do.

    Spark sizes tasks by the rows that they read, but pairing makes many more
    rows than it reads. The job that counts them reads ``rows`` once.
    """
    made, read = rows.agg(F.sum(F.col("user_rows").cast("double")) / 2, F.count(F.lit(1))).first()
    # Exact repeats are counted here, but merged before they are paired, so a task also gets a fair number of rows.
    tasks = int(min((made or 0) / PAIRS_PER_TASK, read / 1000)) + 1
    return tasks if tasks > rows.sparkSession.sparkContext.defaultParallelism else None


def co_rated_pairs(rows: DataFrame, chunk_rows: int = 1024, tasks: int | None = None) -> DataFrame:
    """Every pair of two rows of one user with different items.

    Returns ``(user_id, pair_bucket, item_a, item_b, product)`` with
    ``item_a < item_b``. Each unordered pair of rows gives one row, and
    repeated rows pair separately.

    ``rows`` may carry ``user_rows``, an upper bound on the user's row count;
    otherwise it is counted here. A user is split into
    ``ceil(user_rows / chunk_rows)`` buckets by a hash of the item id: the
    rows of one bucket are paired with all of the user's rows, which are
    copied to every bucket. The join runs on ``(user_id, pair_bucket)``, so a
    very active user is paired by many tasks, while an ordinary user is one
    bucket and is not copied at all. The bucket is a function of the user and
    and ``item_a``, so it never separates rows that are equal in the other columns.
    ``tasks`` is the number of tasks for the join (see ``pairing_tasks``).
    Rows with a ``sq_norm`` (see ``with_norms``) give pairs with ``squares``.
    """
    if "user_rows" not in rows.columns:
        sizes = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("user_rows"))
        rows = rows.join(sizes, "user_id")
    buckets = F.greatest(F.lit(1), F.ceil(F.col("user_rows") / F.lit(chunk_rows))).cast("int")
    known = "sq_norm" in rows.columns
    base = rows.select("user_id", "item_id", "score", buckets.alias("_buckets"), *["sq_norm"] * known)
    left = base.select(
        "user_id",
        F.pmod(F.xxhash64("item_id"), F.col("_buckets").cast("long")).cast("int").alias(PAIR_BUCKET),
        F.col("item_id").alias("item_a"),
        F.col("score").alias("score_a"),
        *[F.col("sq_norm").alias("sq_a")] * known,
    )
    right = base.select(
        "user_id",
        F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1)).alias(PAIR_BUCKET),
        F.col("item_id").alias("item_b"),
        F.col("score").alias("score_b"),
        *[F.col("sq_norm").alias("sq_b")] * known,
    )
    if tasks:
        left, right = (side.repartition(tasks, "user_id", PAIR_BUCKET) for side in (left, right))
    # The copied side is as large as the working set, so it is never broadcast:
    # a sort-merge join keeps the output partitioned by (user_id, pair_bucket)
    # and spills a large bucket instead of holding it in memory.
    joined = left.join(right.hint("merge"), ["user_id", PAIR_BUCKET])
    return joined.where(F.col("item_a") < F.col("item_b")).select(
        "user_id",
        PAIR_BUCKET,
        "item_a",
        "item_b",
        (F.col("score_a") * F.col("score_b")).alias("product"),
        *[(F.col("sq_a") * F.col("sq_b")).alias(SQUARES)] * known,
    )


def distinct_pair_products(pairs: DataFrame) -> DataFrame:
    """One row per distinct ``(user_id, item_a, item_b, product)``.

    Equal products of one user and pair count once; different users never
    merge. When ``pair_bucket`` is present it joins the key: it is determined
    by the user and ``item_a``, so the result is the same, and the rows are
    already partitioned by ``(user_id, pair_bucket)``, which lets Spark
    deduplicate inside the pairing tasks without another shuffle.
    """
    keys = ["user_id", "item_a", "item_b", "product"]
    if PAIR_BUCKET in pairs.columns:
        keys = ["user_id", PAIR_BUCKET, "item_a", "item_b", "product"]
    return pairs.dropDuplicates(keys + _squares(pairs))


def _squares(pairs: DataFrame) -> list[str]:
    """``squares`` if ``pairs`` have it. It depends on the items alone, so it may join them as a key."""
    return [SQUARES] if SQUARES in pairs.columns else []


def pair_dot_products(pairs: DataFrame, tasks: int | None = None) -> DataFrame:
    """``(item_a, item_b, dot)``: products summed over users. ``squares`` are kept.

    ``tasks`` is the number of tasks that add up (see ``pairing_tasks``): a task
    keeps one sum in memory for each of its pairs. Without it Spark chooses.
    """
    if tasks:
        pairs = pairs.repartition(tasks, "item_a", "item_b")
    return pairs.groupBy("item_a", "item_b", *_squares(pairs)).agg(F.sum("product").alias("dot"))


def pair_cosine(dots: DataFrame, norms: DataFrame | None = None) -> DataFrame:
    """``(item_a, item_b, cosine)`` with ``cosine = dot / sqrt(sq_a * sq_b)``.

    Null when the denominator is zero (an item whose rows all score zero).
    ``dots`` with ``squares`` need no ``norms``. Otherwise the norms table has one row per item, so it is broadcast whenever its
    measured size allows and shuffled otherwise. Then the pairs of one item meet in
    one task: one short row for each item rated together with it, however many
    users did so.
    """
    if SQUARES in dots.columns:
        return dots.select("item_a", "item_b", safe_ratio(F.col("dot"), F.sqrt(SQUARES)).alias("cosine"))
    norm_a = norms.select(F.col("item_id").alias("item_a"), F.col("sq_norm").alias("sq_a"))
    norm_b = norms.select(F.col("item_id").alias("item_b"), F.col("sq_norm").alias("sq_b"))
    return (
        dots.join(norm_a, "item_a")
        .join(norm_b, "item_b")
        .select(
            "item_a",
            "item_b",
            safe_ratio(F.col("dot"), F.sqrt(F.col("sq_a") * F.col("sq_b"))).alias("cosine"),
        )
    )


def threshold_pairs(pairs: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs with ``cosine >= min_similarity`` (a 64-bit double); null cosines drop out."""
    return pairs.where(F.col("cosine") >= F.lit(float(min_similarity)))


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """``edges(item_id, neighbor_id, cosine)``: each pair in both directions, in one pass."""
    forward = F.struct(
        F.col("item_a").alias("item_id"), F.col("item_b").alias("neighbor_id"), F.col("cosine")
    )
    backward = F.struct(
        F.col("item_b").alias("item_id"), F.col("item_a").alias("neighbor_id"), F.col("cosine")
    )
    return pairs.select(F.inline(F.array(forward, backward)))


def top_neighbors(edges: DataFrame, max_neighbors: int) -> DataFrame:
    """``(item_id, neighbor_id, cosine, rank)``: best partners by raw cosine, ties to the smaller id."""
    return top_k_per_group(edges, ["item_id"], "cosine", "neighbor_id", max_neighbors).select(
        "item_id", "neighbor_id", "cosine", "rank"
    )


def normalize_neighbors(top: DataFrame) -> DataFrame:
    """Add ``similarity = cosine / the item's best cosine``; the best neighbour gets 1.0.

    Similarity is asymmetric. A best cosine of exactly zero (possible only with
    a floor of zero or below) gives similarity 0.0 instead of NaN. The window
    is partitioned like the top-k window before it, so it adds no shuffle.
    """
    best = F.max("cosine").over(Window.partitionBy("item_id"))
    similarity = F.when(best == 0, F.lit(0.0)).otherwise(F.col("cosine") / best)
    return top.select("item_id", "neighbor_id", "cosine", similarity.alias("similarity"), "rank")
