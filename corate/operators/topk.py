"""Top-k rows per group, and merging top-k tables computed separately."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    tie_col: str,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The ``k`` highest rows of ``order_col`` per ``keys``, ranked 1, 2, ... best first.

    Ties go to the smaller ``tie_col``. Rows whose ``order_col`` is null or NaN
    take no part. Repeated ids are kept: the same id may fill several ranks.

    The filter sits directly on ``row_number``, so Spark plans a partial
    ``WindowGroupLimit`` before the shuffle: each map task forwards at most
    ``k`` rows per group, and a huge group costs the reducer ``k`` rows per
    map task instead of all of its rows.
    """
    if isinstance(k, bool) or not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be an integer of at least 1, got {k!r}")
    order = F.col(order_col)
    window = Window.partitionBy(*keys).orderBy(order.desc(), F.col(tie_col).asc())
    return (
        df.where(order.isNotNull() & ~F.isnan(order))
        .withColumn("_row", F.row_number().over(window))
        .where(F.col("_row") <= k)
        .withColumn(rank_col, F.col("_row").cast("long"))
        .drop("_row")
    )


def merge_top_k(
    tables: Sequence[DataFrame],
    keys: Sequence[str],
    order_col: str,
    tie_col: str,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Combine top-k tables of separate shards into one top-k table per ``keys``.

    Each input's old ranks are dropped. Because every shard's top ``k`` holds
    all of that shard's rows that can reach the overall top ``k``, the result
    equals the top ``k`` over the shards' full inputs.
    """
    if not tables:
        raise ValueError("merge_top_k needs at least one table")
    unioned = tables[0].drop(rank_col)
    for table in tables[1:]:
        unioned = unioned.unionByName(table.drop(rank_col))
    return top_k_per_group(unioned, keys, order_col, tie_col, k, rank_col)
