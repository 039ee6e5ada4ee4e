"""Session settings the recommender's plans are designed for.

The plans add no hints on tables that grow with the data; they rely on
adaptive query execution to pick broadcast joins from measured sizes, to
coalesce small shuffle partitions and to split partitions that a hot user
or item makes large. ``configure`` applies the runtime-settable part of that
to a session; jobs call it once before building plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ADAPTIVE_SETTINGS = {
    # Re-plan joins and partition counts from measured stage sizes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Split a join partition that one hot key makes large ...
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # ... even where a later window or aggregate on the same key then needs
    # one more shuffle: that shuffle carries only the rows the join keeps.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep the top-k limit inside each map task before the shuffle, for any k.
    "spark.sql.optimizer.windowGroupLimitThreshold": str(2**31 - 1),
}


ROWS_PER_PARTITION = 250_000
"""Rows of an input table for each shuffle partition: tens of megabytes once a task sorts them."""

MERGED_PARTITION = "16m"
"""Up to this size adaptive execution merges small partitions: a million compressed rows, which take many times as much memory."""


def sized_session(spark: SparkSession, table: DataFrame) -> SparkSession:
    """``spark``, or a session like it whose shuffles have enough partitions for the rows of ``table``.

    With a fixed number of partitions a task gets more rows, and needs more memory, the larger the
    table is. Adaptive execution merges partitions that turn out small, but only up to ``MERGED_PARTITION``.
    The caller's session stays as it is.
    """
    partitions = table.count() // ROWS_PER_PARTITION + 1
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if partitions <= min(usual, spark.sparkContext.defaultParallelism):  # Merging leaves a task for every core.
        return spark
    sized = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            sized.conf.set(key, value)
    sized.conf.set("spark.sql.shuffle.partitions", str(max(partitions, usual)))
    sized.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", MERGED_PARTITION)
    return sized


def configure(spark: SparkSession, overrides: dict[str, str] | None = None) -> SparkSession:
    """Apply ``ADAPTIVE_SETTINGS`` (and ``overrides``) to a running session."""
    for key, value in {**ADAPTIVE_SETTINGS, **(overrides or {})}.items():
        spark.conf.set(key, value)
    return spark
