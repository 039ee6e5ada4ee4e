"""Bounded samples of rows for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_share(place: Column, share: float) -> Column:
    """Whether a 64-bit hash lies in the lowest ``share`` of all hashes. Shares may be as small as one row of any table."""
    return F.lit(True) if share >= 1 else place < F.lit(int(share * 2**64) - 2**63)


def labelled_sample(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label (all of a rarer one), chosen by a hash of ``key``.

    Only the labels are counted beforehand, so the other columns are read once, for the rows chosen.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}  # one row a label
    chosen = F.lit(False)
    for value, n in counts.items():
        chosen = chosen | ((F.col(label) == value) & in_share(F.xxhash64(key), per_label / n))
    return rows.where(chosen)
