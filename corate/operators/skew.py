"""Joins that spread a hot key over many tasks.

A join of a large table with a table holding one row per key sends every row
of a key to one task. When one user or item holds a large share of all rows,
that task holds that share. Here the hottest keys are found from row counts
the plan computes anyway (the gates), and each one's rows are spread over
several salt values; the matching row of the small side is copied once per
salt. Other keys keep salt 0 and are joined as usual.

A key is hot only if it also holds more than one ``max_keys``-th of all rows.
Fewer than ``max_keys`` keys can do so, which bounds the list that is
broadcast, and no other key is a large part of the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = "_salts"
SALT = "_salt"


def hot_keys(counts: DataFrame, key: str, count_col: str, hot_rows: int, max_keys: int) -> DataFrame:
    """``(key, _salts)`` for the keys with more than ``hot_rows`` rows and 1 in ``max_keys`` of all rows.

    ``_salts = ceil(rows / hot_rows)``, so each salted piece of a hot key holds
    about ``hot_rows`` rows.
    """
    total = counts.agg(F.sum(count_col)).scalar()
    return counts.where((F.col(count_col) > hot_rows) & (F.col(count_col) * max_keys > total)).select(
        key, F.ceil(F.col(count_col) / F.lit(hot_rows)).cast("int").alias(SALTS)
    )


def salted_join(big: DataFrame, small: DataFrame, key: str, how: str, hot: DataFrame) -> DataFrame:
    """``big.join(small, key, how)``, with the keys listed in ``hot`` spread over salts.

    ``how`` is one of ``inner``, ``left_semi`` or ``left_anti``. Every ``small``
    row of a hot key is copied once per salt and each ``big`` row carries one
    salt, so each pair of matching rows meets exactly once and the result
    equals the plain join; ``small`` may hold several rows per key. Rows of a
    hot key get their salt from a hash of the whole row, so identical
    repeated rows share a salt.
    """
    if how not in ("inner", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    listed = F.broadcast(hot)
    salts = F.coalesce(F.col(SALTS), F.lit(1))
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    spread = (
        big.join(listed, key, "left")
        .withColumn(SALT, F.pmod(row_hash, salts.cast("long")).cast("int"))
        .drop(SALTS)
    )
    copies = (
        small.join(listed, key, "left")
        .withColumn(SALT, F.explode(F.sequence(F.lit(0), salts - 1)))
        .drop(SALTS)
    )
    return spread.join(copies, [key, SALT], how).drop(SALT)


def copied_join(big: DataFrame, small: DataFrame, key: str, by: str, copies: Column) -> DataFrame:
    """``big.join(small, key)``, with the rows of every key spread over ``copies`` tasks by a hash of ``by``.

    For a ``small`` of short rows whose hot keys are known beforehand, or cannot
    be told without counting the rows of ``big``. ``copies`` is a number of at
    least 1 that depends on nothing but ``key``.
    """
    spread = big.withColumn(SALT, F.pmod(F.xxhash64(by), copies).cast("int"))
    copied = small.withColumn(SALT, F.explode(F.sequence(F.lit(0), (copies - 1).cast("int"))))
    return spread.join(copied, [key, SALT]).drop(SALT)
