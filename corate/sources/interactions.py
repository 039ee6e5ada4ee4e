"""Typed ``(user_id, item_id, score)`` interactions from any Spark table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.functions import is_finite

INTERACTION_COLUMNS = ("user_id", "item_id", "score")

_ON_INVALID = ("fail", "drop")


def _check_mode(on_invalid: str) -> None:
    if on_invalid not in _ON_INVALID:
        raise ValueError(f"on_invalid must be one of {_ON_INVALID}, got {on_invalid!r}")


def keep_or_fail(df: DataFrame, valid: Column, message: Column, on_invalid: str) -> DataFrame:
    """Keep rows where ``valid`` holds; for other rows drop them or fail the job.

    Failing is a filter that raises, so Catalyst can never prune it away and
    the job stops at the first invalid row any task meets.
    """
    _check_mode(on_invalid)
    if on_invalid == "drop":
        # A null test drops the row too; a plain conjunction lets the optimizer
        # see the not-null constraints it implies.
        return df.where(valid)
    return df.where(F.when(F.coalesce(valid, F.lit(False)), F.lit(True)).otherwise(F.raise_error(message)))


def as_interactions(
    df: DataFrame,
    user_col: str = "user_id",
    item_col: str = "item_id",
    score_col: str = "score",
    on_invalid: str = "fail",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Project a table of triples to ``interactions(user_id long, item_id long, score double)``.

    Rows with a null id, or a null, NaN or infinite score, fail the job
    (``on_invalid="fail"``) or are skipped (``on_invalid="drop"``). Zero,
    negative and outlier scores are kept, and repeated rows stay repeated.
    Columns other than those in ``keep`` are pruned, so a Parquet source reads only what is used.
    """
    out = df.select(
        F.col(user_col).cast("long").alias("user_id"),
        F.col(item_col).cast("long").alias("item_id"),
        F.col(score_col).cast("double").alias("score"),
        *keep,
    )
    valid = F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & is_finite(F.col("score"))
    message = F.format_string(
        "invalid interaction: user_id=%s item_id=%s score=%s",
        F.col("user_id").cast("string"),
        F.col("item_id").cast("string"),
        F.col("score").cast("string"),
    )
    return keep_or_fail(out, valid, message, on_invalid)
