"""Cutting a plan's lineage with tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the session's checkpoint folder, so a lost executor costs no recomputation.

    A session without ``spark.checkpoint.dir`` uses a folder in its warehouse. Spark deletes the files with the
    DataFrame where ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to one in the warehouse if there is none yet."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints")
    return context.getCheckpointDir()


def written(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to a new folder among the checkpoints, and read from there."""
    path = f"{checkpoint_folder(df.sparkSession)}/{uuid.uuid4().hex}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
