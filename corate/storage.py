"""Where jobs keep intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, or its warehouse if none is set; both are shared by all executors."""
    return (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed now and kept in the session's checkpoint folder, so nothing before it is ever computed again.

    A session without one gets a folder in its warehouse.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{shared_folder(df.sparkSession)}/checkpoints")
    return df.checkpoint()


def _hadoop_path(spark: SparkSession, path: str) -> tuple:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def folder_exists(spark: SparkSession, path: str) -> bool:
    files, folder = _hadoop_path(spark, path)
    return files.exists(folder)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made itself."""
    files, folder = _hadoop_path(spark, path)
    files.delete(folder, True)
