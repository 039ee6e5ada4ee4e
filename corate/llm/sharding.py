"""Spreading documents over shards by jump consistent hashing.

A document's key and the number of shards decide its shard. There is no table of ranges: when a shard is appended,
each document stays where it is or moves to the new shard, and only the share that the new shard needs moves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corate.llm.storage import saved


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard (from 0) of each 64-bit key.

    A key jumps from shard to shard as shards are added; its place is where it lands last below ``shards``. The jumps
    come from a linear congruential generator seeded with the key, about ``log(shards)`` steps for each.
    """
    state = keys.astype(np.uint64)
    shard, target = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = target[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        target[moving] = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[target[moving] < shards]
    return shard


def shard_of(key: str, shards: int) -> Column:
    """The shard of column ``key`` among ``shards``. Any type is allowed; all nulls share one shard."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    @F.pandas_udf("int")
    def shard(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy().view(np.uint64), shards).astype(np.int32))

    return shard(F.xxhash64(key))


def shard_places(docs: DataFrame, shards: int, parts: int = 64) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot, grown_shard)`` for every document of ``docs(doc_id, text)``.

    ``size`` is the text's UTF-8 bytes plus 1, ``slot`` the place within the shard without gaps, ``grown_shard`` the
    shard once one more is appended. A null text counts as empty. Slots are given out in ``parts`` ranges per shard, so
    that numbering a shard is the work of many tasks; the ranges start where the counts of those before them end.
    """
    text = F.coalesce("text", F.lit(""))
    placed = saved(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            shard_of("doc_id", shards).alias("shard"),
            shard_of("doc_id", shards + 1).alias("grown_shard"),
            F.pmod(F.hash("doc_id"), F.lit(parts)).alias("part"),
        )
    )
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "part").agg(F.count("*").alias("n")).select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id"))
    return placed.join(F.broadcast(starts), ["shard", "part"]).select(  # shards * parts rows at most
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + place - 1).alias("slot"), "grown_shard"
    )


def write_shards(docs: DataFrame, path: str, shards: int, files_per_shard: int = 8) -> None:
    """Write ``docs`` to a new folder ``path``, one subfolder for each shard, with all its columns."""
    part = F.pmod(F.hash("doc_id"), F.lit(files_per_shard))
    docs.withColumn("shard", shard_of("doc_id", shards)).repartition("shard", part).write.partitionBy("shard").parquet(path)


def shards_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 8 shards, and its shard among 9."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return shard_places(docs, 8).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
