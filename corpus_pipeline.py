"""A corpus of documents made ready for training, stage by stage.

Every stage takes the documents that the one before it kept and returns them with the same columns; the last one
returns the packed sequences. ``python corpus_pipeline.py TABLES_DIR OUTPUT`` runs all of them.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.llm import decontamination, language, near_duplicates, packing, personal_data
from corate.llm.storage import written


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Set ``lang`` to the language found in the text; texts without a letter go."""
    return language.keep_known_languages(docs, language.train_on_documents(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return docs.join(near_duplicates.near_duplicate_groups(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a text of the benchmark."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return docs.join(decontamination.find_contamination(docs, benchmark).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by the names of its kinds."""
    redacted = personal_data.redact_documents(docs, personal_data.train_on_documents(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of up to 1024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``. What a stage returns is written and read again before the next one."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
