"""Toxicity scores from gradient-boosted trees over a few dense features of a text.

The features are the density of words from a lexicon, how many of them stand near a word for "you", and the rates of
capitals, punctuation, exclamation marks and disguised words. The lexicon is learned: words that significantly more of
the toxic texts contain. Words are compared as they read, without punctuation inside or around them and with digits
that stand for letters replaced. Isotonic regression turns the trees' output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corate.llm.sampling import labelled_sample
from corate.llm.storage import saved
from corate.llm.words import hash_words, text_slices, utf8, word_hashes

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = "you your yours du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted ustedes".split()

#: Digits and signs that replace a letter they look like.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a"}

FEATURES = ["density", "hits", "near_you", "capitals", "punctuation", "exclamations", "disguised", "length"]

_SPACES = [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]


def _reading() -> np.ndarray:
    """How each byte reads within a word; 0 for punctuation, which is left out."""
    table = np.zeros(256, np.uint8)
    table[128:] = np.arange(128, 256)
    table[ord("a") : ord("z") + 1] = table[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    for sign, letter in LOOKALIKES.items():
        table[ord(sign)] = ord(letter)
    table[_SPACES] = 0x20
    return table


_READING = _reading()
_ADDRESS = np.sort(word_hashes(pa.array([" ".join(SECOND_PERSON)]))[0])


def read_words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words as they read, and each text's first word."""
    read = _READING[raw]
    kept = np.concatenate([[0], np.cumsum(read > 0)])
    return hash_words(read[read > 0], kept[offsets])


def _contains(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def learn_lexicon(texts: pa.Array, toxic: np.ndarray, size: int = 300, least_score: float = 6.0) -> np.ndarray:
    """Sorted hashes of up to ``size`` words whose share of toxic texts exceeds their share of the others by at least
    ``least_score`` standard errors."""
    if toxic.all() or not toxic.any():
        return np.empty(0, np.uint64)
    seen, start = [], 0
    for part in text_slices(pa.RecordBatch.from_arrays([texts], ["text"])):  # each text's distinct words
        words, first = read_words(*utf8(part.column("text")))
        seen += [(w := np.unique(words[a:b]), np.full(len(w), toxic[start + i])) for i, (a, b) in enumerate(zip(first[:-1], first[1:]))]
        start += part.num_rows
    words, bad_text = (np.concatenate(column) for column in zip(*seen))
    found, code = np.unique(words, return_inverse=True)
    bad, good = np.bincount(code, bad_text), np.bincount(code, ~bad_text)
    n_bad, n_good = toxic.sum(), (~toxic).sum()
    p = (bad + good) / (n_bad + n_good)
    score = (bad / n_bad - good / n_good) / np.sqrt(p * (1 - p) * (1 / n_bad + 1 / n_good) + 1e-12)
    ranked = np.argsort(-score, kind="stable")[:size]
    return np.sort(found[ranked[(score[ranked] >= least_score) & (bad[ranked] >= 3)]])


def text_features(text: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """A row of ``FEATURES`` for every text; a null or empty text has zeros."""
    raw, offsets = utf8(text)

    def per_text(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[bounds])

    letter = ((raw | 32) >= ord("a")) & ((raw | 32) <= ord("z")) | (raw >= 128)
    space = _READING[raw] == 0x20
    sign = ~letter & ~space
    inside = np.zeros(len(raw), bool)
    inside[1:-1] = sign[1:-1] & letter[:-2] & letter[2:] & (raw[1:-1] != ord("'")) & (raw[1:-1] != ord("-"))
    words, first = read_words(raw, offsets)
    hit, address = _contains(lexicon, words), _contains(_ADDRESS, words)
    near = np.convolve(address, np.ones(7), "same")[: len(words)] > 0 if len(words) else hit
    n_words, n_bytes = np.maximum(np.diff(first), 1), np.maximum(np.diff(offsets), 1)
    hits = per_text(hit, first)
    return np.stack(
        [
            hits / n_words,
            np.log1p(hits),
            per_text(hit & near, first) / n_words,
            per_text((raw >= ord("A")) & (raw <= ord("Z")), offsets) / n_bytes,
            per_text(sign, offsets) / n_bytes,
            per_text(raw == ord("!"), offsets) / n_bytes,
            per_text(inside, offsets) / n_words,
            np.log1p(np.diff(first)),
        ],
        axis=1,
    )


def document_features(docs: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """``(doc_id, features array<double>)`` for every document."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = text_features(part.column("text"), lexicon)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32()), pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "features"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, features array<double>")


def score_toxicity(docs: DataFrame, labels: DataFrame, lexicon_texts: int = 3000, tree_rows: int = 10_000) -> DataFrame:
    """``(doc_id, score)`` for every document of ``docs(doc_id, text)``, learned from ``labels(doc_id, toxic)``.

    ``toxic`` is 1 or 0; other values teach nothing. The lexicon comes from about ``lexicon_texts`` texts of each
    label, the trees and the calibration from about ``tree_rows`` rows of each label, so rare toxic texts are not lost.
    The calibration weighs its rows by the share of their label among all labels, so a score stays a probability. With
    fewer than two texts of a label there is nothing to learn from, and every score is the mean of all labels, or 0
    without labels. Null and empty texts are scored like any other text.
    """
    labels = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
    sample = labelled_sample(labels, "doc_id", "toxic", lexicon_texts)
    taught = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").toArrow().sort_by("doc_id")  # twice lexicon_texts ids
    lexicon = learn_lexicon(taught["text"].combine_chunks(), taught["toxic"].to_numpy() == 1)

    features = saved(document_features(docs, lexicon)).withColumn("features", array_to_vector("features"))
    totals = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}  # one row a label
    turn = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id", F.lit(1)))) % 2
    labelled = features.join(F.broadcast(labelled_sample(labels, "doc_id", "toxic", 2 * tree_rows)), "doc_id")
    labelled = saved(labelled.withColumn("calibrates", turn == 0).coalesce(4))
    sizes = {r["toxic"]: r["count"] for r in labelled.where("calibrates").groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return features.select("doc_id", F.lit(totals.get(1.0, 0) / max(sum(totals.values()), 1)).alias("score"))
    weight = F.when(F.col("toxic") == 1, totals[1.0] / sizes[1.0]).otherwise(totals[0.0] / sizes[0.0]).alias("weight")
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.2, seed=0).fit(labelled.where("not calibrates"))
    raw = vector_to_array("rawPrediction")[1].alias("raw")
    judged = trees.transform(labelled.where("calibrates")).select("toxic", raw, weight)
    calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic", weightCol="weight", predictionCol="score").fit(judged)
    return calibration.transform(trees.transform(features).select("doc_id", raw)).select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def toxicity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = score_toxicity(docs, labels.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
