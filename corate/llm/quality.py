"""Text quality by a vote of the most similar labelled texts.

A text becomes counts of its three-byte runs, hashed into a fixed number of places, and of how soon its words come again.
Both are weighted by how few documents have them. The singular vectors of the labelled texts' rows span a small latent
space. Every document is compared with all labelled texts in that space, by exact cosines in blocks, and the nearest
ones vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.llm.merging import added, merged
from corate.llm.sampling import labelled_sample
from corate.llm.words import SLICE_BYTES, constants, hash_words, mix, text_slices, utf8

#: Places that runs are hashed into, a power of two.
RUNS = 1 << 12

#: Places for the distance between two occurrences of a word, by its power of two.
DISTANCES = 16

PLACES = RUNS + DISTANCES

#: Rows handled at a time; each needs PLACES counts.
BLOCK_ROWS = 512


def _word_distances(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often each text has a word again after 1, 2 or 3, 4 to 7 words, and so on."""
    words, first = hash_words(raw, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    order = np.lexsort((words, row))
    again = (words[order[1:]] == words[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
    distance = np.minimum(np.log2((order[1:] - order[:-1])[again]).astype(np.int64), DISTANCES - 1)
    return np.bincount(row[order[1:]][again] * DISTANCES + distance, minlength=(len(offsets) - 1) * DISTANCES).reshape(-1, DISTANCES)


def text_counts(text: pa.Array) -> np.ndarray:
    """How often each text has the three-byte runs and the word distances of every place, one row a text."""
    raw, offsets = utf8(text)
    counts = np.zeros((len(text), PLACES), np.float32)
    counts[:, RUNS:] = _word_distances(raw, offsets)
    factors = constants(3, 3)
    for start in range(0, len(raw) - 2, SLICE_BYTES):
        part = raw[start : start + SLICE_BYTES + 2].astype(np.uint64)
        code = mix(part[:-2] * factors[0] + part[1:-1] * factors[1] + part[2:] * factors[2]) & np.uint64(RUNS - 1)
        position = np.arange(start, start + len(code))
        row = np.searchsorted(offsets, position, side="right") - 1
        whole = position + 2 < offsets[row + 1]
        first, last = row[0], row[-1] + 1
        found = np.bincount((row[whole] - first) * RUNS + code[whole].astype(np.int64), minlength=(last - first) * RUNS)
        counts[first:last, :RUNS] += found.reshape(-1, RUNS)
    return counts


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for part in text_slices(batch):
            for start in range(0, part.num_rows, BLOCK_ROWS):
                rows = part.slice(start, BLOCK_ROWS)
                yield rows, text_counts(rows.column("text"))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """The number of documents that have each place, over all of ``docs``, with the number of all documents first."""

    def holding(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(PLACES + 1, np.int64)
        for rows, counts in _blocks(batches):
            total += np.concatenate([[rows.num_rows], np.count_nonzero(counts, axis=0)])
        return total

    found = merged(docs.select("text"), holding, added, np.int64)
    return np.zeros(PLACES + 1, np.int64) if found is None else found


def latent_directions(rows: np.ndarray, dimensions: int) -> np.ndarray:
    """The first right singular vectors of ``rows`` as columns, by subspace iteration."""
    basis = np.random.default_rng(0).standard_normal((rows.shape[1], min(dimensions + 16, *rows.shape))).astype(np.float32)
    for _ in range(8):
        basis = np.linalg.qr(rows.T @ (rows @ basis))[0]
    _, _, turn = np.linalg.svd(rows @ basis, full_matrices=False)
    return (basis @ turn.T)[:, :dimensions]


def score_quality(docs: DataFrame, labels: DataFrame, per_label: int = 1500, dimensions: int = 64, neighbours: int = 15) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs(doc_id, text)``: the probability of label 1 in ``labels(doc_id, quality)``.

    About ``per_label`` labelled texts of each label vote, all of a rarer label; the votes are weighted so that each label
    counts as in all labels. ``quality`` is 1 or 0, other values teach nothing; of several labels of a document the highest
    counts. Texts of fewer than three bytes, null ones included, and texts unlike all labelled ones get the share of label 1
    among all labels, or 0 without labels. Repeated rows and rows without an id are scored like any other.
    """
    labels = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    totals = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}  # one row a label
    usual = totals.get(1, 0) / max(sum(totals.values()), 1)
    frequencies = document_frequencies(docs)
    rarity = np.log((1 + frequencies[0]) / (1 + frequencies[1:])).astype(np.float32) + np.float32(0.1)

    def weighted(counts: np.ndarray) -> np.ndarray:
        rows = np.sqrt(counts) * rarity
        return _unit(np.hstack([_unit(rows[:, :RUNS]), _unit(rows[:, RUNS:])]))  # both kinds matter alike

    def taught(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, counts in _blocks(batches):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("quality"), pa.array([r.tobytes() for r in weighted(counts)])], ["doc_id", "quality", "row"])

    sample = F.broadcast(labelled_sample(labels, "doc_id", "quality", per_label))  # twice per_label ids
    known = docs.select("doc_id", "text").join(sample, "doc_id").mapInArrow(taught, "doc_id long, quality int, row binary").toArrow().sort_by("doc_id")
    if not known.num_rows:
        return docs.select("doc_id", F.lit(usual).alias("score"))
    rows = np.frombuffer(b"".join(known["row"].to_pylist()), np.float32).reshape(-1, PLACES)
    label = known["quality"].to_numpy()
    share = np.array([totals.get(v, 0) / max((label == v).sum(), 1) for v in (0, 1)], np.float32)[label]
    directions = latent_directions(rows, dimensions)
    voters = _unit(rows @ directions).T.copy()

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, counts in _blocks(batches):
            cosines = _unit(weighted(counts) @ directions) @ voters
            nearest = np.argpartition(-cosines, min(neighbours, len(label)) - 1, axis=1)[:, :neighbours]
            votes = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0) * share[nearest]
            total = votes.sum(axis=1, dtype=np.float64)
            score = np.where(total > 0, (votes * label[nearest]).sum(axis=1) / np.maximum(total, 1e-30), usual)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.clip(score, 0, 1))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(judged, "doc_id long, score double")


def quality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labels."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = score_quality(docs, labels.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
