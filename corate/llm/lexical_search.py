"""The best documents for each of a set of queries by their common words, with hashed max-sketches.

A document's sketch has a fixed number of places. Every word of the document is hashed to a place, which keeps the
largest impact of its words. A query looks up its words there: the sum is never below the document's score, so it tells
which documents can matter. They are scored exactly, by descending bound, until no bound reaches the worst score listed.
A sketch depends on no query, and a block of sketches is looked up for many queries at once.

A word is a run of ASCII letters, digits and all characters beyond ASCII. A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.llm.merging import added, merged
from corate.llm.words import hash_words, text_slices, utf8
from corate.operators.topk import top_k_per_group

#: Places of a sketch, a power of two.
PLACES = 2048

#: Documents scored for each query before its worst listed score is looked at again.
STEP = 16

_NONE = np.iinfo(np.int64).max


def _folded() -> np.ndarray:
    table = np.full(256, 0x20, np.uint8)
    table[128:] = np.arange(128, 256)
    for first, last, read in (("0", "9", "0"), ("a", "z", "a"), ("A", "Z", "a")):
        table[ord(first) : ord(last) + 1] = np.arange(ord(last) - ord(first) + 1) + ord(read)
    return table


_FOLDED = _folded()


def terms(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts, and where each text's words begin."""
    raw, offsets = utf8(text)
    return hash_words(_FOLDED[raw], offsets)


@dataclass(frozen=True)
class Queries:
    """``vocabulary``: the sorted hashes of all queries' words. Query i has the words ``vocabulary[places[first[i]:first[i + 1]]]``."""

    ids: list[int | None]
    vocabulary: np.ndarray
    places: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, ids: list[int | None], texts: pa.Array) -> Queries:
        words, first = terms(texts)
        sets = [np.unique(words[a:b]) for a, b in zip(first[:-1], first[1:])]
        vocabulary, places = np.unique(np.concatenate(sets), return_inverse=True)
        return cls(ids, vocabulary, places, np.concatenate([[0], np.cumsum([len(s) for s in sets])]))

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``words`` the vocabulary has, and their places in it."""
        if not len(self.vocabulary):
            return np.zeros(len(words), bool), np.empty(0, np.int64)
        place = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = self.vocabulary[place] == words
        return known, place[known]


@dataclass(frozen=True)
class Collection:
    """``documents`` with a word, all their ``words`` with repeats, and the ``weights`` of the queries' vocabulary."""

    documents: int
    words: int
    weights: np.ndarray


def _counted(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(word, text, times)`` for each different word of each text."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((words, text))
    words, text = words[order], text[order]
    new = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | (text[1:] != text[:-1])])[: len(words)])
    return words[new], text[new], np.diff(new, append=len(words))


def collection_statistics(docs: DataFrame, queries: Queries) -> Collection:
    """Count all of ``docs``: a word's weight is 1000 ln((2 documents + 2) / (2 documents with the word + 1)), rounded down."""

    def counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(2 + len(queries.vocabulary), np.int64)
        for batch in batches:
            for part in text_slices(batch):
                words, first = terms(part.column("text"))
                known, place = queries.find(words)
                text = np.repeat(np.arange(part.num_rows), np.diff(first))[known]
                pairs = np.unique(text * len(queries.vocabulary) + place)
                total[:2] += np.count_nonzero(np.diff(first)), len(words)
                total[2:] += np.bincount(pairs % max(len(queries.vocabulary), 1), minlength=len(queries.vocabulary))
        return total

    found = merged(docs.select("text"), counts, added, np.int64)
    n, words, holding = (int(found[0]), int(found[1]), found[2:]) if found is not None else (0, 0, np.zeros(len(queries.vocabulary), np.int64))
    return Collection(n, words, np.floor(1000 * np.log((2 * n + 2) / (2 * holding + 1))).astype(np.int64))


def impacts(times: np.ndarray, lengths: np.ndarray, collection: Collection) -> np.ndarray:
    """What a word adds to a document's score per unit of weight, up to a million: more with each repeat, less in long texts."""
    whole, rest = divmod(90 * collection.documents, max(collection.words, 1))  # apart, so that long texts don't overflow
    size = 10 + whole * lengths + rest * lengths // max(collection.words, 1)
    return (1_000_000_000 * times) // (1000 * times + 8 * size)


class BestLists:
    """The best documents of every query so far: one column a query, one row a place."""

    def __init__(self, queries: Queries, collection: Collection, length: int):
        self.queries, self.weights, self.length = queries, collection.weights, length
        self.scores = np.zeros((length, len(queries.ids)), np.int64)
        self.docs = np.full((length, len(queries.ids)), _NONE)
        per_query = np.repeat(np.arange(len(queries.ids)), np.diff(queries.first))
        self.lookup = np.zeros((PLACES, len(queries.ids)), np.float32)
        np.add.at(self.lookup, (self._place(queries.vocabulary[queries.places]), per_query), self.weights[queries.places])

    @staticmethod
    def _place(words: np.ndarray) -> np.ndarray:
        return (words >> np.uint64(40)).astype(np.int64) & (PLACES - 1)

    def add(self, ids: np.ndarray, words: np.ndarray, text: np.ndarray, impact: np.ndarray) -> None:
        """Take in a block of documents: ``ids``, and the impact of every word in every text."""
        sketches = np.zeros((len(ids), PLACES), np.float32)
        np.maximum.at(sketches, (text, self._place(words)), impact)
        bounds = sketches @ self.lookup * np.float32(1.001) + 1  # single precision loses far less than a thousandth
        known, place = self.queries.find(words)
        keys = place * len(ids) + text[known]
        order = np.argsort(keys)
        keys, impact = np.append(keys[order], _NONE), np.append(impact[known][order], 0)

        order = np.argsort(-bounds, axis=0)
        active = np.arange(len(self.queries.ids))
        for start in range(0, len(ids), STEP):
            block = order[start : start + STEP, active]
            active = active[bounds[block[0], active] >= np.maximum(self.scores[-1, active], 2)]
            if not len(active):
                break
            self._score(ids, order[start : start + STEP, active], active, keys, impact)

    def _score(self, ids: np.ndarray, rows: np.ndarray, columns: np.ndarray, keys: np.ndarray, impact: np.ndarray) -> None:
        """Score the documents ``rows[:, i]`` of the block exactly for the query ``columns[i]`` and list the best."""
        sizes = np.diff(self.queries.first)[columns]
        begins = np.concatenate([[0], np.cumsum(sizes)])
        terms = self.queries.places[np.arange(begins[-1]) + np.repeat(self.queries.first[columns] - begins[:-1], sizes)]
        wanted = terms * len(ids) + np.repeat(rows, sizes, axis=1)
        at = np.searchsorted(keys, wanted)
        parts = np.where(keys[at] == wanted, impact[at], 0) * self.weights[terms]
        totals = np.concatenate([np.zeros((len(rows), 1), np.int64), np.cumsum(parts, axis=1)], axis=1)
        scores = np.concatenate([self.scores[:, columns], totals[:, begins[1:]] - totals[:, begins[:-1]]])
        docs = np.concatenate([self.docs[:, columns], np.where(scores[self.length :] > 0, ids[rows], _NONE)])
        best = np.lexsort((docs, -scores), axis=0)[: self.length]
        self.scores[:, columns] = np.take_along_axis(scores, best, axis=0)
        self.docs[:, columns] = np.take_along_axis(docs, best, axis=0)


def search(docs: DataFrame, queries: Queries, length: int) -> DataFrame:
    """``(item_id, doc_id, score)``: the best documents of each partition of ``docs``; among them are the best of all."""
    collection = collection_statistics(docs, queries)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestLists(queries, collection, length)
        for batch in batches:
            for part in text_slices(batch):
                for start in range(0, part.num_rows, 1024):  # a sketch takes PLACES numbers
                    rows = part.slice(start, 1024)
                    words, first = terms(rows.column("text"))
                    words, text, times = _counted(words, first)
                    best.add(rows.column("doc_id").to_numpy(), words, text, impacts(times, np.diff(first)[text], collection))
        place, query = np.nonzero(best.scores)
        ids = pa.array([queries.ids[q] for q in query], pa.int64())
        yield pa.RecordBatch.from_arrays([ids, pa.array(best.docs[place, query]), pa.array(best.scores[place, query])], ["item_id", "doc_id", "score"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(found, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, length: int = 10, batch: int = 1000) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``length`` best of all ``docs(doc_id, text)`` for each of ``items(item_id, text)``.

    A score is the sum of weight times impact over the item's different words, in whole numbers; equal scores are ranked
    by ``doc_id``. Only documents with a common word of some weight are listed. Null and empty texts have no words.
    Texts of one ``item_id`` make one item. Documents without an id count in the statistics and are not listed; of
    documents with equal ids each is ranked. Items are taken in batches of ``batch``, and each batch reads ``docs`` twice.
    """
    spark, results = docs.sparkSession, []
    joined = items.groupBy("item_id").agg(F.concat_ws(" ", F.array_sort(F.collect_set("text"))).alias("text"))
    rows = joined.toLocalIterator()
    while part := [row for _, row in zip(range(batch), rows)]:
        results.append(search(docs, Queries.of([r["item_id"] for r in part], pa.array([r["text"] for r in part])), length))
    if not results:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    found = results[0]
    for more in results[1:]:
        found = found.unionAll(more)
    return top_k_per_group(found, ["item_id"], "score", "doc_id", length).select("item_id", F.col("rank").cast("int"), "doc_id", "score")


def ranked_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for every text of the benchmark."""
    docs, benchmark = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return rank_documents(docs, benchmark)
