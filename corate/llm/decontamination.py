"""Finding benchmark passages in documents by spaced-seed hashing.

A seed hashes some of the words in a short window, those that a fixed mask selects. The masks ignore different places,
so a passage with a few replaced words still agrees with the benchmark in some seeds. Seeds of documents and benchmark
are joined, and every hit fixes how a benchmark text would lie on the document. Around the hit the two are then
compared word by word: it counts if a stretch of ``overlap`` words has at most the allowed share of replacements.

A benchmark text shorter than the masks has one seed over all of its words, so exact copies of it are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.llm.membership import key_bitmap, may_contain
from corate.llm.storage import saved
from corate.llm.words import constants, mix, text_slices, word_hashes


@dataclass(frozen=True)
class SeedParams:
    """``masks``: words that a seed uses (1) or ignores (0); all of one length. ``overlap``: words that must lie
    alike, or the whole benchmark text if it is shorter; ``alike``: the share of them that must be equal. ``phrase``: a
    benchmark text of fewer words is found only where it is the whole document, as many texts hold such words by chance."""

    masks: tuple[str, ...] = ("11101001", "11010011", "10011101")
    overlap: int = 13
    alike: float = 0.8
    phrase: int = 3

    @property
    def span(self) -> int:
        return len(self.masks[0])


def seed_hashes(words: np.ndarray, first: np.ndarray, params: SeedParams) -> tuple[np.ndarray, np.ndarray]:
    """For every mask and window within one text its seed, and the index of the window's first word."""
    n = len(words) - params.span + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(words))
    place = np.flatnonzero(left >= params.span)
    factors = constants(params.span, 7)
    found = []
    for number, mask in enumerate(params.masks):
        seed = np.full(len(place), number + 1, np.uint64)
        for i, used in enumerate(mask):
            if used == "1":
                seed += words[place + i] * factors[i]
        found.append(mix(seed))
    return np.concatenate(found), np.tile(place, len(params.masks))


def short_seeds(words: np.ndarray, first: np.ndarray, lengths: list[int], whole: int) -> tuple[np.ndarray, np.ndarray]:
    """The seed of every run of ``lengths`` words, and its first word. Runs shorter than ``whole`` must be all of a text."""
    sizes = np.repeat(np.diff(first), np.diff(first))
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(words))
    found, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for n in lengths:
        places.append(np.flatnonzero((left >= n) & ((n >= whole) | (sizes == n))))
        parts = [words[places[-1] + i] * factor for i, factor in enumerate(constants(n, 8))]
        found.append(mix(np.sum(parts, axis=0, dtype=np.uint64) + np.uint64(n)))
    return np.concatenate(found), np.concatenate(places)


def benchmark_seeds(benchmark: DataFrame, params: SeedParams) -> DataFrame:
    """``(seed, item_id, item_place, n_words)`` for every window of ``benchmark(item_id, text)``; ``n_words`` is null
    unless the window is all of a short text."""

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words, first = word_hashes(pc.utf8_lower(part.column("text")))
                found, place = seed_hashes(words, first, params)
                short, start = short_seeds(words, first, list(range(1, params.span)), params.span)
                found, place = np.concatenate([found, short]), np.concatenate([place, start])
                owner = np.searchsorted(first, place, side="right") - 1
                n_words = pa.array(np.diff(first)[owner], mask=np.arange(len(place)) < len(place) - len(start))
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), part.column("item_id").take(pa.array(owner)), pa.array(place - first[owner]), n_words], ["seed", "item_id", "item_place", "n_words"])

    return benchmark.select("item_id", "text").mapInArrow(seeds, "seed long, item_id long, item_place long, n_words long").distinct()


def text_words(df: DataFrame, key: str, name: str) -> DataFrame:
    """``(key, name)`` with the word hashes of every text as an array."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, first = word_hashes(pc.utf8_lower(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(words.view(np.int64)))], [key, name])

    return df.select(key, "text").mapInArrow(rows, f"{key} long, {name} array<long>")


def document_regions(docs: DataFrame, bitmap: np.ndarray, lengths: list[int], params: SeedParams) -> DataFrame:
    """``(doc_id, start, words, seeds, places)``: the stretches of documents around seeds that may be in the bitmap,
    wide enough for every overlap that holds such a seed. ``lengths`` are those of short benchmark texts."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)
    reach = params.overlap - 1

    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words, first = word_hashes(pc.utf8_lower(part.column("text")))
                seeds, place = (np.concatenate(both) for both in zip(seed_hashes(words, first, params), short_seeds(words, first, lengths, params.phrase)))
                hit = np.flatnonzero(may_contain(shared.value, seeds))
                hit = hit[np.argsort(place[hit], kind="stable")]
                seeds, place = seeds[hit], place[hit]
                owner = np.searchsorted(first, place, side="right") - 1
                cut = np.flatnonzero((np.diff(place) > 2 * reach) | (np.diff(owner) > 0)) + 1
                ids, rows = part.column("doc_id"), []
                for a, b in zip([0, *cut], [*cut, len(place)]):
                    if a == b:
                        continue
                    text = owner[a]
                    start, end = max(first[text], place[a] - reach), min(first[text + 1], place[b - 1] + params.span + reach)
                    rows.append((ids[text].as_py(), start - first[text], words[start:end].view(np.int64), seeds[a:b].view(np.int64), place[a:b] - start))
                types = (pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 3)
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["doc_id", "start", "words", "seeds", "places"])

    return docs.select("doc_id", "text").mapInArrow(regions, "doc_id long, start long, words array<long>, seeds array<long>, places array<long>")


def best_overlap(words: np.ndarray, item: np.ndarray, shift: int, params: SeedParams) -> tuple[int, int, float] | None:
    """Where ``item`` laid on ``words`` from ``shift`` on is alike: the first word, the number of words and the share
    of equal ones, from the first to the last stretch that is alike enough. None if there is no such stretch."""
    low, high = max(0, -shift), min(len(item), len(words) - shift)
    width = min(params.overlap, len(item))
    if high - low < width:
        return None
    equal = np.concatenate([[0], np.cumsum(words[low + shift : high + shift] == item[low:high])])
    alike = np.flatnonzero(equal[width:] - equal[:-width] >= params.alike * width)
    if not len(alike):
        return None
    a, b = int(alike[0]), int(alike[-1]) + width
    return low + shift + a, b - a, float(equal[b] - equal[a]) / (b - a)


def find_contamination(docs: DataFrame, benchmark: DataFrame, params: SeedParams = SeedParams()) -> DataFrame:
    """``(doc_id, item_id, first_word, n_words, similarity)``: one row for each benchmark text found in a document of
    ``docs(doc_id, text)``, with its longest overlap. Clean documents have no row.

    Texts without words match nothing on either side. Neither do rows without an id. Repeated rows count once, and other columns are ignored.
    """
    seeds = saved(benchmark_seeds(benchmark, params))
    lengths = [r["n_words"] for r in seeds.select("n_words").distinct().dropna().collect()]  # fewer than a mask has places
    items = text_words(benchmark, "item_id", "item").dropDuplicates()
    regions = saved(document_regions(docs, key_bitmap(seeds, "seed"), lengths, params))
    hits = regions.select("doc_id", "start", F.explode(F.arrays_zip("seeds", "places")).alias("hit")).select("doc_id", "start", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("place"))
    laid = hits.join(seeds, "seed").select("doc_id", "start", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).distinct()

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(name) for name in ("doc_id", "start", "item_id", "shift", "words", "item")]
            rows = []
            for doc_id, start, item_id, shift, words, item in zip(*(c.to_pylist() for c in columns[:4]), *columns[4:]):
                if found := best_overlap(words.values.to_numpy(), item.values.to_numpy(), shift, params):
                    rows.append((doc_id, item_id, start + found[0], *found[1:]))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["doc_id", "item_id", "first_word", "n_words", "similarity"])

    pairs = laid.join(regions.select("doc_id", "start", "words").dropDuplicates(["doc_id", "start"]), ["doc_id", "start"]).join(items, "item_id")
    found = pairs.mapInArrow(compared, "doc_id long, item_id long, first_word long, n_words long, similarity double")
    best = F.max(F.struct("n_words", "similarity", (-F.col("first_word")).alias("place"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", (-F.col("best.place")).alias("first_word"), "best.n_words", "best.similarity")


def contamination_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark text found in a document."""
    docs, benchmark = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_contamination(docs, benchmark)
