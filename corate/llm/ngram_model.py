"""Language-model scores from an interpolated modified Kneser-Ney n-gram model.

Spark counts the n-grams of the training texts, order by order. Tasks exchange blocks of sorted 64-bit keys with counts,
not single rows, and write the merged blocks as sorted arrays to a folder that all executors share. An n-gram's number is
its place in the sorted array of its order. The key of a longer one is made of the number of all but its last word, its
context, and the number of the last word. When texts are scored, workers map the arrays into memory and find keys by
binary search.

An n-gram's probability is its discounted count in its context plus what the discounts leave, spread by the lower order.
Below the highest order an n-gram counts once for each different word before it, and below the lowest one every known
word and "unknown" share a small rest. Every text begins with as many start marks as a context has words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.llm.array_store import ArrayStore
from corate.llm.storage import saved
from corate.llm.words import constants, text_slices, word_hashes

_END = constants(1, 6)[0]

#: Tokens that a task counts before it sends a block; about 100 bytes of memory each.
BLOCK_TOKENS = 3_000_000

#: Training tokens for each shard of the arrays, if that makes more shards than shuffle partitions.
SHARD_TOKENS = 4_000_000

#: N-grams of one context that are added up whenever a text needs them. Contexts that begin more have their sums stored.
SHORT_CONTEXT = 16

_BLOCKS = "shard int, keys binary, counts binary"


def _tokens(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of every text, each text closed by an end token, and where each text begins."""
    words, first = word_hashes(text)
    return np.insert(words, first[1:], _END), first + np.arange(len(first))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with their total counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order].astype(np.int64)
    first = np.flatnonzero(np.concatenate([keys[:1] == keys[:1], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def packed(values: np.ndarray) -> bytes:
    """Numbers compressed with their first bytes together, then their second ones and so on: most high bytes are 0."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _blocks(keys: np.ndarray, counts: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    """Sorted keys cut at the first key of each shard. Each key is sent as its distance from the one before it."""
    cuts = np.concatenate([np.searchsorted(keys, bounds), [len(keys)]])
    rows = [(i, packed(np.diff(keys[a:b], prepend=np.uint64(0))), packed(counts[a:b].astype(np.uint32))) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.binary(), pa.binary()))], ["shard", "keys", "counts"])


def _merged(table: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    """One shard's blocks as one."""
    keys = np.concatenate([np.cumsum(unpacked(k, np.uint64), dtype=np.uint64) for k in table["keys"].to_pylist()])
    counts = np.concatenate([unpacked(c, np.uint32) for c in table["counts"].to_pylist()])
    return table["shard"][0].as_py(), *_summed(keys, counts)


def _counted(docs: DataFrame, keys_of: Callable[[pa.Array], np.ndarray], bounds: np.ndarray) -> DataFrame:
    """Blocks of the keys that ``keys_of`` finds in the texts of ``docs``."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch in batches:
            for part in text_slices(batch):
                waiting.append(keys_of(part.column("text")))
                if sum(map(len, waiting)) >= BLOCK_TOKENS:
                    yield _blocks(*np.unique(np.concatenate(waiting), return_counts=True), bounds)
                    waiting = []
        if waiting:
            yield _blocks(*np.unique(np.concatenate(waiting), return_counts=True), bounds)

    return docs.select("text").mapInArrow(blocks, _BLOCKS)


def _statistics(counts: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """For each group the sum of its counts, and how many of them are 1, 2, and 3 or more."""
    return np.stack([np.bincount(group, weight, groups) for weight in (counts, counts == 1, counts == 2, counts >= 3)], axis=1)


def _long_contexts(contexts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of sorted ``contexts``, those that begin more than ``SHORT_CONTEXT`` n-grams, and the ``_statistics`` of these."""
    found, lengths = np.unique(contexts, return_counts=True)
    long = lengths > SHORT_CONTEXT
    return found[long], _statistics(counts[np.repeat(long, lengths)], np.repeat(np.arange(long.sum()), lengths[long]), long.sum())


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What counts of 0, 1, 2 and at least 3 lose. Without enough counts to tell, a half of each step."""
    if not (n1 and n2 and n3 and n4):
        return np.array([0, 0.5, 1, 1.5])
    y = n1 / (n1 + 2 * n2)
    return np.array([0, *(np.clip(i - (i + 1) * y * b / a, 0.05, i) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))])


def _find(ordered: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``keys`` are in ``ordered``, and where those are."""
    if not len(ordered):
        return np.zeros(len(keys), bool), np.empty(0, np.int64)
    at = np.searchsorted(ordered, keys)
    known = ordered[np.minimum(at, len(ordered) - 1)] == keys
    return known, at[known]


@dataclass(frozen=True)
class NgramModel:
    """``starts[k]``: the number of each shard's first (k + 1)-gram, with the number of all as last entry.

    For every order k, shard i of the store has the sorted ``keys-k-i`` and the ``counts-k-i`` that probabilities are made
    of. ``seen-i`` has how often each word occurs, ``contexts-i`` the ``_statistics`` of the pairs that it begins. Longer
    contexts are many, and most begin few n-grams, which are added up when they are needed. The others, which grow with the
    training texts, are listed in ``long-k-i``, with their statistics in ``sums-k-i``.

    Two numbers beyond the last one of an order stand for a run of start marks and for an unknown n-gram.
    """

    store: ArrayStore
    order: int
    tokens: int = 0
    starts: tuple[np.ndarray, ...] = ()
    discounts: dict[int, np.ndarray] = field(default_factory=dict)
    rest: float = 1.0

    def size(self, order: int) -> int:
        return int(self.starts[order - 1][-1])

    @property
    def bits(self) -> np.uint64:
        """The lower part of a key, which holds the number of the last word."""
        return np.uint64((self.size(1) + 1).bit_length())

    @property
    def low(self) -> np.uint64:
        return (np.uint64(1) << self.bits) - np.uint64(1)

    def bounds(self, order: int) -> np.ndarray:
        """The least key of each shard; single words have their hashes for keys."""
        shards = len(self.starts[0]) - 1
        if order == 1:
            return np.array([(i << 64) // shards for i in range(shards)], np.uint64)
        return self.context_bounds(order)[:-1].astype(np.uint64) << self.bits

    def context_bounds(self, order: int) -> np.ndarray:
        """The number of the first context of each shard, with one beyond the start marks as last entry."""
        shards = len(self.starts[0]) - 1
        return np.array([i * (self.size(order - 1) + 1) // shards for i in range(shards + 1)])

    def find(self, order: int, keys: np.ndarray, *columns: str) -> tuple[np.ndarray, list[np.ndarray]]:
        """The numbers of n-grams, and their entries in ``columns`` (0 for unknown ones)."""
        found, place = np.unique(keys, return_inverse=True)
        numbers, values = np.full(len(found), self.size(order) + 1, np.uint64), [np.zeros(len(found)) for _ in columns]
        cuts = np.concatenate([np.searchsorted(found, self.bounds(order)), [len(found)]])
        for shard in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[shard], cuts[shard + 1])
            known, at = _find(self.store.read(f"keys-{order}-{shard}"), found[part])
            numbers[part][known] = at + self.starts[order - 1][shard]
            for value, name in zip(values, columns):
                value[part][known] = self.store.read(f"{name}-{shard}")[at]
        return numbers[place], [value[place] for value in values]

    def keys(self, order: int, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        if (self.size(order - 1) + 2) << int(self.bits) >= 1 << 64:
            raise ValueError(f"too many different n-grams of order {order - 1} for keys of 64 bits")
        return contexts.astype(np.uint64) << self.bits | words

    def contexts(self, order: int, numbers: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The number of the context of every token, from those of the n-grams of ``order - 1`` that end at each token."""
        before = np.concatenate([numbers[:1], numbers[:-1]])
        before[first[:-1]] = self.size(order - 1)
        return before

    def without_first_word(self, order: int, keys: np.ndarray) -> np.ndarray:
        """The keys of n-grams of ``order`` after their first word is taken away; of pairs, the number of the second word."""
        if order == 2:
            return keys & self.low
        context = (keys >> self.bits).astype(np.int64)
        found, place = np.unique(context, return_inverse=True)
        inner = np.full(len(found), self.size(order - 2), np.uint64)  # that of start marks alone
        cuts = np.searchsorted(found, self.starts[order - 2])
        for shard in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[shard], cuts[shard + 1])
            inner[part] = self.store.read(f"keys-{order - 1}-{shard}")[found[part] - self.starts[order - 2][shard]]
        inner[: cuts[-1]] = self.without_first_word(order - 1, inner[: cuts[-1]])
        if order > 3:
            inner[: cuts[-1]] = self.find(order - 2, inner[: cuts[-1]])[0]
        return self.keys(order - 1, inner[place], keys & self.low)

    def context_statistics(self, order: int, contexts: np.ndarray) -> np.ndarray:
        """The ``_statistics`` of the n-grams of ``order`` that each context begins."""
        found, place = np.unique(contexts.astype(np.int64), return_inverse=True)
        values = np.zeros((len(found), 4))
        bounds = self.context_bounds(order)
        cuts = np.searchsorted(found, bounds)
        for shard in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[shard], cuts[shard + 1])
            if order == 2:
                values[part] = self.store.read(f"contexts-{shard}").reshape(-1, 4)[found[part] - bounds[shard]]
                continue
            wanted = found[part].astype(np.uint64)
            long, at = _find(self.store.read(f"long-{order}-{shard}"), wanted)
            values[part][long] = self.store.read(f"sums-{order}-{shard}").reshape(-1, 4)[at]
            values[part][~long] = self._short_statistics(order, shard, wanted[~long])
        return values[place]

    def _short_statistics(self, order: int, shard: int, contexts: np.ndarray) -> np.ndarray:
        """The ``_statistics`` of contexts that begin up to ``SHORT_CONTEXT`` n-grams, which lie side by side."""
        ordered = self.store.read(f"keys-{order}-{shard}")
        if not len(ordered):
            return np.zeros((len(contexts), 4))
        at = np.searchsorted(ordered, contexts << self.bits)[:, None] + np.arange(SHORT_CONTEXT)
        inside = np.minimum(at, len(ordered) - 1)
        own = (at < len(ordered)) & (ordered[inside] >> self.bits == contexts[:, None])
        counts = np.where(own, self.store.read(f"counts-{order}-{shard}")[inside], 0)
        return np.stack([part.sum(axis=1) for part in (counts, counts == 1, counts == 2, counts >= 3)], axis=1)

    def log_probabilities(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every token log10 of its probability and its count in training, and where each text begins."""
        tokens, first = _tokens(text)
        words, (seen, counts) = self.find(1, tokens, "seen", "counts-1")
        numbers, pairs = words, max(self.size(2), 1)
        likely = np.maximum(counts - self.discounts[1][np.minimum(counts, 3).astype(int)], 0) / pairs + self.rest / (self.size(1) + 1)
        for order in range(2, self.order + 1):
            contexts = self.contexts(order, numbers, first)
            numbers, (counts,) = self.find(order, self.keys(order, contexts, words), f"counts-{order}")
            known = self.context_statistics(order, contexts)
            total = np.maximum(known[:, 0], 1)
            left = np.where(known[:, 0] > 0, known[:, 1:] @ self.discounts[order][1:] / total, 1)
            likely = np.maximum(counts - self.discounts[order][np.minimum(counts, 3).astype(int)], 0) / total + left * likely
        return np.log10(likely), seen, first


def train_model(docs: DataFrame, order: int = 3) -> NgramModel:
    """Count all texts of ``docs(text)``. The caller deletes the model's ``store`` when it is no longer needed.

    ``order`` is the length of the longest n-grams, 2 or more. There are at least as many shards as shuffle partitions. A
    shard holds the n-grams of a range of contexts; those of a very frequent one arrive counted.
    """
    if order < 2:
        raise ValueError(f"order must be at least 2, got {order}")
    spark = docs.sparkSession
    store = ArrayStore.create(spark)
    total = docs.select(F.sum(F.length("text"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // 6 // SHARD_TOKENS)
    model = NgramModel(store, order, starts=(np.zeros(shards + 1, np.int64),))

    def write(model: NgramModel, shard: int, name: str, counts: np.ndarray, k: int = 1) -> pa.Table:
        """Store the counts of a shard whose keys are stored. Returns how many it has, and how many of them have a count of 1, 2, 3, 4, or 3 and more."""
        store.write(f"{name}-{shard}", counts.astype(np.uint32))
        if k > 1:
            contexts = np.array(store.read(f"keys-{k}-{shard}"), np.uint64) >> model.bits
        if k == 2:
            begin, end = model.context_bounds(2)[shard : shard + 2]
            store.write(f"contexts-{shard}", _statistics(counts, contexts.astype(np.int64) - begin, end - begin).astype(np.float32))
        elif k > 2:
            long, sums = _long_contexts(contexts, counts)
            store.write(f"long-{k}-{shard}", long)
            store.write(f"sums-{k}-{shard}", sums.astype(np.uint64))
        n = [len(counts), int(counts.sum()), *(int((counts == i).sum()) for i in (1, 2, 3, 4)), int((counts >= 3).sum())]
        return pa.table({"shard": pa.array([shard], pa.int32()), "n": pa.array([n], pa.list_(pa.int64()))})

    def sizes(rows: list) -> np.ndarray:
        """The number of each shard's first key. Shards without rows get empty arrays."""
        found = np.zeros(shards + 1, np.int64)
        for row in rows:
            found[row["shard"] + 1] = row["n"][0]
        return np.cumsum(found)

    def write_words(table: pa.Table) -> pa.Table:
        shard, keys, counts = _merged(table)
        store.write(f"keys-1-{shard}", keys)
        return write(model, shard, "seen", counts)

    rows = _counted(docs, lambda text: _tokens(text)[0], model.bounds(1)).groupBy("shard").applyInArrow(write_words, "shard int, n array<long>").collect()
    model = replace(model, starts=(sizes(rows),), tokens=sum(row["n"][1] for row in rows))
    counts_of_counts = {}
    for k in range(2, order + 1):
        counts_of_counts |= _count_order(docs, model, k, write)
        model = replace(model, starts=(*model.starts, sizes(counts_of_counts[k])))
        counts_of_counts |= _count_words_before(spark, model, k, write)

    n = {k: np.sum([row["n"] for row in rows], axis=0) if rows else np.zeros(7) for k, rows in counts_of_counts.items()}
    found = {k: discounts(*values[2:6]) for k, values in n.items()}
    rest = float(n[1][[2, 3, 6]] @ found[1][1:] / n[1][1]) if n[1][1] else 1.0
    return replace(model, discounts=found, rest=rest)


def _count_order(docs: DataFrame, model: NgramModel, order: int, write: Callable) -> dict[int, list]:
    """Write the keys of all n-grams of ``order``, and their counts if there is no higher order to take them from."""

    def keys_of(text: pa.Array) -> np.ndarray:
        tokens, first = _tokens(text)
        words, _ = model.find(1, tokens)
        numbers = words
        for k in range(2, order):
            numbers, _ = model.find(k, model.keys(k, model.contexts(k, numbers, first), words))
        return model.keys(order, model.contexts(order, numbers, first), words)

    def write_keys(table: pa.Table) -> pa.Table:
        shard, keys, counts = _merged(table)
        model.store.write(f"keys-{order}-{shard}", keys)
        return write(model, shard, f"counts-{order}", counts, order)

    return {order: _counted(docs, keys_of, model.bounds(order)).groupBy("shard").applyInArrow(write_keys, "shard int, n array<long>").collect()}


def _count_words_before(spark: SparkSession, model: NgramModel, order: int, write: Callable) -> dict[int, list]:
    """Replace the counts of the n-grams of ``order - 1`` by the number of different words before them."""
    bounds = model.starts[order - 2][:-1].astype(np.uint64)

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column("id").to_pylist():
                shorter = model.without_first_word(order, np.array(model.store.read(f"keys-{order}-{shard}"), np.uint64))
                numbers = shorter if order == 2 else model.find(order - 1, shorter)[0]
                yield _blocks(*np.unique(numbers, return_counts=True), bounds)

    def write_counts(table: pa.Table) -> pa.Table:  # every n-gram has a word or a start mark before it, so none is missing
        shard, _, counts = _merged(table)
        return write(model, shard, f"counts-{order - 1}", counts, order - 1)

    filled = np.flatnonzero(np.diff(model.starts[order - 1])).tolist()
    shards = spark.createDataFrame([(i,) for i in filled], "id int").repartition(max(len(filled), 1))
    return {order - 1: shards.mapInArrow(ends, _BLOCKS).groupBy("shard").applyInArrow(write_counts, "shard int, n array<long>").collect()}


def score_documents(docs: DataFrame, model: NgramModel) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score, perplexity)`` for every document of
    ``docs(doc_id, text)``.

    Tokens are the words in lower case and an end token. ``score`` is log10 of the text's probability,
    ``base_score`` the same by word frequency alone, ``n_known`` the tokens seen in training. A null or empty text is a
    lone end token.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                logs, counts, first = model.log_probabilities(part.column("text"))
                base = np.log10((counts + 0.5) / (model.tokens + 0.5 * (model.size(1) + 1)))
                n = np.diff(first)
                score = np.add.reduceat(logs, first[:-1])
                columns = {
                    "doc_id": part.column("doc_id"),
                    "n_tokens": n,
                    "n_known": np.add.reduceat((counts > 0).astype(np.int64), first[:-1]),
                    "train_tokens": np.full(len(n), model.tokens),
                    "base_score": np.add.reduceat(base, first[:-1]),
                    "score": score,
                    "perplexity": 10 ** (-score / n),
                }
                yield pa.RecordBatch.from_pydict({name: pa.array(values) if isinstance(values, np.ndarray) else values for name, values in columns.items()})

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double")


def model_scores_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document scored by a model of four fifths of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    model = train_model(docs.where(~held_out))
    try:
        scores = saved(score_documents(docs, model))
    finally:
        model.store.delete()
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")
