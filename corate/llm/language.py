"""Language identification by a linear-chain conditional random field over words.

Each run of letters in a text is a word to label. Its features are its first and last letters, its three-letter
sequences and the word itself, all hashed into one table of weights per language; learned transition weights join
neighbouring labels, so a word that several languages share takes the language around it. The forward-backward
algorithm gives each word's probabilities, and a text's language is the one that the most words are expected to have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.llm.sampling import labelled_sample
from corate.llm.words import hash_words, text_slices, utf8

#: The language of a text without letters.
UNDETERMINED = "und"

_BITS = 15
#: Words of a chain that are labelled at a time, and those read on either side to settle the chain's messages.
_WINDOW, _MARGIN = 128, 16


def _letters() -> np.ndarray:
    """Each byte in lower case if it is a letter or part of a character beyond ASCII, else 0."""
    table = np.zeros(256, np.uint8)
    table[128:] = np.arange(128, 256)
    table[ord("a") : ord("z") + 1] = table[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    return table


_LETTERS = _letters()


def _three(a: np.ndarray, b: np.ndarray, c: np.ndarray, kind: int) -> np.ndarray:
    """The row of the weight table for three letters used as a feature of the given kind."""
    mixed = (a * np.uint32(0x9E3779B1) + b * np.uint32(0x85EBCA77) + c * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    return (mixed >> np.uint32(32 - _BITS)).astype(np.int32) + (kind << _BITS)


@dataclass
class WordFeatures:
    """``grams``: features of all letters in order; ``starts``: where each word's begin; ``whole``: three features of
    each word; ``first``: each text's first word, with the number of words as last entry."""

    grams: np.ndarray
    starts: np.ndarray
    whole: np.ndarray
    first: np.ndarray


def word_features(text: pa.Array) -> WordFeatures:
    raw, offsets = utf8(pc.binary_join_element_wise(pc.fill_null(text, ""), "", " "))
    letters = np.concatenate([[0, 0], _LETTERS[raw], [0, 0]]).astype(np.uint32)
    inside = np.flatnonzero(letters)
    a, b, c = letters[inside - 1], letters[inside], letters[inside + 1]
    starts, ends = np.flatnonzero(a == 0), np.flatnonzero(c == 0)
    begin, end = inside[starts], inside[ends]
    head = _three(letters[begin], letters[begin + 1], letters[begin + 2] * (letters[begin + 1] > 0), 1)
    tail = _three(letters[end], letters[end - 1], letters[end - 2] * (letters[end - 1] > 0), 2)
    hashes, first = hash_words(np.where(_LETTERS[raw] > 0, raw, np.uint8(32)), offsets)
    lexicon = (hashes >> np.uint64(64 - _BITS)).astype(np.int32) + (3 << _BITS)
    return WordFeatures(_three(a, b, c, 0), starts, np.stack([head, tail, lexicon], axis=1), first)


def emissions(features: WordFeatures, weights: np.ndarray) -> np.ndarray:
    """The score of every word for every label."""
    if not len(features.starts):
        return np.zeros((0, weights.shape[1]), np.float32)
    return np.add.reduceat(weights[features.grams], features.starts, axis=0) + weights[features.whole].sum(axis=1)


def forward_backward(scores: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of many chains at once, and the expected number of each transition.

    ``scores`` is (places, chains, labels).
    """
    likelihood = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(transitions)
    ahead, back = np.empty_like(likelihood), np.ones_like(likelihood)
    ahead[0] = likelihood[0]
    for t in range(1, len(scores)):
        ahead[t] = (ahead[t - 1] @ step) * likelihood[t]
        ahead[t] /= ahead[t].sum(axis=1, keepdims=True)
    for t in range(len(scores) - 2, -1, -1):
        back[t] = (back[t + 1] * likelihood[t + 1]) @ step.T
        back[t] /= back[t].sum(axis=1, keepdims=True)
    found = ahead * back
    onward = likelihood[1:] * back[1:]
    norm = ((ahead[:-1] @ step) * onward).sum(axis=2, keepdims=True)
    moves = np.einsum("tsi,tsj->ij", ahead[:-1], onward / norm) * step
    return found / found.sum(axis=2, keepdims=True), moves


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` holds a row for each hashed feature, ``transitions[i, j]`` the score of language j after i."""

    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    def word_probabilities(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For every word of all texts the probability of each language, and each text's first word.

        Long chains are labelled in windows; each also reads some words on either side, beyond which the messages of a
        chain no longer matter.
        """
        features = word_features(text)
        scores, first = emissions(features, self.weights), features.first
        counts = np.diff(first)
        windows = -(-counts // _WINDOW)
        owner = np.repeat(np.arange(len(counts)), windows)
        begin = first[owner] + _WINDOW * (np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows))
        place = begin + np.arange(-_MARGIN, _WINDOW + _MARGIN)[:, None]
        there = (place >= first[owner]) & (place < first[owner + 1])
        chains = np.where(there[..., None], scores[np.where(there, place, 0)], 0) if len(scores) else np.zeros((*place.shape, len(self.languages)))
        found = np.zeros_like(scores)
        if len(scores):
            inner, kept = slice(_MARGIN, _MARGIN + _WINDOW), there[_MARGIN : _MARGIN + _WINDOW]
            found[place[inner][kept]] = forward_backward(chains, self.transitions)[0][inner][kept]
        return found, first

    def label_words(self, text: str) -> list[str]:
        """The language of each word (run of letters) of one text."""
        return [self.languages[i] for i in self.word_probabilities(pa.array([text]))[0].argmax(axis=1)]


def fit_language_model(texts: list[str], languages: list[str], rounds: int = 15, rate: float = 0.08, block: int = 32) -> LanguageModel:
    """Fit the field by gradient ascent on its log-likelihood, all words of a text having the text's language.

    The words are cut in blocks, and blocks in mixed order make up the training chains, four to a chain. So the chains
    switch languages now and then, as code-switched text does, and the transition weights learn how rarely.
    """
    names = tuple(sorted(set(languages)))
    features = word_features(pa.array(texts, pa.string()))
    truth = np.repeat(np.searchsorted(names, languages), np.diff(features.first))
    blocks = np.random.default_rng(0).permutation(len(truth) // block)
    blocks = blocks[: len(blocks) // 4 * 4] if len(blocks) >= 4 else blocks
    weights = np.zeros((4 << _BITS, len(names)), np.float32)
    transitions = np.where(np.eye(len(names)) > 0, 0.0, -3.0).astype(np.float32)
    if not len(blocks):
        return LanguageModel(names, weights, transitions)
    chain = min(4, len(blocks)) * block
    place = (blocks[:, None] * block + np.arange(block)).reshape(-1, chain).T
    seen = np.zeros((len(names), len(names)))
    np.add.at(seen, (truth[place[:-1]], truth[place[1:]]), 1)
    letters = np.diff(features.starts, append=len(features.grams))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for turn in range(1, rounds + 1):
        found, moves = forward_backward(emissions(features, weights)[place], transitions)
        slope = np.zeros((len(truth), len(names)), np.float32)
        slope[place] = (truth[place][..., None] == np.arange(len(names))) - found
        gradient = np.stack([_summed(features, letters, s, len(weights)) for s in slope.T], axis=1)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights += rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1)
        transitions += (2 * (seen - moves) / (seen.sum(axis=1, keepdims=True) + 1)).astype(np.float32)
    return LanguageModel(names, weights, transitions)


def _summed(features: WordFeatures, letters: np.ndarray, slope: np.ndarray, size: int) -> np.ndarray:
    """The slope of every feature's weight for one label, from that of every word's score."""
    total = np.bincount(features.grams, np.repeat(slope, letters), size)
    for column in features.whole.T:
        total += np.bincount(column, slope, size)
    return total.astype(np.float32)


def train_on_documents(docs: DataFrame, per_language: int = 300) -> LanguageModel:
    """Fit on about ``per_language`` whole texts of each language in ``docs(doc_id, text, lang)``."""
    rows = labelled_sample(docs.where("text is not null").select("doc_id", "text", "lang"), "doc_id", "lang", per_language).toArrow().sort_by("doc_id")
    return fit_language_model(rows["text"].to_pylist(), rows["lang"].to_pylist())


def _predictions(text: pa.Array, has_letter: pa.Array, model: LanguageModel) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The language, its score and the number of words of every text."""
    languages = np.array([*model.languages, UNDETERMINED], object)
    if len(languages) == 1:
        return pa.array([UNDETERMINED] * len(text), pa.string()), np.zeros(len(text)), np.diff(word_features(text).first)
    found, first = model.word_probabilities(text)
    sums = np.vstack([np.zeros((1, len(languages) - 1)), np.cumsum(found, axis=0, dtype=np.float64)])
    shares = np.diff(sums[first], axis=0) / np.maximum(np.diff(first), 1)[:, None]
    known = has_letter.to_numpy(zero_copy_only=False)
    best = np.where(known, shares.argmax(axis=1), len(languages) - 1)
    return pa.array(languages[best], pa.string()), np.where(known, shares.max(axis=1), 0).clip(0, 1), np.diff(first)


_HAS_LETTER = r"coalesce(text rlike '\\p{L}', false)"


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score, n_words)`` for every document of ``docs(doc_id, text)``.

    ``score`` is the share of the text's words expected to be in ``lang_pred``. Null texts and texts without a letter
    are ``und`` with score 0, as is every text if the model knows no language. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, max_bytes=1 << 20):
                language, score, words = _predictions(part.column("text"), part.column("has_letter"), shared.value)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), language, pa.array(score), pa.array(words)], ["doc_id", "lang_pred", "score", "n_words"])

    return docs.select("doc_id", "text", F.expr(_HAS_LETTER).alias("has_letter")).mapInArrow(labelled, "doc_id long, lang_pred string, score double, n_words long")


def keep_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs(text, lang, ...)`` with ``lang`` set to the predicted language, without texts of no language."""
    columns, shared = docs.columns, docs.sparkSession.sparkContext.broadcast(model)
    has_letter = "_".join([max(columns, key=len), "has_letter"])  # longer than every other name

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, max_bytes=1 << 20):
                language = _predictions(part.column("text"), part.column(has_letter), shared.value)[0]
                labelled = part.select(columns).set_column(columns.index("lang"), "lang", language)
                yield labelled.filter(pc.not_equal(language, UNDETERMINED))

    return docs.withColumn(has_letter, F.expr(_HAS_LETTER)).mapInArrow(kept, docs.schema)


def languages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, train_on_documents(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "n_words")
