"""Finding personal data with patterns and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers that are well formed. A random field then
labels the other words that hold a digit or an "@": neighbouring ones depend on each other, and so do equal or similar
ones anywhere in the document, so that a number recognised once is recognised wherever it is repeated in another form.
The graph has loops; messages are passed along its edges for a fixed number of rounds.

The field learns from texts in which some of what the patterns find is repeated in a form that they miss, and as many
made-up numbers of the same form stand for themselves. So only the repetition tells them apart.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.llm.sampling import in_share
from corate.llm.words import text_slices, utf8

KINDS = ("email", "ip", "card", "phone")

#: A start, an end (exclusive, both in characters) and a place in ``KINDS``.
Span = tuple[int, int, int]

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number begins where a run of digits does; the look-behind keeps long runs from being tried at every digit.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGNED_WORD = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")

_BITS = 12


def passes_luhn(digits: str) -> bool:
    """The check digit of card numbers."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [2 * v - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL_PART.match(text, start - 1):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        else:
            end = max(end, start)
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data, by kind and then by place."""
    spans = [(a, b, 0) for a, b in _emails(text)]
    spans += [(*m.span(), 1) for m in _IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m.group().split("."))]
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((*m.span(), 2))
    return spans + [(*m.span(), 3) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m.group()) <= 15]


@dataclass
class WordGraph:
    """The words of several texts that may be personal data; a pattern span is one word. ``features``: four hashed features
    of each; ``chain`` and ``skip``: pairs of neighbouring words and of equal or similar ones; ``kinds``: 1 + the kind of
    each, or 0; ``known``: whether a pattern found it."""

    owner: np.ndarray
    bounds: np.ndarray
    features: np.ndarray
    chain: np.ndarray
    skip: np.ndarray
    kinds: np.ndarray
    known: np.ndarray


def _hashed(value: str) -> int:
    return int.from_bytes(hashlib.blake2s(value.encode("utf-8", "replace"), digest_size=4).digest(), "little") % (1 << _BITS)


def _words(text: str, spans: list[Span]) -> list[Span]:
    """The spans and the other words with a digit or an "@", in order and apart; kinds are one higher, and 0 for words."""
    cover: list[Span] = []
    for start, end, kind in sorted(spans):
        if not cover or start >= cover[-1][1]:
            cover.append((start, end, kind + 1))
    words, at = [], 0
    for match in _SIGNED_WORD.finditer(text):
        word = match.group().strip(".,;:!?\"'()[]{}<>|*%&$#")
        start = match.start() + match.group().index(word)
        while at < len(cover) and cover[at][1] <= start:
            words.append(cover[at])
            at += 1
        if word and (at == len(cover) or start + len(word) <= cover[at][0]):
            words.append((start, start + len(word), 0))
    return words + cover[at:]


def _keys(value: str) -> set[str]:
    """Words that share a key are equal or similar: the same signs, the same last seven digits or the same name before "@"."""
    signs = re.sub(r"[^0-9a-z@]", "", value.lower())
    digits = re.sub(r"[^0-9]", "", value)
    return {signs} | ({digits[-7:]} if len(digits) >= 7 else set()) | ({signs[: signs.index("@") + 1]} if "@" in signs[1:] else set())


def word_graph(texts: list[str], spans: list[list[Span]], hidden: list[list[Span]] | None = None) -> WordGraph:
    """The graph of texts with their pattern spans. ``hidden`` has spans for learning that no pattern finds."""
    rows, chain, skip = [], [], []
    for owner, text in enumerate(texts):
        secret = {s[:2] for s in hidden[owner]} if hidden else set()
        last_end, last_seen = -9, {}
        for start, end, kind in _words(text, spans[owner] + (hidden[owner] if hidden else [])):
            value, number = text[start:end], len(rows)
            digits = re.sub(r"[^0-9]", "", value[:64])
            shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", value[:64]))
            before = text[max(0, start - 24) : start].split()
            features = (shape, f"<{before[-1].lower() if before else ''}", f"#{min(len(value), 40)}{'@' in value}", f"={len(digits)}{passes_luhn(digits)}")
            rows.append((owner, start, end, *map(_hashed, features), kind, kind > 0 and (start, end) not in secret))
            if not text[max(last_end, 0) : start].strip() and start - last_end < 3:
                chain.append((number - 1, number))
            keys = _keys(value)
            skip += [(other, number) for other in {last_seen[k] for k in keys if k in last_seen}]
            last_seen |= dict.fromkeys(keys, number)
            last_end = end
    table = np.array(rows, np.int64).reshape(-1, 9)
    return WordGraph(table[:, 0], table[:, 1:3], table[:, 3:7], np.array(chain, np.int64).reshape(-1, 2), np.array(skip, np.int64).reshape(-1, 2), table[:, 7], table[:, 8] > 0)


@dataclass(frozen=True)
class SkipChainField:
    """Scores in natural logarithms: ``weights`` of each feature for each label (0: nothing, else 1 + kind), ``chain``
    and ``skip`` of two labels joined by an edge."""

    weights: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def probabilities(self, graph: WordGraph, rounds: int = 8) -> np.ndarray:
        """Each word's label probabilities by loopy belief propagation. What a pattern found keeps its label."""
        own = self.weights[graph.features].sum(axis=1)
        own[graph.known] = np.where(np.arange(own.shape[1]) == graph.kinds[graph.known][:, None], 0, -30)
        source = np.concatenate([graph.chain[:, 0], graph.skip[:, 0], graph.chain[:, 1], graph.skip[:, 1]])
        target = np.roll(source, len(source) // 2)
        joint = np.concatenate([np.broadcast_to(m, (n, *m.shape)) for m, n in ((self.chain, len(graph.chain)), (self.skip, len(graph.skip)), (self.chain.T, len(graph.chain)), (self.skip.T, len(graph.skip)))])
        messages = np.zeros((len(source), own.shape[1]))
        belief = own
        for _ in range(rounds if len(source) else 0):
            sent = belief[source] - np.roll(messages, len(source) // 2, axis=0)
            new = np.log(np.exp(sent - sent.max(axis=1, keepdims=True))[:, None, :] @ np.exp(joint))[:, 0]
            messages = (messages + new - new.max(axis=1, keepdims=True)) / 2
            belief = own + np.stack([np.bincount(target, m, len(own)) for m in messages.T], axis=1)
        belief = np.exp(belief - belief.max(axis=1, keepdims=True))
        return belief / belief.sum(axis=1, keepdims=True)


def _disguised(value: str, kind: int) -> str:
    """The same data in a form that its pattern doesn't match."""
    if kind == 0:
        name, domain = value.split("@", 1)
        return f"{name}@{domain.split('.')[0]}"
    if kind == 1:
        return value.replace(".", "-")
    digits = re.sub(r"[^0-9]", "", value)
    return ".".join(digits[i : i + 4] for i in range(0, len(digits), 4))


def lesson(text: str, chance: random.Random) -> tuple[str, list[Span], list[Span]]:
    """The text with one of its pattern spans repeated in disguise, or with a made-up number of the same form, at a gap
    between words; then its pattern spans, and what is hidden from them."""
    spans = pattern_spans(text)
    gaps = [m.start() for m in re.finditer(r"\s", text)]
    if not spans or not gaps:
        return text, spans, []
    start, end, kind = chance.choice(spans)
    repeat, gap = chance.random() < 0.5, chance.choice(gaps)
    value = _disguised(text[start:end], kind)
    if not repeat:
        value = re.sub(r"[0-9]", lambda _: str(chance.randrange(10)), value if kind else f"{chance.randrange(10**6)}{value[::2]}")
    changed = f"{text[:gap]} {value}{text[gap:]}"
    found, place = pattern_spans(changed), (gap + 1, gap + 1 + len(value))
    if len(found) != len(spans) or any(a < place[1] and place[0] < b for a, b, _ in found):
        return text, spans, []  # a pattern matches it after all, or it broke another one
    return changed, found, [(*place, kind)] if repeat else []


def fit_field(texts: list[str], rounds: int = 100) -> SkipChainField:
    """Fit the field on a ``lesson`` from each text. For every word that no pattern found, the probability of its label
    given those of the words joined to it is raised, step by step."""
    chance = random.Random(0)
    lessons = [lesson(text, chance) for text in texts]
    graph = word_graph(*(list(column) for column in zip(*lessons))) if lessons else word_graph([], [])
    n, kinds = len(KINDS) + 1, graph.kinds
    truth, asked = np.eye(n)[kinds], ~graph.known[:, None]
    values = [np.zeros((1 << _BITS, n)), np.zeros((n, n)), np.zeros((n, n))]
    squares = [np.ones_like(v) for v in values]
    (left, right), (one, other) = graph.chain.T, graph.skip.T
    for _ in range(rounds if asked.any() else 0):
        weights, chain, skip = values
        scores = weights[graph.features].sum(axis=1)
        np.add.at(scores, right, chain[kinds[left]])
        np.add.at(scores, left, chain.T[kinds[right]])
        np.add.at(scores, np.concatenate([one, other]), skip[kinds[np.concatenate([other, one])]])
        found = np.exp(scores - scores.max(axis=1, keepdims=True))
        slope = (truth - found / found.sum(axis=1, keepdims=True)) * asked
        gradients = [np.stack([np.bincount(graph.features.ravel(), np.repeat(s, 4), 1 << _BITS) for s in slope.T], axis=1), np.zeros((n, n)), np.zeros((n, n))]
        np.add.at(gradients[1], kinds[left], slope[right])
        np.add.at(gradients[1].T, kinds[right], slope[left])
        np.add.at(gradients[2], kinds[np.concatenate([other, one])], slope[np.concatenate([one, other])])
        gradients[2] += gradients[2].T.copy()
        for value, square, gradient in zip(values, squares, gradients):
            square += gradient**2
            value += 0.5 * gradient / np.sqrt(square)
    return SkipChainField(*values)


def train_on_documents(docs: DataFrame, sample_size: int = 3000) -> SkipChainField:
    """Fit on about ``sample_size`` whole texts of ``docs(doc_id, text)``, chosen by a hash of their id among those
    with a digit or an "@"."""
    signed = docs.where(F.col("text").rlike("[0-9@]")).select("doc_id", "text")
    share = sample_size / max(signed.count(), 1)
    return fit_field(signed.where(in_share(F.xxhash64("doc_id"), share)).toArrow().sort_by("doc_id")["text"].to_pylist())


def all_spans(texts: list[str], field: SkipChainField) -> list[tuple[list[Span], list[Span]]]:
    """For each text the pattern spans, and all spans: those and the words that the field adds."""
    found = [pattern_spans(text) for text in texts]
    graph = word_graph(texts, found)
    added: list[list[Span]] = [[] for _ in texts]
    if len(graph.owner):
        odds = field.probabilities(graph)
        label = odds.argmax(axis=1)
        for i in np.flatnonzero((label > 0) & (graph.kinds == 0)):
            added[graph.owner[i]].append((*graph.bounds[i].tolist(), int(label[i]) - 1))
    return [(base, sorted(base + more, key=lambda s: (s[2], s[0]))) for base, more in zip(found, added)]


def _signed_texts(text: pa.Array) -> np.ndarray:
    """The texts that hold a digit, a plus or an "@"; no other can have a span."""
    raw, offsets = utf8(text)
    sign = (raw >= ord("0")) & (raw <= ord("9")) | (raw == ord("@"))
    return np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(sign)])[offsets]))


def _named(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def find_personal_data(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """``(doc_id, n_email, n_ip, n_card, n_phone, base_spans, spans)`` for every document of ``docs(doc_id, text)``.

    The counts and ``base_spans`` are those of the patterns; ``spans`` has all. Both are lists of ``kind:start:end`` in
    characters, by kind and place, joined by commas. A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                signed = _signed_texts(part.column("text"))
                counts = np.zeros((part.num_rows, len(KINDS)), np.int64)
                base, every = [""] * part.num_rows, [""] * part.num_rows
                for i, (found, spans) in zip(signed, all_spans(part.column("text").take(pa.array(signed)).to_pylist(), shared.value)):
                    counts[i] = np.bincount([s[2] for s in found], minlength=len(KINDS))
                    base[i], every[i] = _named(found), _named(spans)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, counts.T), pa.array(base), pa.array(every)], ["doc_id", *(f"n_{k}" for k in KINDS), "base_spans", "spans"])

    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id long, {', '.join(f'n_{k} long' for k in KINDS)}, base_spans string, spans string")


def redacted(text: str, spans: list[Span]) -> str:
    """The text with every stretch of personal data replaced by the name of its kind, as in ``<email>``."""
    parts, end = [], 0
    for start, stop, kind in sorted(spans):
        if start >= end:
            parts += [text[end:start], f"<{KINDS[kind]}>"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def redact_documents(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by the names of its kinds. All else stays as it is."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                place = part.schema.get_field_index("text")
                signed, texts = _signed_texts(part.column(place)), part.column(place).to_pylist()
                for i, (_, spans) in zip(signed, all_spans([texts[i] for i in signed], shared.value)):
                    texts[i] = redacted(texts[i], spans)
                yield part.set_column(place, part.schema.field(place), pa.array(texts, part.schema.field(place).type))

    return docs.mapInArrow(rows, docs.schema)


def personal_data_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document, with a digest of the pattern spans."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = find_personal_data(docs, train_on_documents(docs))
    return found.select("doc_id", *(f"n_{k}" for k in KINDS), F.sha2("base_spans", 256).alias("base_sha256"), "spans")
