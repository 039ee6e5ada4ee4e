"""Packing documents into token sequences of a fixed length by hierarchical best fit.

Every document is tokenized, closed with an end token and, if longer than a sequence, cut so that only its first piece
may be short. Full pieces are sequences of their own. Each partition fits the short ones, largest first, into the fullest
sequence that still has room. That leaves it at most one sequence that is no more than half full, since two of them
would have been joined. These few, and as many of the emptiest others, are fitted once more across all partitions. No
other two sequences could share a place, so all the rest stay with the tasks that made them.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.llm.storage import saved
from corate.llm.words import text_slices

#: How the byte-level vocabulary splits text before it merges bytes.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

#: Texts that are one token wherever they stand, as in the vocabulary's own tokenizer.
WHOLE_TOKENS = {"<|endoftext|>": 50256}

END_TOKEN = 2

#: Long white space before a word is cut by hand: the pattern would need a step back for each character of it.
_LONG_SPACE = re.compile(rf"(?<!\s)\s{{1000,}}+(?=\S)(?!{'|'.join(map(re.escape, WHOLE_TOKENS))})")

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PIECE_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
_MEMBER = pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("offset", pa.int64())])
_BIN = "fill long, members array<struct<doc_id long, piece int, start long, length long, ids_crc32 long, offset long>>"


@lru_cache
def tokenizer(ranks_file: str) -> tiktoken.Encoding:
    """The tokenizer of a file of base64 tokens and their ids."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=WHOLE_TOKENS)


def token_ids(text: str, ranks_file: str) -> np.ndarray:
    """The document's ids with the end token."""
    # White space before a word is one piece without its last character, which goes with the word.
    cuts = [0, *(m.end() - 1 for m in _LONG_SPACE.finditer(text)), len(text)]
    parts = [tokenizer(ranks_file).encode(text[a:b], allowed_special="all") for a, b in zip(cuts, cuts[1:])]
    return np.array([*chain.from_iterable(parts), END_TOKEN], "<u4")


def document_pieces(docs: DataFrame, ranks_file: str, limit: int) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each document in pieces of up to ``limit`` tokens."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = token_ids(text or "", ranks_file)
                    cuts = [0, *range((len(ids) - 1) % limit + 1, len(ids) + 1, limit)]
                    rows += [(doc_id, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _PIECE_TYPES)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(pieces, _PIECES)


def best_fit(sizes: list[int], limit: int) -> list[list[int]]:
    """Bins of indexes into ``sizes``: the largest items first, each into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(limit + 1)]
    open_rooms = 0  # bit r is set while a bin with room r exists
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        fitting = open_rooms >> sizes[item]
        if fitting:
            room = sizes[item] + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
        else:
            room, chosen = limit, len(bins)
            bins.append([])
        bins[chosen].append(item)
        room -= sizes[item]
        by_room[room].append(chosen)
        open_rooms |= 1 << room
    return bins


def _fitted(bins: DataFrame, limit: int, slack: int = 4) -> DataFrame:
    """The items of each partition fitted together. What has more than ``slack`` tokens of room stays with the
    partition until its last rows have come, so a partition never holds more than one batch and these."""

    def joined(items: list[tuple[int, list[dict]]]) -> list[tuple[int, list[dict]]]:
        found = []
        for chosen in best_fit([fill for fill, _ in items], limit):
            fill, members = 0, []
            for i in chosen:
                members += [m | {"offset": m["offset"] + fill} for m in items[i][1]]
                fill += items[i][0]
            found.append((fill, members))
        return found

    def batch_of(items: list[tuple[int, list[dict]]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([i[0] for i in items], pa.int64()), pa.array([i[1] for i in items], pa.list_(_MEMBER))], ["fill", "members"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[tuple[int, list[dict]]] = []
        for batch in batches:
            items = joined(rest + list(zip(batch.column("fill").to_pylist(), batch.column("members").to_pylist())))
            rest = [i for i in items if i[0] < limit - slack]
            yield batch_of([i for i in items if i[0] >= limit - slack])
        yield batch_of(rest)

    return bins.mapInArrow(fitted, _BIN)


def pack_documents(docs: DataFrame, ranks_file: str, limit: int = 1024) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` for every piece of every document.

    ``start`` counts the document's tokens before the piece, ``ids_crc32`` is taken over its ids as little-endian
    32-bit integers, ``offset`` is its place in the sequence. A null or empty text is a lone end token.
    """
    pieces = saved(document_pieces(docs, ranks_file, limit))
    member = F.struct("doc_id", "piece", "start", "length", "ids_crc32", F.lit(0).cast("long").alias("offset"))
    bins = pieces.select(F.col("length").alias("fill"), F.array(member).alias("members"))
    fitted = saved(_fitted(bins.where(F.col("fill") < limit), limit).withColumn("bin", F.monotonically_increasing_id()))
    low = fitted.where(F.col("fill") <= limit // 2)
    emptiest = fitted.where(F.col("fill") > limit // 2).orderBy("fill", "bin").limit(low.count())  # one for each low one
    again = saved(low.union(emptiest).coalesce(1))  # at most two rows a partition
    others = fitted.join(F.broadcast(again.select("bin")), "bin", "left_anti").select("fill", "members")
    done = bins.where(F.col("fill") == limit).union(others).union(saved(_fitted(again.select("fill", "members"), limit)))
    numbered = done.withColumn("sequence_id", F.monotonically_increasing_id())
    return numbered.select("sequence_id", F.explode("members").alias("m")).select(
        "m.doc_id", "m.piece", "m.start", "m.length", "m.ids_crc32", "sequence_id", "m.offset"
    )


def packing_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of up to 1024 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
