"""Near-duplicate documents by SetSketch registers.

A document is the set of its distinct five-word shingles. Its sketch holds, for each of ``registers`` hash functions,
the smallest exponentially distributed value over the set, kept as an integer exponent of a base close to 1. Sketches
of parts merge into the sketch of the whole by maximum, and two sketches agree in a register with about the
probability of the sets' Jaccard similarity. The steps:

1. Sketch every document; documents with equal sets form one class, and only its first document goes on.
2. Cut the registers into bands. Documents that agree in a whole band are candidates, and the connected groups of
   candidates form neighbourhoods.
3. Inside a neighbourhood, estimate each pair's similarity by maximum likelihood from the registers and the set sizes,
   and confirm what may reach the threshold on the full sets. Large neighbourhoods are compared block by block, and a
   block returns a spanning forest of its links, never all pairs.
4. The connected components of the confirmed links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.llm.components import connected_components
from corate.llm.membership import key_bitmap, may_contain
from corate.llm.storage import saved
from corate.llm.words import constants, mix, shingle_hashes, text_slices, word_hashes


@dataclass(frozen=True)
class SketchParams:
    """``percent``: least similarity of a link, in hundredths. With 24 bands of 5 registers, a pair at 0.8 shares no
    band with probability 0.00007, one at 0.85 with probability 0.000001. ``base`` and ``rate`` set the scale of the registers (16 bits each)."""

    percent: int = 80
    width: int = 5
    bands: int = 24
    band_registers: int = 5
    base: float = 1.001
    rate: float = 20.0
    #: A block holds up to this many shingles, with 500 added for each document.
    block_size: int = 500_000

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers


def sketch(shingles: np.ndarray, params: SketchParams) -> np.ndarray:
    """The registers (uint16) of a set of 64-bit shingle hashes; an empty set has zeros."""
    low, high = shingles.astype(np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    factors = constants(params.registers, 3).astype(np.uint32)[:, None]
    merged = np.zeros(params.registers, np.uint16)
    for i in range(0, len(shingles), 8192):
        smallest = (factors * low[i : i + 8192] + high[i : i + 8192]).min(axis=1)
        waiting = -np.log1p(-(smallest + 0.5) / 2**32) / params.rate
        level = np.floor(1 - np.log(waiting) / np.log(params.base))
        merged = merge_sketches(merged, np.clip(level, 0, 65535).astype(np.uint16))
    return merged


def merge_sketches(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of the union of two sets."""
    return np.maximum(a, b)


def estimate_jaccard(above: np.ndarray, below: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, params: SketchParams) -> np.ndarray:
    """Maximum-likelihood similarity of pairs of sets of known sizes.

    ``above`` and ``below`` count the registers in which the first set's value is larger or smaller. The likelihood is
    concave, so halving the interval on the sign of its slope finds the maximum.
    """
    u, v = size_a / (size_a + size_b), size_b / (size_a + size_b)
    equal, c, log_base = params.registers - above - below, 1 - 1 / params.base, np.log(params.base)
    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(25):
        j = (low + high) / 2
        x, y = 1 - c * (u - v * j), 1 - c * (v - u * j)
        p, q = -np.log(x) / log_base, -np.log(y) / log_base
        dp, dq = -c * v / x / log_base, -c * u / y / log_base
        slope = above * dp / np.maximum(p, 1e-12) + below * dq / np.maximum(q, 1e-12) - equal * (dp + dq) / np.maximum(1 - p - q, 1e-12)
        low, high = np.where(slope > 0, j, low), np.where(slope > 0, high, j)
    return (low + high) / 2


def _document_sets(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, np.ndarray]]:
    for part in text_slices(batch):
        runs, first = shingle_hashes(*word_hashes(part.column("text")), width)
        for doc_id, start, end in zip(part.column("doc_id").to_pylist(), first[:-1].tolist(), first[1:].tolist()):
            yield doc_id, np.unique(runs[start:end])


def sketched_documents(docs: DataFrame, params: SketchParams) -> DataFrame:
    """``(doc_id, n_shingles, digest, bands)``: ``digest`` names the exact set, ``bands`` has a hash of each band.
    Both are null for a document without words or without an id."""
    band_factors = constants(params.band_registers, 4)
    band_seeds = constants(params.bands, 5)

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, shingles in _document_sets(batch, params.width):
                if doc_id is None or not len(shingles):
                    rows.append((doc_id, len(shingles), None, None))
                    continue
                registers = sketch(shingles, params).astype(np.uint64).reshape(params.bands, -1)
                bands = mix((registers * band_factors).sum(axis=1, dtype=np.uint64) + band_seeds)
                digest = np.array([shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64)])
                rows.append((doc_id, len(shingles), digest.tobytes(), bands.view(np.int64)))
            columns = list(zip(*rows)) or [[]] * 4
            types = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "n_shingles", "digest", "bands"])

    return docs.select("doc_id", "text").mapInArrow(sketches, "doc_id long, n_shingles long, digest binary, bands array<long>")


def document_sets(docs: DataFrame, bitmap: np.ndarray, params: SketchParams) -> DataFrame:
    """``(doc_id, shingles)`` for the documents whose id may be in the bitmap."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.filter(pa.array(may_contain(shared.value, batch.column("doc_id").to_numpy().view(np.uint64))))
            for part in text_slices(wanted, max_bytes=16 << 20):
                rows = list(_document_sets(part, params.width))
                yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1].view(np.int64) for r in rows], pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(sets, "doc_id long, shingles array<long>")


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each pair of sets has in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, code, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = counts[code] > 1
    owner, code = owner[common], (np.cumsum(counts > 1) - 1)[code[common]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(code[-1]) + 1 if len(code) else 0, 4096):
        start, end = np.searchsorted(code, [low, low + 4096])
        part = np.zeros((len(sets), min(4096, int(code[-1]) + 1 - low)), np.float32)
        part[owner[start:end], code[start:end] - low] = 1
        total += part @ part.T
    return total.astype(np.int64)


def linked_sets(sets: list[np.ndarray], params: SketchParams) -> np.ndarray:
    """For each set the smallest index that it reaches by links: estimated by likelihood, confirmed on the full sets."""
    root = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    registers = np.stack([sketch(s.view(np.uint64), params) for s in sets])
    above = np.zeros((len(sets), len(sets)), np.int16)
    below = np.zeros_like(above)
    for column in registers.T:
        above += column[:, None] > column
        below += column[:, None] < column
    a, b = np.nonzero(np.triu((above + below) * 2 < params.registers, 1))
    least = params.percent / 100
    likely = estimate_jaccard(above[a, b], below[a, b], sizes[a], sizes[b], params) >= least - 5 * np.sqrt(least * (1 - least) / params.registers)
    a, b = a[likely], b[likely]
    if not len(a):
        return root
    involved, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    common = shared_counts([sets[i] for i in involved])[place[: len(a)], place[len(a) :]]
    confirmed = 100 * common >= params.percent * (sizes[a] + sizes[b] - common)
    a, b = a[confirmed], b[confirmed]
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            return root


def near_duplicate_groups(docs: DataFrame, params: SketchParams = SketchParams()) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every document of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the document itself included, and ``kept`` marks
    the document that stands for its group. Null, empty and blank texts have no shingles and link with nothing; equal
    texts always share a group. A document without an id links with nothing and is kept. Rows with an equal ``doc_id``
    are taken as they are. Other columns are ignored.
    """
    sketches = saved(sketched_documents(docs, params))
    classes = saved(sketches.where("digest is not null").groupBy("digest").agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("first")).select("digest", "first.*"))
    banded = classes.select("doc_id", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).where("leader < last")
    candidates = banded.join(leaders, "band").where("doc_id <> leader").select(F.col("doc_id").alias("a"), F.col("leader").alias("b"))
    areas = saved(connected_components(candidates).withColumnsRenamed({"node": "doc_id", "component": "area"}))

    weights = areas.join(classes.select("doc_id", "n_shingles"), "doc_id").groupBy("area").agg(F.ceil(F.sum(F.col("n_shingles") + 500) / params.block_size).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    blocks = (
        areas.join(saved(weights), "area")
        .select("doc_id", "area", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("doc_id", "area", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("column"))
    )

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id").drop_duplicates("doc_id")
        ids = rows["doc_id"].to_numpy()
        roots = ids[linked_sets(rows["shingles"].tolist(), params)]
        return pd.DataFrame({"a": ids[ids != roots], "b": roots[ids != roots]})

    sets = document_sets(docs, key_bitmap(areas, "doc_id"), params)
    confirmed = sets.join(blocks, "doc_id").groupBy("area", "row", "column").applyInPandas(links, "a long, b long")
    groups = connected_components(confirmed).withColumnsRenamed({"node": "first_id", "component": "group_id"})
    named = saved(classes.select("digest", F.col("doc_id").alias("first_id")).join(groups, "first_id", "left"))
    component = F.coalesce("group_id", "first_id", "doc_id")
    return sketches.join(named, "digest", "left").select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def near_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, linked from a similarity of 0.85."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), SketchParams(percent=85))
