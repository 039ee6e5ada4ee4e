"""Near-duplicate embeddings by NN-descent.

Vectors are compared only with those of the same label. The steps:

1. Equal vectors form one point. Random hyperplanes sort the points into small leaves, and the points of a leaf are
   compared with each other: a first list of nearest neighbours for every point. A few such trees are enough to start
   from, though many points at the threshold never share a leaf.
2. NN-descent: a point's neighbours, and the points that have it as neighbour, are introduced to each other, and lists
   keep the nearest. This is repeated for as long as it brings new links.
3. A new tree is the audit: if too many of the links it finds are not within the groups found before, the lists were
   saturated, and the descent goes on with lists twice as long. The audit costs no more with rare links.
4. Neighbours at or above the threshold are links, and their connected components are the groups. A list full of links
   may lack others, so links are counted over the whole group, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corate.llm.components import connected_components
from corate.llm.storage import saved


@dataclass(frozen=True)
class GraphParams:
    """``least``: cosine of a link. ``neighbours``: length of the first lists. ``trees``: how many the lists start from.
    ``leaf``: points compared at once. ``growth``: the descent goes on while a round adds a larger share of links.
    ``recall``: the share of an audit's links that must lie within groups."""

    least: float = 0.93
    neighbours: int = 16
    trees: int = 3
    leaf: int = 200
    growth: float = 0.01
    recall: float = 0.99


def unit(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = np.stack(vectors.to_list()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def named_vectors(embeddings: DataFrame) -> DataFrame:
    """``(vec_id, space, vector, digest)`` for every row. Only vectors of one label and one length share a ``space``.
    ``digest`` names the vector within it. It is null for vectors that cannot link: those without an id or a label, with
    null, NaN or infinite components, or all zero. Vectors of single precision stay so, at half the bytes."""
    vector = F.col("embedding").cast("array<double>")
    single = embeddings.schema["embedding"].dataType.simpleString() == "array<float>"
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound & F.exists(vector, lambda x: x != 0)
    space = F.xxhash64("label", F.size("embedding"))
    digest = F.concat_ws(":", F.xxhash64(space, vector), F.xxhash64(vector, F.lit(1)))
    return embeddings.select("vec_id", space.alias("space"), (F.col("embedding") if single else vector).alias("vector"), F.when(usable, digest).alias("digest"))


def _nearest(cosines: np.ndarray, n: int) -> np.ndarray:
    """For each row the columns of its ``n`` largest values."""
    n = min(n, cosines.shape[-1])
    return np.argpartition(-cosines, n - 1, axis=-1)[..., :n]


def planned(points: DataFrame, params: GraphParams) -> DataFrame:
    """``points`` with ``depth``, the hyperplanes of a tree over their space, and ``rooms``, the tasks that introduce its
    points to each other."""
    depth = F.greatest(F.lit(0), F.ceil(F.log2(F.count("*") / params.leaf))).cast("int")
    spaces = saved(points.groupBy("space").agg(depth.alias("depth"), F.ceil(F.count("*") / 1000).alias("rooms")))
    return points.join(F.broadcast(spaces) if spaces.count() <= 100_000 else spaces, "space")


def _connecting(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all rows that ``linked`` connects, fewer than there are rows."""
    left, found = linked.any(axis=1), [np.empty((2, 0), np.int64)]
    while left.any():
        reached = [int(left.argmax())]
        left[reached] = False
        while reached:
            row = reached.pop()
            new = np.flatnonzero(linked[row] & left)
            left[new] = False
            found.append(np.stack([np.full(len(new), row), new]))
            reached += new.tolist()
    return tuple(np.concatenate(found, axis=1))


def leaf_neighbours(points: DataFrame, first: int, trees: int, n: int, params: GraphParams) -> DataFrame:
    """``(a, b, cosine)``: for every point its ``n`` nearest ones in each leaf of ``trees`` trees, numbered from
    ``first``, and links that connect the leaf. A crowded leaf is divided at random, so no task compares more than about
    ``2 * leaf`` points with each other."""
    bits = points.agg(F.max("depth")).first()[0] or 0

    def sides(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby(batch["vector"].map(len)):
                planes = np.random.default_rng(first).standard_normal((len(rows["vector"].iloc[0]), trees * bits))
                side = (unit(rows["vector"]) @ planes > 0).reshape(len(rows), trees, bits)
                yield rows.assign(sides=list((side << np.arange(bits)[::-1]).sum(axis=2)))

    # A space of one leaf is compared by the first tree, and has nothing left for others.
    placed = points.select("id", "space", "vector", "depth")
    vector = points.schema["vector"].dataType.simpleString()
    sided = placed.where((F.col("depth") > 0) | F.lit(first == 0)).mapInPandas(sides, f"id long, space long, vector {vector}, depth int, sides array<long>")
    leaf = F.floor(F.col("side") / F.pow(F.lit(2), bits - F.col("depth"))).cast("long")
    leaves = saved(sided).select("id", "space", "vector", "depth", F.posexplode("sides").alias("tree", "side")).where("depth > 0 or tree = 0").withColumn("leaf", leaf).drop("side", "depth")
    crowds = saved(leaves.groupBy("space", "tree", "leaf").agg(F.ceil(F.count("*") / (2 * params.leaf)).alias("parts")))
    leaves = leaves.join(crowds, ["space", "tree", "leaf"]).withColumn("part", F.pmod(F.xxhash64("id", F.col("tree") + first), "parts"))

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        vectors, ids = unit(rows["vector"]), rows["id"].to_numpy()
        cosines = vectors @ vectors.T
        np.fill_diagonal(cosines, -2)
        near = _nearest(cosines, n)
        a, b = np.repeat(np.arange(len(ids)), near.shape[1]), near.ravel()
        a, b = (np.concatenate(c) for c in zip((a, b), _connecting(cosines >= params.least)))
        found = pd.DataFrame({"a": ids[a], "b": ids[b], "cosine": cosines[a, b]})
        return found[found["cosine"] > -2]

    return leaves.groupBy("space", "tree", "leaf", "part").applyInPandas(compared, "a long, b long, cosine double")


def nearest_lists(pairs: DataFrame, n: int) -> DataFrame:
    """The ``n`` nearest different neighbours ``b`` of each ``a``."""
    order = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    distinct = pairs.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    return distinct.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).drop("rank")


def introduced(lists: DataFrame, points: DataFrame, n: int) -> DataFrame:
    """``(a, b, cosine)``: the nearest ones that each point meets among the neighbours of a common neighbour.

    Points meet at a host: all in its list, and all that list it. A host that very many points list seats them at
    several tables by a hash, of about ``4 * n`` each. The tables of a space are spread over rooms, and a point enters a
    room once, whatever the number of its tables there. Only pairs that fit into the point's list are returned.
    """
    both = lists.select(F.col("a").alias("host"), F.col("b").alias("guest")).union(lists.select(F.col("b").alias("host"), F.col("a").alias("guest"))).distinct()
    tables = saved(both.groupBy("host").agg(F.ceil(F.count("*") / (4 * n)).alias("tables")))
    seated = both.join(tables, "host").select(F.col("guest").alias("id"), F.xxhash64("host", F.pmod(F.xxhash64("guest", "host"), "tables")).alias("table"))
    worst = lists.groupBy(F.col("a").alias("id")).agg(F.when(F.count("*") >= n, F.min("cosine")).otherwise(-1.0).alias("worst"))
    guests = points.select("id", "space", "vector", "rooms").join(worst, "id", "left").fillna(-1.0, "worst")
    entered = seated.join(points.select("id", "rooms"), "id").groupBy("id", F.pmod("table", "rooms").alias("room")).agg(F.collect_list("table").alias("tables"))

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        ids, vectors, worst = rows["id"].to_numpy(), unit(rows["vector"]), rows["worst"].to_numpy()
        table, guest = np.concatenate(rows["tables"].to_list()), np.repeat(np.arange(len(rows)), rows["tables"].map(len))
        order = np.argsort(table, kind="stable")
        table, guest = table[order], guest[order]
        cuts = np.flatnonzero(np.r_[True, table[1:] != table[:-1]])
        sizes = np.diff(cuts, append=len(table))
        found = [pd.DataFrame({"a": ids[:0], "b": ids[:0], "cosine": worst[:0]})]
        for size in np.unique(sizes[sizes > 1]):  # tables of one size at a time
            for some in np.array_split(cuts[sizes == size], -(-int((sizes == size).sum()) * int(size) // 20_000)):
                seats = guest[some[:, None] + np.arange(size)]
                cosines = vectors[seats] @ vectors[seats].transpose(0, 2, 1)
                cosines[:, np.arange(size), np.arange(size)] = -2
                near = _nearest(cosines, min(3, size - 1))
                a, b = np.repeat(seats.ravel(), near.shape[2]), np.take_along_axis(seats[:, None, :], near, 2).ravel()
                cosine = np.take_along_axis(cosines, near, 2).ravel()
                fits = cosine > worst[a]
                found.append(pd.DataFrame({"a": ids[a[fits]], "b": ids[b[fits]], "cosine": cosine[fits]}))
        return pd.concat(found).drop_duplicates(["a", "b"])

    return entered.join(guests.drop("rooms"), "id").groupBy("space", "room").applyInPandas(meet, "a long, b long, cosine double")


def audited_recall(found: DataFrame, grouped: DataFrame) -> float:
    """The share of all links that lie within the groups of ``grouped``, told from the links ``found(a, b, cosine)`` by
    a new tree. A link counts the more, the less likely points at its cosine are to share a leaf."""
    depths = grouped.select(F.col("id").alias("a"), F.col("group").alias("group_a"), "depth")
    links = found.distinct().join(depths, "a").join(grouped.select(F.col("id").alias("b"), F.col("group").alias("group_b")), "b")
    weight = F.pow(1 - F.acos(F.least(F.lit(1.0), "cosine")) / np.pi, -F.col("depth"))
    total, within = links.agg(F.sum(weight), F.sum(F.when(F.col("group_a") == F.col("group_b"), weight).otherwise(0))).first()
    return within / total if total else 1.0


def count_links(grouped: DataFrame, params: GraphParams, block: int = 1000) -> DataFrame:
    """``(id, n_links)``: for every point of ``grouped(id, group, vector, copies)`` how many other vectors of its group
    it links with. Large groups are compared in pairs of blocks."""
    sizes = saved(grouped.groupBy("group").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).withColumnRenamed("group", "of"))
    own = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    placed = grouped.join(sizes, F.col("group") == F.col("of")).select("id", "group", "vector", "copies", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    paired = placed.select("id", "group", "vector", "copies", "own", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("column"))

    def counted(rows: pd.DataFrame) -> pd.DataFrame:
        vectors, own, copies = unit(rows["vector"]), rows["own"].to_numpy(), rows["copies"].to_numpy()
        across = rows["row"].iloc[0] != rows["column"].iloc[0]
        linked = vectors @ vectors.T >= params.least
        np.fill_diagonal(linked, False)
        if across:
            linked &= own[:, None] != own
        return pd.DataFrame({"id": rows["id"], "n": linked @ copies})

    return paired.groupBy("group", "row", "column").applyInPandas(counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n_links"))


def near_duplicate_vectors(embeddings: DataFrame, params: GraphParams = GraphParams()) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``embeddings(vec_id, embedding, label)``.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest ``vec_id`` reachable over
    links, and ``kept`` marks the vector that stands for its group. Vectors without an id or a label, null, all zero, or
    with null or non-finite components link with nothing. A repeated row is another vector. Other columns are ignored.
    """
    named = named_vectors(embeddings)
    points = saved(named.where("digest is not null").groupBy("digest").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("space").alias("space"), F.first("vector").alias("vector")))
    points = saved(planned(points, params))
    n, tree, deep = params.neighbours, params.trees, points.where("depth > 0").count() > 0

    def linked(pairs: DataFrame) -> DataFrame:
        return pairs.where(F.col("cosine") >= params.least)

    def grouping(links: DataFrame) -> tuple[DataFrame, DataFrame]:
        groups = connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("found"))
        return groups, saved(points.join(groups, "id", "left").withColumn("group", F.coalesce("found", "id")).drop("found"))

    near = saved(leaf_neighbours(points, 0, tree, n, params))
    links, lists = linked(near).select("a", "b"), near
    while deep:
        lists = saved(nearest_lists(lists, n))
        before, known = -1, linked(lists).count()
        while known > before * (1 + params.growth):
            met = saved(introduced(lists, points, n))
            links = links.union(linked(met).select("a", "b"))
            lists = saved(nearest_lists(lists.union(met), n))
            before, known = known, linked(lists).count()
        near = saved(leaf_neighbours(points, tree, 1, n, params))
        recall = audited_recall(linked(near), grouping(links)[1])
        links = links.union(linked(near).select("a", "b"))
        if recall >= params.recall:
            break
        lists, tree, n = lists.union(near), tree + 1, 2 * n
    groups, grouped = grouping(links)
    counts = count_links(grouped.join(groups.select("id"), "id", "left_semi"), params)
    found = saved(grouped.join(counts, "id", "left").select("digest", "group", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    component = F.coalesce("group", "vec_id")
    return named.select("vec_id", "digest").join(found, "digest", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")
    )


def near_duplicate_vectors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding, linked from a cosine of 0.93."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
