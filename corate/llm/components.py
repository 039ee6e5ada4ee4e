"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Two steps alternate, each one aggregation and one join. The first hangs a node's larger neighbours on its smallest
    neighbour, the second its smaller ones. The links turn into one star per component after a number of rounds that
    grows with the logarithm of the longest path. No component is ever gathered in one place.
    """
    links = saved(_downward(links))
    state = _state(links)
    while state[0]:
        links = saved(_hang_smaller(_hang_larger(links)))
        state, before = _state(links), state
        if state == before:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller node."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum((F.col("b") % 1000003).cast("long"))).first())


def _hang_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("root"))
    return _downward(both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")))


def _hang_smaller(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("root"))
    moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return _downward(moved.union(smallest.select("a", "root")))
