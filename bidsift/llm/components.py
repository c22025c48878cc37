"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidsift.llm.steps import save_step


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (``a``, ``b``, both long).

    Alternates two steps: every node hands its larger neighbours, then its smaller
    ones, to the smallest node it knows.  The links end up as stars around the
    smallest node of each component after about log(n) rounds.  Each round is
    written to the shared folder.  Returns ``node`` and ``component``; the smallest
    nodes themselves are left out, as are nodes without links.
    """
    edges = save_step(_ordered(links), "links")
    state = _state(edges)
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = (
            both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        )
        larger = _ordered(larger)
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(
            F.explode(F.array(F.struct("b", "least"), F.struct(F.col("a").alias("b"), "least"))).alias("link")
        )
        edges = save_step(_ordered(smaller.select(F.col("link.b").alias("a"), F.col("link.least").alias("b"))), "links")
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
