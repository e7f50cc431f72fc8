"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finrec.sources.storage import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    others = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.unionByName(least.select("a", F.col("m").alias("b")))


def _unfinished(edges: DataFrame) -> bool:
    """Whether a node has two smaller neighbours, or both a smaller and a larger one."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger"))
    )
    nodes = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return nodes.agg(F.max(F.when(F.col("smaller") > 0, F.col("smaller") + F.col("larger")))).first()[0] not in (None, 1)


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component, by distributed union-find.

    ``edges`` has two columns of ``long``, ``a`` and ``b``, in any order, with
    repeats and loops allowed; edges with a null end are left out. Returns
    (``node``, ``root``) for every node that has an edge to another one. Two
    alternating steps turn each component into a star around its smallest node;
    the neighbours of a node are never gathered in one place. Each round is
    written to the shared checkpoint folder, so a lost executor costs one round.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    while _unfinished(edges):
        edges = _small_star(_large_star(edges).distinct()).distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
