"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.common import stored


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's larger (or else its smaller) neighbours on its smallest neighbour."""
    both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
    if not larger:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    hubs = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("hub"))
    moved = both.join(hubs.hint("merge"), "a")
    if larger:
        moved = moved.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"),
                                                             F.col("hub").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("hub").alias("b")).union(
            hubs.select("a", F.col("hub").alias("b")))
    return moved.filter("a != b").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node reachable from each node of ``edges`` (a, b).

    Alternates the two star steps until every node hangs on its root, which
    takes a number of rounds logarithmic in the longest path.  A node's
    neighbours are never gathered: each step is a minimum and a join by sorting.  Every
    round is stored, so a lost executor costs at most one round.
    """
    edges = edges.select("a", "b")
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long")),
                          F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b"), F.col("b"))).distinct()
        seen = state
        edges = stored(_stars(_stars(edges, larger=True), larger=False), "component-edges")
