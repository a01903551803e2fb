"""Circles in a directed graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.sources.sinks import write_and_read


def _labelled(edges: DataFrame) -> DataFrame:
    """(node, above, below): the smallest node that reaches it, and the smallest that it reaches.

    Labels travel one edge a round in both directions, and only those that changed
    in the last round travel on, so later rounds are small.
    """
    spark = edges.sparkSession
    labels = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct().select(
        "node", F.col("node").alias("above"), F.col("node").alias("below"), F.lit(True).alias("new"))
    labels = write_and_read(spark, labels, "graph-labels")
    while labels.filter("new").limit(1).count():
        fresh = labels.filter("new")
        sent = edges.join(fresh, edges["src"] == fresh["node"]).select(
            F.col("dst").alias("node"), F.col("above").alias("_above"),
            F.lit(None).cast("long").alias("_below")).unionAll(
            edges.join(fresh, edges["dst"] == fresh["node"]).select(
                F.col("src"), F.lit(None).cast("long"), F.col("below")))
        came = sent.groupBy("node").agg(F.min("_above").alias("_above"), F.min("_below").alias("_below"))
        above, below = F.least("above", "_above"), F.least("below", "_below")
        labels = write_and_read(spark, labels.join(came, "node", "left").select(
            "node", above.alias("above"), below.alias("below"),
            ((above < F.col("above")) | (below < F.col("below"))).alias("new")), "graph-labels")
    return labels.select("node", "above", "below")


def _trimmed(edges: DataFrame) -> DataFrame:
    """``edges`` without most of those that lead nowhere or come from nowhere.

    Each pass takes off the loose ends three times; passes end once they take off
    less than a tenth.
    """
    n = edges.count()
    while n:
        kept = edges
        for _ in range(3):
            kept = kept.join(kept.select(F.col("src").alias("_on")).distinct(),
                             F.col("dst") == F.col("_on"), "left_semi")
            kept = kept.join(kept.select(F.col("dst").alias("_on")).distinct(),
                             F.col("src") == F.col("_on"), "left_semi")
        edges, before = write_and_read(edges.sparkSession, kept, "graph-edges"), n
        n = edges.count()
        if n * 10 > before * 9:
            break
    return edges


def circular_groups(edges: DataFrame) -> DataFrame:
    """(node, group_id): nodes that reach each other along ``edges`` (src, dst), by their smallest.

    Nodes on no circle aren't returned.  A node that is reached by the same smallest
    node as it reaches lies in a circle with it.  The other circles lie between
    nodes with equal labels, so only edges between such nodes go on to the next pass.
    Node ids are whole numbers; edges with a null end and those within a node are ignored.
    """
    spark = edges.sparkSession
    edges = write_and_read(spark, edges.select("src", "dst").filter("src != dst").distinct(), "graph-edges")
    found = spark.createDataFrame([], "node long, group_id long")
    while (edges := _trimmed(edges)).limit(1).count():
        labels = _labelled(edges)
        closed = labels.filter("above = below").select("node", F.col("above").alias("group_id"))
        found = found.unionAll(closed)
        rest = labels.filter("above != below")
        ends = [rest.select(F.col("node").alias(end), F.struct("above", "below").alias(f"_{end}"))
                for end in ("src", "dst")]
        edges = write_and_read(spark, edges.join(ends[0], "src").join(ends[1], "dst")
                               .filter("_src = _dst").select("src", "dst"), "graph-edges")
    sizes = found.groupBy("group_id").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    return found.join(sizes, "group_id", "left_semi").select("node", "group_id")


def circular_payments(payments: DataFrame) -> DataFrame:
    """Accounts among which money can travel in a circle, with what they paid and got within it.

    ``payments`` holds ``src``, ``dst`` and ``amount`` above 0.
    """
    spark = payments.sparkSession
    groups = write_and_read(spark, circular_groups(payments), "payment-groups")
    payer = groups.select(F.col("node").alias("src"), F.col("group_id").alias("_from"))
    payee = groups.select(F.col("node").alias("dst"), F.col("group_id").alias("_to"))
    within = payments.groupBy("src", "dst").agg(F.sum("amount").alias("amount")) \
        .filter("src != dst").join(payer, "src").join(payee, "dst").filter("_from = _to")
    none = F.lit(None).cast("decimal(28,2)")
    sides = within.select(F.col("src").alias("node"), F.col("amount").alias("paid"), none.alias("got")) \
        .unionAll(within.select("dst", none, "amount"))
    totals = sides.groupBy("node").agg(F.sum("paid").cast("decimal(28,2)").alias("paid_within"),
                                       F.sum("got").cast("decimal(28,2)").alias("received_within"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_accounts"))
    return groups.join(sizes, "group_id").join(totals, "node").select(
        F.col("node").alias("acc_id"), "group_id", "n_accounts", "paid_within", "received_within")
