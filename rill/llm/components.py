"""Connected components of a graph given as links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; one root per component.

    In each round every node joins its smallest neighbour and the graph shrinks to the
    links between the nodes joined to. With node numbers that are hashes, a round removes
    a constant share of the nodes, so the number of rounds grows with the logarithm of the
    largest component. All steps are joins and partial aggregations, and every round is
    written to the shared folder.
    """
    links = materialize(links.select("a", "b").where("a != b"), "components")
    roots = materialize(
        links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("root", F.col("node")),
        "components",
    )
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        joins = both.groupBy(F.col("a").alias("from")).agg(F.min("b").alias("to")).where("to < from")
        joins = materialize(joins, "components")
        roots = materialize(
            roots.join(joins, F.col("root") == F.col("from"), "left").select("node", F.coalesce("to", "root").alias("root")),
            "components",
        )
        at_a = links.join(joins, F.col("a") == F.col("from"), "left").select(F.coalesce("to", "a").alias("a"), "b")
        at_b = at_a.join(joins, F.col("b") == F.col("from"), "left").select("a", F.coalesce("to", "b").alias("b"))
        links = materialize(
            at_b.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "components"
        )
    return roots
