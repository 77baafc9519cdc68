"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.plans.scratch import shared_dir


def _star(edges: DataFrame) -> DataFrame:
    """Link every node's neighbours, and the node, to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    joined = edges.join(smallest, "a")
    return joined.selectExpr("b AS a", "m AS b").union(smallest.selectExpr("a", "m AS b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (columns
    ``a`` and ``b``).

    Alternates large stars (each node links its larger neighbours to the smallest) and
    small stars (each node links its smaller neighbours and itself to the smallest) until
    the edges stop changing; that takes about as many rounds as the logarithm of the
    longest path.  Minima are taken before rows travel, so a node with very many edges
    is no burden to a task, and Spark can split the joins.
    """
    shared_dir(edges.sparkSession)
    ordered = "greatest(a, b) AS a", "least(a, b) AS b"
    edges = edges.selectExpr(*ordered).where("a > b").distinct().checkpoint()
    before = None
    while True:
        now = tuple(edges.selectExpr("count(*)", "sum(CAST(xxhash64(a, b) AS DECIMAL(20)))").first())
        if now == before:
            break
        before = now
        both = edges.union(edges.selectExpr("b AS a", "a AS b"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(smallest, "a").where("b > a").selectExpr("b AS a", "m AS b").distinct()
        edges = _star(large).selectExpr(*ordered).where("a > b").distinct().checkpoint()
    return edges.selectExpr("a AS node", "b AS component").union(
        edges.selectExpr("b AS node", "b AS component").distinct()
    )
