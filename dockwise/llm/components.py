"""Connected components of a large graph as rounds of Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.llm.tables import written


def components(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node each node of ``edges`` (a, b) is linked to, but for those that are it themselves.

    Every round first ties each node's larger neighbours to the smallest
    neighbour, then each node's smaller ones, so paths shorten
    geometrically until every component is a star around its smallest node.
    Links are never collected: a node with many neighbours is reduced to
    minima inside each task first.
    """
    links = written(
        edges.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "links"
    )
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).selectExpr("a", "least(a, low) AS low")
        larger = both.join(lowest, "a").where("b > a").selectExpr("b AS a", "low AS b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b > low").select("b", "low")
        links = written(smaller.union(lowest).distinct().toDF("a", "b"), "links")
        now = links.selectExpr("count(1) AS n", "bit_xor(xxhash64(a, b)) AS digest").first()
        if now == before:
            return links.toDF("node", "root")
        before = now
