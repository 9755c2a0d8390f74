"""Connected components of a large graph, held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.sources.store import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of ``links`` (a, b: long).

    In each round all neighbours of a node are hung on the smallest of them,
    first those above the node and then those below. The links end as stars
    around the smallest nodes, after about as many rounds as the graph's size
    has binary digits. No round gathers the neighbours of a node in one place.
    """

    def onto_smallest(edges: DataFrame, above: bool) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if above else edges
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("of"), F.least("a", "m").alias("m"))
        moved = both.join(least, F.col("a") == F.col("of"))
        # Above: larger neighbours move to the smallest. Below: the node and its smaller neighbours do.
        rows = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if above else moved.select(
            F.col("b").alias("a"), F.col("m").alias("b")).unionByName(moved.select("a", F.col("m").alias("b")))
        return rows.where("a > b").distinct()

    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while True:
        size = edges.agg(F.count("*"), F.sum(F.col("a").cast("decimal(38,0)")), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if size == before:
            break
        before = size
        edges = materialize(onto_smallest(onto_smallest(edges, above=True), above=False))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
