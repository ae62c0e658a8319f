"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.tables import materialize, with_group


def components(edges: DataFrame) -> DataFrame:
    """One row (a, b) for each vertex a that is not the smallest of its
    component, b being the smallest. Edges are pairs (a, b) of longs.

    Every round ties the larger neighbours of each vertex, then the smaller
    ones, to the smallest neighbour, until nothing changes. Edges never grow in
    number, and the neighbours of a vertex with very many are spread over tasks."""
    edges = materialize(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    mark = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before, now = None, mark(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (with_group(both, "a", "b", F.min("b").alias("m")).where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "m").alias("b")))
        tied = with_group(larger, "a", "b", F.min("b").alias("m"))
        edges = materialize(tied.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
                            .where("a != b").distinct(), "edges")
        before, now = now, mark(edges)
    return edges
