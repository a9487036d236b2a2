"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.storage import stored


def _nearest(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with ``low``, the smallest of a and all its neighbours."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(lowest, "a").withColumn("low", F.least("a", "low"))


def _links(a: Column, b: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"))


def components(edges: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``edges`` has two bigint columns ``a`` and ``b``; rows with a null or with
    a = b are ignored. Returns (node, component), one row for each node of a
    remaining edge. Alternates two steps that hang neighbours below the
    smallest node known to them, until every component is a star; the number
    of rounds grows with the logarithm of the longest chain. Links are kept
    as rows throughout, so no node's neighbours are ever gathered in one place.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        larger = _nearest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        smaller = (
            _nearest(larger.distinct())
            .select(F.explode(F.array(_links(F.col("a"), F.col("low")), _links(F.col("b"), F.col("low")))).alias("e"))
            .select("e.*").where("a <> b")
        )
        edges = stored(smaller.distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    labelled = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labelled.union(edges.select("b", "b").distinct())
