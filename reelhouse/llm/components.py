"""Connected components of a link table, without bringing links to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.storage import land


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``node, root`` for every linked node: the smallest node it can reach.

    Alternates two steps until nothing changes: every node points its larger neighbours at
    its smallest one, then its smaller neighbours. The number of rounds grows with the
    logarithm of the longest chain. Roots themselves are not listed; links from a node to
    itself and links with a null end are ignored.
    """
    a, b = F.col(left), F.col(right)
    edges = land(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(),
        "links",
    )
    state = _summary(edges)
    while state[0]:
        edges = land(_point_smaller(_point_larger(edges)), "links")
        new = _summary(edges)
        if new == state:
            break
        state = new
    return edges


def _point_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("root", "node")).toDF("at", "other")
    low = both.groupBy("at").agg(F.min("other").alias("low"))
    return (
        both.where("other > at").join(low, "at")
        .select(F.col("other").alias("node"), F.least("at", "low").alias("root")).distinct()
    )


def _point_smaller(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("node").agg(F.min("root").alias("low"))
    moved = edges.join(low, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return moved.union(low).distinct()


def _summary(edges: DataFrame) -> tuple:
    code = F.xxhash64("node", "root").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(code)).first())
