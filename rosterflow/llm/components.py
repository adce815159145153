"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.frames import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from every node of ``edges`` (columns ``a`` and ``b``, long).

    Returns ``node`` and ``component`` for each node that is not the smallest
    of its component.  Every round first points each node's larger neighbours,
    then its smaller ones, at the smallest node next to it (large-star and
    small-star), until only stars are left; that takes few rounds even for
    long chains.  Edges with a null end are left out.
    """
    down = (
        edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    down = stored(down, "edges")
    before = None
    while True:
        # A stored table on each side lets the planner split the many edges of one hub.
        lowest = stored(down.groupBy("high").agg(F.min("low").alias("least")), "lowest")
        beyond = lowest.select(F.col("high").alias("low"), "least")
        large = down.join(beyond, "low", "left").select("high", F.coalesce("least", "low").alias("low")).distinct()
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(lowest, "high")
        down = stored(
            small.where("low <> least")
            .select(F.greatest("low", "least").alias("high"), F.least("low", "least").alias("low"))
            .unionByName(small.select("high", F.col("least").alias("low")))
            .distinct(),
            "edges",
        )
        now = down.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return down.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = now
