"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilscan.llm.storage import Workspace


def components(links: DataFrame, workspace: Workspace, name: str) -> DataFrame:
    """Return (node, component) for every node that is not the smallest of its component.

    ``links`` has two columns of ids. Each pass hangs a node's larger neighbours below its
    smallest one, then its smaller neighbours too, until every component is one star; the number
    of passes grows with the logarithm of the longest chain. Passes are written tables of narrow
    rows, so no component is ever held in one task.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u <> v").distinct()
    kept = None
    for i in count():
        table = f"{name}_{i}"
        edges = workspace.keep(table, edges)
        if kept:
            workspace.drop(kept)
        kept = table
        # In a star no node has two parents, nor a parent that has one itself.
        ends = edges.select(F.col("u").alias("n"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            edges.select(F.col("v").alias("n"), F.lit(0).alias("up"), F.lit(1).alias("down"))
        )
        loose = ends.groupBy("n").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up + down > 1 AND up > 0")
        if not loose.count():
            return edges.toDF("node", "component")
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        below = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(below, "u").select(F.when(F.col("v") == F.col("low"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("low").alias("v"))
        edges = small.distinct()
