"""Connected components for graphs of any size, computed with iterative joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from chatgauge.llm.scratch import Store


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots themselves get no row.

    ``edges`` has columns ``node`` and ``other``, of any orderable type, with ``other < node``. In each iteration a node
    takes its smallest neighbour as its parent. Its edge to the parent is rewired to the grandparent, and its other
    edges to the parents of both endpoints, so paths shrink geometrically until every component is a star.

    Adjacency lists are never collected. The centre of a large star is a hot key only in the last join of an
    iteration, where adaptive query execution splits the skewed partition.
    """
    while True:
        parents = store(
            edges.groupBy("node").agg(
                F.min("other").alias("root"), F.max("other").alias("largest")
            )
        )
        parent_lookup = parents.select(
            col("node").alias("other"), col("root").alias("onward")
        )
        roots = parents.select(col("root").alias("other")).distinct()
        unconverged = roots.join(parent_lookup, "other", "semi").union(
            parents.filter("root != largest").select("root")
        )
        if unconverged.count() == 0:
            return parents.select("node", "root")
        src = when(col("other") == col("root"), col("node")).otherwise(col("root"))
        dst = coalesce("onward", "other")
        rewired = (
            edges.join(parents, "node")
            .join(parent_lookup, "other", "left")
            .filter(src != dst)
        )
        edges = store(
            rewired.select(
                greatest(src, dst).alias("node"), least(src, dst).alias("other")
            ).distinct()
        )
