"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.session import stored


def _hooked(edges: DataFrame, key: str, lowest: DataFrame) -> DataFrame:
    """Edges between each edge's other end and the lowest node known to its ``key`` end.

    ``lowest`` is written first: both sides are then plain tables, and Spark can
    split the rows of a node with very many edges among tasks.
    """
    known = stored(lowest.withColumnRenamed("node", key), "components")
    other = "low" if key == "high" else "high"
    return edges.join(known, key).select(
        F.greatest(other, "lowest").alias("high"), F.least(other, "lowest").alias("low")
    )


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is linked to, for each node in ``edges``.

    Edges have no direction; edges with a null end are ignored, repeated edges and
    edges from a node to itself change nothing. Two steps alternate until nothing
    changes, a number of times that grows with the logarithm of the graph's size:
    a node's higher neighbours are linked to the lowest node it knows, then its
    lower ones. Each adds no edge, so the table never grows.
    """
    ends = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull()
    )
    nodes = ends.where(F.col("high") == F.col("low")).select("high", "low")
    now = stored(ends.where(F.col("high") != F.col("low")).distinct(), "components")
    mark = now.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
    while True:
        both = now.select(F.col("low").alias("node"), F.col("high").alias("other")).unionAll(now.select("high", "low"))
        lowest = both.groupBy("node").agg(F.min("other").alias("lowest"))
        lowest = lowest.select("node", F.least("node", "lowest").alias("lowest"))
        now = stored(_hooked(now, "low", lowest).where("high != low").distinct(), "components")

        lowest = now.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest"))
        down = _hooked(now, "high", lowest).unionAll(lowest.select("node", "lowest"))
        now = stored(down.where("high != low").distinct(), "components")
        before, mark = mark, now.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if mark == before:
            break
    members = now.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = now.select(F.col("low").alias("node"), F.col("low").alias("component"))
    return members.unionAll(roots).unionAll(nodes).groupBy("node").agg(F.min("component").alias("component"))
