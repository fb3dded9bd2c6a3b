"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is connected with, ``component``, from columns ``a`` and ``b``.

    Every round hangs each node's neighbours on the smallest of them, first the
    larger neighbours, then the smaller ones, until nothing changes; the number of
    rounds grows with the logarithm of the longest path.  Nodes without an edge to
    another one are left out.
    """
    current = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    while True:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = hung.distinct()
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        moved = down.join(least, "a")
        after = materialize(
            moved.select("a", F.col("least").alias("b"))
            .union(moved.select(F.col("b").alias("a"), F.col("least").alias("b")))
            .where("a <> b")
            .distinct()
        )
        same = current.join(after, ["a", "b"]).count()
        if same == current.count() == after.count():
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                after.select("b", "b").distinct()
            )
        current = after
