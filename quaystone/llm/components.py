"""Connected components of a large graph by joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaystone.llm.tables import materialize


def _point_to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours to the smallest node around each node.

    With ``larger_only`` each node hands its minimum to its larger neighbours,
    otherwise to itself and its smaller ones.  Both keep the components.
    """
    if larger_only:
        around = edges.select("a", "b").union(edges.select(F.col("b").alias("a"),
                                                           F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("node"), F.least("a", "m").alias("m"))
    if larger_only:
        linked = (around.where("b > a").join(least, F.col("a") == F.col("node"))
                  .select(F.col("b").alias("a"), F.col("m").alias("b")))
    else:
        linked = (around.join(least, F.col("a") == F.col("node"))
                  .select(F.col("b").alias("a"), F.col("m").alias("b"))
                  .union(least.select(F.col("node").alias("a"), F.col("m").alias("b"))))
    return linked.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges``, whose two columns are
    the ends of undirected links; ``component`` is the smallest node reachable.

    Each pass hangs nodes under the smallest node nearby, first from above and
    then from below, until every node points straight at its component's
    minimum.  The number of passes grows with the logarithm of the longest
    path.  Only two sums per pass reach the driver.  Loops, repeated links and
    an empty table are fine; links with a NULL end are ignored.
    """
    a, b = edges.columns
    edges = materialize(edges.select(F.col(a).alias("a"), F.col(b).alias("b"))
                        .where("a != b").distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b"), F.col("b"))).distinct()
        before = state
        edges = materialize(_point_to_smallest(_point_to_smallest(edges, True), False))
