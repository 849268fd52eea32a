"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.keys import pin


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One star step: link every node's neighbours to the smallest node among them and the node itself.

    The large step moves only neighbours greater than the node, the small step only lesser ones. Only
    minima are aggregated, so a node with very many neighbours is summed up before the shuffle.
    """
    if large:
        sides = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        sides = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = sides.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    moved = sides.join(least, "u")
    if large:
        moved = moved.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            least.select("u", F.col("m").alias("v")))
    return moved.where("u <> v").distinct()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """For edges ``(u, v)`` of integers: every node that isn't the smallest of its component, with that one.

    Returns ``(node, component)``. Large and small star steps alternate until nothing changes, which
    takes a number of passes that grows with the logarithm of the longest chain. Each pass is stored in
    the shared checkpoint folder, so a lost executor repeats one pass at most. NULLs and loops are
    ignored; repeated edges count once; without edges the result is empty.
    """
    current = pin(edges.select(F.col("u").cast("bigint"), F.col("v").cast("bigint"))
                  .where("u is not null and v is not null and u <> v").distinct())
    state = None
    while True:
        current = pin(_star(_star(current, large=True), large=False))
        # The pass has settled once its edges are the same stars as before.
        now = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
