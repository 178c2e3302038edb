"""Connected components of a large graph, with joins and groupings only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from distsim.session import SavedStages


def _star(edges: DataFrame, everyone: bool) -> DataFrame:
    """Link the neighbours of each node to its smallest neighbour (or itself).

    With ``everyone`` the larger neighbours move; otherwise the node and its smaller ones do.
    """
    near = edges if not everyone else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = near.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    near = near.join(least, "a")
    if everyone:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            least.select("a", F.col("low").alias("b"))
        )
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame, stages: SavedStages, name: str) -> DataFrame:
    """Columns a and b: each linked node that isn't the smallest of its component, and that smallest.

    ``edges`` has two long columns a and b.  Large-star and small-star steps alternate until every
    node has one link, to a node that has none.  A node with very many neighbours only ever meets
    a minimum over them.
    """
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    now, turn = stages.save(f"{name}_0", pairs), 0
    while not _all_settled(now):
        turn += 1
        now = stages.save(f"{name}_{turn}", _star(_star(now, everyone=True), everyone=False))
        stages.discard(f"{name}_{turn - 1}")
    return now


def _all_settled(edges: DataFrame) -> bool:
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    seen = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return seen.where("up > 1 or up = 1 and down = 1").isEmpty()
