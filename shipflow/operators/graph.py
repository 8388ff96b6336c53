"""Reachability between cities over observed lanes, by breadth-first expansion.

Each round joins the newest frontier of (from, to) pairs with the lane edges and
keeps pairs not reached before, so a pair is found first at its fewest hops.
Rounds are as many as the longest shortest path. Every round is checkpointed
to the shared checkpoint folder, which keeps the plan short and lets a lost
executor recompute one round instead of the whole chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipflow.session import checkpoint_root

# Edge tables up to this many rows are broadcast to every round's join.
BROADCAST_EDGE_ROWS = 2_000_000


def lane_edges(events: DataFrame, src: str = "origin", dst: str = "destination") -> DataFrame:
    """Distinct directed lanes between two different, non-NULL city texts."""
    return (
        events.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
        .select(F.col(src).alias("src"), F.col(dst).alias("dst"))
        .distinct()
    )


def city_reachability(events: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Every ordered pair of different cities joined by a directed path, with its fewest hops."""
    spark = events.sparkSession
    checkpoint_root(spark)
    edges = lane_edges(events).checkpoint()
    n_edges = edges.count()
    side = F.broadcast(edges) if n_edges <= BROADCAST_EDGE_ROWS else edges

    frontier = edges.select(
        F.col("src").alias("from_city"), F.col("dst").alias("to_city"), F.lit(1).alias("hops")
    )
    pieces = [frontier]
    reached = frontier.select("from_city", "to_city")
    hops = 1
    while max_rounds is None or hops < max_rounds:
        step = (
            frontier.join(side, frontier["to_city"] == side["src"])
            .select("from_city", F.col("dst").alias("to_city"))
            .where(F.col("from_city") != F.col("to_city"))
            .distinct()
            .join(reached, ["from_city", "to_city"], "left_anti")
        )
        hops += 1
        frontier = step.withColumn("hops", F.lit(hops)).checkpoint()
        if frontier.isEmpty():
            break
        pieces.append(frontier)
        reached = reached.unionByName(frontier.select("from_city", "to_city"))
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out.select("from_city", "to_city", F.col("hops").cast(T.IntegerType()).alias("hops"))
