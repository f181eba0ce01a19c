"""Trees given as a table of rows that name their parent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.session import checkpoint_dir


def tree_positions(nodes: DataFrame) -> DataFrame:
    """Each node's depth, the root above it, its children and all nodes below it.

    ``nodes`` has a unique ``id`` and ``parent``, null for a root. Returns id,
    depth (1 for a root), root, children and below. A node whose way up ends at a
    parent that doesn't exist, or never ends, has nulls.

    In pass k every node looks 2**k steps up, at what its ancestor there found in
    the passes before, so a chain of a million takes 20 passes. On the way it
    hands its own count of nodes below to that ancestor. When a pass brings no
    node to a root, only circles are left. Nodes that have no one left to look at
    take no part in the search; they only take the counts that are handed to them.
    """
    checkpoint_dir(nodes.sparkSession)
    root = F.col("parent").isNull()
    state = nodes.select(
        "id", F.col("parent").alias("up"), F.when(root, 1).alias("depth"), F.when(root, F.col("id")).alias("root"),
        F.lit(0).cast("long").alias("children"), F.lit(1).cast("long").alias("count"),
    )
    step, waiting = 1, None
    while True:
        rising = state.where(F.col("up").isNotNull())
        known = state.select(F.col("id").alias("_at"), F.col("up").alias("_up"), F.col("depth").alias("_depth"), F.col("root").alias("_root"))
        seen = rising.select(F.col("id").alias("_id"), "up").join(known, F.col("up") == F.col("_at")).select("_id", "_up", "_depth", "_root")
        below = rising.groupBy(F.col("up").alias("_of")).agg(F.sum("count").alias("_more"))
        more = F.coalesce("_more", F.lit(0))
        state = state.join(seen, F.col("id") == F.col("_id"), "left").join(below, F.col("id") == F.col("_of"), "left").select(
            "id", F.col("_up").alias("up"), F.coalesce("depth", F.col("_depth") + step).alias("depth"), F.coalesce("root", "_root").alias("root"),
            (more if step == 1 else F.col("children")).alias("children"), (F.col("count") + more).alias("count"),
        ).checkpoint()
        left = state.where(F.col("up").isNotNull()).count()
        if left in (0, waiting):
            reached = lambda c: F.when(F.col("root").isNotNull(), c)
            return state.select("id", "depth", "root", reached(F.col("children")).alias("children"), reached(F.col("count") - 1).alias("below"))
        step, waiting = 2 * step, left
