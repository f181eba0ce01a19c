"""Importance in a network, where a link from an important node counts for more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.session import kept

PASSES = 4  # between two looks at the error


def link_rank(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 5e-5) -> DataFrame:
    """The PageRank of each node, within a relative error of ``tolerance``; all add up to 1.

    ``nodes`` has a unique ``id``; ``links`` has distinct (source, target) among
    them with a positive ``weight``. A node hands its rank on in proportion to the
    weights of its links; one without links hands it to all nodes alike.

    What is handed to all alike only scales the ranks. So each node starts with 1,
    hands ``damping`` of what it last got to its targets, and adds up what it gets;
    the sums are divided by their total at the end.

    Who gets nothing stays at 1, and who hands nothing on has no part in what others
    get. So passes run among the relays only, nodes that do both; all others get
    their ranks from these in one last step. A pass is one join and one
    aggregate. Nodes send their sum to themselves along with the rest, so a pass
    reads the one before it once and several of them make one plan.

    The error is a proven one: if no node got more than a share c < 1 of what it
    got in the passes before, the same holds ever after, and all that is still to
    come is at most c / (1 - c) times the last gain.
    """
    total = links.groupBy(F.col("source").alias("_from")).agg(F.sum("weight").alias("_all"))
    shares = links.join(total, F.col("source") == F.col("_from")).select("source", "target", (F.lit(damping) * F.col("weight") / F.col("_all")).alias("share"))
    shares = kept(shares, "link_shares")
    sources = shares.select(F.col("source").alias("id")).distinct()
    relays = kept(sources.join(shares.select(F.col("target").alias("id")).distinct(), "id", "left_semi"), "relays")
    inward = shares.join(relays.select(F.col("id").alias("target")), "target", "left_semi").join(relays.select(F.col("id").alias("relay")), F.col("source") == F.col("relay"), "left")
    inward = kept(inward.select("relay", "target", "share"), "links_to_relays")
    itself = relays.select(F.col("id").alias("source"), F.col("id").alias("target"), F.lit(None).cast("double").alias("share"))
    routes = kept(inward.where("relay IS NOT NULL").select(F.col("relay").alias("source"), "target", "share").unionByName(itself), "routes")
    # What comes from others than relays comes once.
    once = inward.where("relay IS NULL").groupBy(F.col("target").alias("id")).agg(F.sum("share").alias("once"))
    first = F.lit(1.0) + F.coalesce("once", F.lit(0.0))
    state = relays.join(once, "id", "left").select("id", first.alias("sum"), first.alias("got"), F.lit(0.0).alias("start"), F.lit(0.0).alias("gain"))
    own = lambda c: F.sum(F.when(F.col("share").isNull(), F.col(c)).otherwise(0.0)).alias(c)
    while True:
        state = state.select("id", "sum", "got", F.col("sum").alias("start"), (F.col("sum") - F.col("start")).alias("gain"))
        for _ in range(PASSES):
            sent = state.join(routes, F.col("id") == F.col("source")).groupBy(F.col("target").alias("id"))
            state = sent.agg(own("sum"), F.sum(F.coalesce(F.col("got") * F.col("share"), F.lit(0.0))).alias("got"), own("start"), own("gain"))
            state = state.withColumn("sum", F.col("sum") + F.col("got"))
        state = kept(state, "ranks")
        now = F.col("sum") - F.col("start")
        seen = state.agg(
            F.max(F.when(now > 0, F.when(F.col("gain") > 0, now / F.col("gain")).otherwise(F.lit(float("inf"))))).alias("slowest"),
            F.max(now / F.col("sum")).alias("change"), F.sum("sum").alias("total"), F.sum("got").alias("moving"),
        ).first()
        # All that still moves can't be more than this in any one node, either; so the loop always ends.
        left = (seen.moving or 0.0) * damping / (1 - damping)
        if seen.slowest is not None and seen.slowest < 1:
            left = min(left, seen.change * seen.slowest / (1 - seen.slowest))
        if left <= tolerance:
            break
    sent = shares.join(state.select(F.col("id").alias("relay"), "sum"), F.col("source") == F.col("relay"), "left")
    got = sent.groupBy(F.col("target").alias("_to")).agg(F.sum(F.col("share") * F.coalesce("sum", F.lit(1.0))).alias("got"))
    # Each source hands on the same part of what it has, so the total shows without adding up the ranks.
    everything = nodes.count() + damping * (sources.count() - relays.count() + (seen.total or 0.0))
    return nodes.join(got, F.col("id") == F.col("_to"), "left").select("id", ((1 + F.coalesce("got", F.lit(0.0))) / F.lit(everything or 1.0)).alias("rank"))
