"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """For each linked ``id`` the smallest id it can reach, as ``component``.

    ``links`` has two long columns, ``a`` and ``b``. In every pass each id tells
    its neighbours the smallest id among them (the large-star and small-star
    steps of Kiveris and others), until all hang directly on the smallest one.
    The number of passes grows with the logarithm of the longest chain.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low")).select("id", F.least("id", "low").alias("low"))
        large = both.where("b > a").join(least, F.col("a") == F.col("id")).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low"))
        small = large.join(low, F.col("a") == F.col("id")).select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        edges = stored(small.unionByName(low.select(F.col("id").alias("a"), F.col("low").alias("b"))).distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = now
