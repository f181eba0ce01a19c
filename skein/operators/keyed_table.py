"""A stored table with one row per key, of which a load rewrites only the parts that it touches.

Rows lie in parts by key. A load reads the parts that its rows belong to, puts the
newer version of each key in its place and writes these parts to a folder of its
own. The ledger then says which folder holds each part; nothing is changed in
place, so readers see either the table before a load or the one after it, and a
load that was cut off counts for nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.operators.versions import latest_by_key

LEDGER = "place long, folder string, part string"


def key_range(key: str, digits: int = 4) -> Column:
    """The part of a key that counts up: all but its last ``digits`` characters.

    Keys given in turn, such as base-36 numbers, then fill one part after the
    other (1.7 million keys each), and a load of new rows touches only a few.
    """
    return F.concat(F.length(key).cast("string"), F.lit("-"), F.substring(key, F.lit(1), F.greatest(F.length(key) - digits, F.lit(0))))


class KeyedTable:
    """The current row of each ``key``: the one with the largest ``order``.

    ``part`` tells from a row's key which part it belongs to, in letters, digits
    and dashes, as parts name folders.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, order: str, part: Column) -> None:
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.key, self.order, self.part = key, order, part

    def places(self, before: int | None = None) -> dict[str, tuple[int, str]]:
        """For each part, the newest load that wrote it and its folder; with ``before``, of the loads before that one."""
        try:
            rows = self.spark.read.schema(LEDGER).json(f"{self.root}/ledger").collect()
        except AnalysisException:
            return {}
        newest: dict[str, tuple[int, str]] = {}
        for r in (r for r in rows if before is None or r.place < before):
            newest[r.part] = max(newest.get(r.part, (-1, "")), (r.place, r.folder))
        return newest

    def read(self, parts: set[str] | None = None, before: int | None = None) -> DataFrame:
        """The table, or only some of its parts, now or as it was before a load."""
        paths = [f"{self.root}/{folder}/part={part}" for part, (_, folder) in sorted(self.places(before).items()) if parts is None or part in parts]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def parts_of(self, rows: DataFrame) -> set[str]:
        return {r.part for r in rows.where(F.col(self.key).isNotNull()).select(self.part.alias("part")).distinct().collect()}

    def upsert(self, rows: DataFrame, place: int | None = None, single: bool = False) -> list[str]:
        """Puts the newest version of each key in place; returns the parts that were written.

        Applying the same rows again, or loads in another order, gives the same
        table. Rows without a key are left out. A load that may be repeated
        after a stop has a number, ``place``, larger than those before it; its
        repetition starts from the table before it and replaces it. ``single`` says
        that no key comes twice, so the rows are shuffled only once, to their parts.
        """
        touched = self.parts_of(rows)
        if not touched:
            return []
        if place is None:
            place = 1 + max((place for place, _ in self.places().values()), default=-1)
        new = rows.where(F.col(self.key).isNotNull())
        new = new if single else latest_by_key(new, [self.key], self.order)
        both = self.read(touched, place).unionByName(new.select(*self.schema.names))
        # The versions of a key meet in the task that writes its part.
        dealt = both.withColumn("part", self.part).withColumn("_slot", F.pmod(F.xxhash64(self.key), F.lit(8))).repartition("part", "_slot")
        merged = latest_by_key(dealt, ["part", "_slot", self.key], self.order).select(*self.schema.names, "part")
        folder = f"load-{uuid.uuid4().hex}"
        merged.write.partitionBy("part").parquet(f"{self.root}/{folder}")
        self.spark.createDataFrame([(place, folder, part) for part in sorted(touched)], LEDGER).coalesce(1).write.mode("append").json(f"{self.root}/ledger")
        return sorted(touched)
