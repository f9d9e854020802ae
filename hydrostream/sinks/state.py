"""Keyed tables that grow batch by batch and can be read as of any batch.

A batch adds its changes in a folder of its own, named by its number, so a
repeated batch replaces what it wrote and never counts twice.  Columns are
merged by aggregates that don't mind in how many steps they are applied: sums of
increments, maxima, unions of bitmaps.  Every FULL_EVERY batches the merged
table is written too, which bounds what later batches read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FULL_EVERY = 25
#: Offsets that Spark's bitmap functions put into one bitmap.
BLOCK_OFFSETS = 1 << 15


class StateTable:
    """A table keyed by all columns that ``merges`` names no aggregate for.

    Batches are numbered 0, 1, 2 and so on without gaps.  ``shorten`` may
    bring rows into a smaller form before the merged table is written.
    """

    def __init__(self, path: str, schema: str, merges: dict[str, Callable],
                 shorten: Callable[[DataFrame], DataFrame] = lambda rows: rows):
        self.path, self.schema, self.merges, self.shorten = path, schema, merges, shorten

    def _merged(self, rows: DataFrame) -> DataFrame:
        names = [c for c in rows.columns if c not in self.merges]
        return rows.groupBy(*names).agg(*(merge(c).alias(c) for c, merge in self.merges.items())).select(
            *rows.columns)

    def _stored(self, spark: SparkSession, batch: int) -> DataFrame | None:
        """What the batches before ``batch`` wrote, not yet merged."""
        full = batch // FULL_EVERY
        paths = [f"{self.path}/full={full}"] if full else []
        paths += [f"{self.path}/changes={k}" for k in range(full * FULL_EVERY, batch)]
        return spark.read.schema(self.schema).parquet(*paths) if paths else None

    def before(self, spark: SparkSession, batch: int, keys: DataFrame | None = None) -> DataFrame:
        """The table as the batches before ``batch`` left it, for some ``keys`` or all."""
        rows = self._stored(spark, batch)
        if rows is None:
            return spark.range(0).select(*(
                F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(self.schema)))
        if keys is not None:
            names = [c for c in rows.columns if c not in self.merges]
            rows = rows.join(keys.select(*names).distinct(), names, "left_semi")
        return self._merged(rows)

    def add(self, changes: DataFrame, batch: int) -> None:
        """Write what ``batch`` changes; running it again replaces that."""
        changes.write.mode("overwrite").parquet(f"{self.path}/changes={batch}")
        if (batch + 1) % FULL_EVERY == 0:
            # Up to here the changes are read one by one, so this folder isn't among them.
            spark, full = changes.sparkSession, (batch + 1) // FULL_EVERY
            rows = spark.read.schema(self.schema).parquet(f"{self.path}/changes={batch}")
            earlier = self._stored(spark, batch)
            if earlier is not None:
                rows = earlier.unionByName(rows)
            self.shorten(self._merged(rows)).write.mode("overwrite").parquet(f"{self.path}/full={full}")


def _without_full_bitmaps(rows: DataFrame) -> DataFrame:
    every = F.coalesce("every", F.lit(False)) | (F.bitmap_count("bits") == BLOCK_OFFSETS)
    return rows.withColumn("every", every).withColumn("bits", F.when(~F.col("every"), F.col("bits")))


def seen_offsets(path: str) -> StateTable:
    """Which offsets of each log partition have been read: one bit per record.

    Of blocks read to the last offset only the fact (``every``) is kept, so a
    log without gaps costs one short row per 32768 records.
    """
    return StateTable(path, "log string, partition int, block bigint, bits binary, every boolean",
                      {"bits": F.bitmap_or_agg, "every": F.max}, _without_full_bitmaps)


def unseen(records: DataFrame, seen: StateTable, batch: int) -> DataFrame:
    """The records that no earlier batch had, however long ago a copy of them came.

    ``records`` has log, partition and seq.  Copies within the batch stay.
    """
    marked = records.withColumn("block", F.bitmap_bucket_number("seq"))
    earlier = seen.before(records.sparkSession, batch, marked)
    place = F.bitmap_bit_position("seq")
    byte = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10)
    known = F.getbit(byte.cast("bigint"), (place % 8).cast("int")) == 1
    return marked.join(earlier, ["log", "partition", "block"], "left").where(
        F.col("bits").isNull() | ~(F.coalesce("every", F.lit(False)) | known)).select(*records.columns)


def mark_seen(records: DataFrame, seen: StateTable, batch: int) -> None:
    """Remember the offsets of a batch's records."""
    seen.add(records.groupBy("log", "partition", F.bitmap_bucket_number("seq").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("seq")).alias("bits"),
        F.lit(False).alias("every")), batch)
