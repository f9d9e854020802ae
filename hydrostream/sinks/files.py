"""Sinks for keyed outputs: idempotent appends, versioned upserts and Kafka.

* ``append_batch`` writes each batch into a folder of its own, so re-running
  a batch replaces its rows instead of adding them twice, also with none.
* ``write_version`` keeps every published version of a keyed table; readers
  take the highest version per key (``read_latest``).  The version comes from
  the run, so retrying an old run never makes its documents the latest.
* ``kafka_topics`` publishes ``topic, key, value`` rows (needs the
  ``spark-sql-kafka`` package).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_batch(df: DataFrame, path: str, batch_id: str | int, split_by: str | None = None) -> None:
    """Append ``df`` as batch ``batch_id``; a re-run of the batch replaces it whole.

    With ``split_by`` the batch has one folder per value of that column.
    """
    writer = df.write.mode("overwrite")
    if split_by:
        writer = writer.partitionBy(split_by)
    writer.parquet(f"{path}/batch_id={batch_id}")


def write_version(df: DataFrame, path: str, version: int) -> None:
    """Publish ``df`` as version ``version`` of a keyed table."""
    df.write.mode("overwrite").parquet(f"{path}/version={int(version)}")


def read_latest(spark: SparkSession, path: str, key: str = "key") -> DataFrame:
    """The latest written version of every key of a versioned table."""
    df = spark.read.parquet(path)
    cols = [c for c in df.columns if c not in (key, "version")]
    latest = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("version")).alias("_r"))
    return latest.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def kafka_topics(servers: str, **options: str) -> Callable[[DataFrame, int], None]:
    """A function that sends (topic, key, value) rows to their Kafka topics, in row order.

    A batch sent twice is there twice: Kafka has no batches to replace.
    """
    def send(records: DataFrame, batch: int) -> None:
        (records.write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("kafka.enable.idempotence", "true").options(**options).save())

    return send
