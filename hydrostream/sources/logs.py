"""Readers for the keyed record logs.

Every reader yields the record envelope (``key, value, partition, seq,
arrival``), so operators never depend on the transport.  Parquet landings,
JSON-lines files and Kafka topics are supported; Kafka needs the
``spark-sql-kafka`` package on the classpath.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostream.schemas import CONSUMER_COMMITS, ENVELOPE

MEASURING_LOG = "measuring_log"
REGISTRY_LOG = "registry_log"
CONSUMER_COMMITS_TABLE = "consumer_commits"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a landed table ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def to_envelope(df: DataFrame) -> DataFrame:
    """Cast a landed log to the envelope columns and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ENVELOPE.fields])


def read_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A whole landed log, from its earliest record, as the envelope.

    Nothing is parsed or filtered.  Rows landed twice (same partition and
    seq) are still both present; operators drop such copies themselves,
    after projecting to the columns they need so the shuffle stays narrow.
    """
    reader = spark.read.schema(ENVELOPE) if fmt == "json" else spark.read
    return spread(to_envelope(reader.format(fmt).load(path)))


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core before CPU-heavy decoding.

    A log landed as a few large row groups scans in a few tasks, and JSON
    decoding would run in those alone.  Only then is the scan spread
    round-robin; a log landed as many files keeps its scan partitions.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_log_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                    max_files_per_trigger: int | None = None,
                    file_name: str | None = None) -> DataFrame:
    """A landed log read as a stream of files, with the envelope schema.

    ``path`` is a folder, searched recursively, so landing jobs may add a
    sub-folder per batch; ``file_name`` picks one file or glob inside it.
    On a first start every file already present is read.
    """
    reader = spark.readStream.schema(ENVELOPE).format(fmt).option("recursiveFileLookup", "true")
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return to_envelope(reader.load(path))


def from_kafka(df: DataFrame) -> DataFrame:
    """Map a Kafka source frame (key, value, partition, offset, timestamp) to the envelope."""
    return df.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("seq"),
        F.col("timestamp").cast("timestamp").alias("arrival"),
    )


def read_kafka(spark: SparkSession, servers: str, topic: str, streaming: bool = True,
               **options: str) -> DataFrame:
    """A Kafka topic from its earliest offset on a first start, as the envelope."""
    reader = spark.readStream if streaming else spark.read
    df = (reader.format("kafka")
          .option("kafka.bootstrap.servers", servers)
          .option("subscribe", topic)
          .option("startingOffsets", "earliest")
          .options(**options)
          .load())
    return from_kafka(df)


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    """Consumer group offset commits."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in CONSUMER_COMMITS.fields])


def distinct_records(df: DataFrame, *more_keys: str) -> DataFrame:
    """One row per record: rows with equal (partition, seq) are copies.

    ``more_keys`` tell apart the rows of a record that has several.  Rows are
    dealt out by record before copies are looked for, as a map task seldom holds
    both copies and would keep all its rows in memory for nothing.  The rest is
    a sort, which spills what doesn't fit, and spreads evenly however skewed the
    record keys are.  Project and filter first: later filters stay above it.
    """
    return df.repartition("partition", "seq").dropDuplicates(["partition", "seq", *more_keys])
