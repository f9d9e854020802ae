"""Run the streaming queries over landed logs and read their results back.

``run_*`` functions take a session and the folder holding the landed logs,
stream the logs through a query with an ``availableNow`` trigger (every
file present, then stop), and return what the query wrote as a batch
DataFrame.  Each run gets fresh output and checkpoint folders under the
session's checkpoint root.  ``station_stream_app`` runs the whole
application, with routing, balance log and geo balances, as one query.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostream.session import configure_session, work_dir
from hydrostream.plans import batches, jobs
from hydrostream.plans.queries import measuring_log
from hydrostream.sinks import files
from hydrostream.sources.logs import MEASURING_LOG, REGISTRY_LOG, read_log_stream
from hydrostream.streaming import queries as Q


def log_stream(spark: SparkSession, tables_dir: str, name: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed log ``<tables_dir>/<name>.parquet`` (file or folder) as a stream."""
    path = os.path.join(tables_dir, f"{name}.parquet")
    if os.path.isdir(path):
        return read_log_stream(spark, path, max_files_per_trigger=max_files_per_trigger)
    return read_log_stream(spark, tables_dir, file_name=f"{name}.parquet",
                           max_files_per_trigger=max_files_per_trigger)


def _prepare(spark: SparkSession, name: str) -> tuple[str, str]:
    configure_session(spark)
    root = work_dir(spark, name)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def run_route_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _prepare(spark, "stream_route_readings")
    Q.start_route_readings(log_stream(spark, tables_dir, MEASURING_LOG), out, ckpt) \
        .awaitTermination()
    df = spark.read.parquet(out)
    return df.where(F.col("output") != "quarantine").select(
        F.col("output").alias("route"), "partition", "seq", "key", "value")


def run_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _prepare(spark, "stream_quarantine")
    Q.start_quarantine(log_stream(spark, tables_dir, MEASURING_LOG),
                       log_stream(spark, tables_dir, REGISTRY_LOG), out, ckpt).awaitTermination()
    return spark.read.parquet(out).drop("batch_id")


def run_late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _prepare(spark, "stream_late_readings")
    Q.start_late_readings(log_stream(spark, tables_dir, MEASURING_LOG), out, ckpt) \
        .awaitTermination()
    return spark.read.parquet(out).drop("batch_id")


def run_dedup_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _prepare(spark, "stream_dedup_readings")
    Q.start_dedup_readings(log_stream(spark, tables_dir, MEASURING_LOG), out, ckpt) \
        .awaitTermination()
    return spark.read.parquet(out).drop("batch_id")


def run_station_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _prepare(spark, "stream_station_balance")
    Q.start_station_balance(log_stream(spark, tables_dir, MEASURING_LOG), out, ckpt) \
        .awaitTermination()
    return files.read_latest(spark, out, "code")


def run_latest_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _prepare(spark, "stream_latest_registry")
    Q.start_latest_registry(log_stream(spark, tables_dir, REGISTRY_LOG), out, ckpt) \
        .awaitTermination()
    return files.read_latest(spark, out, "code")


def run_geo_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _prepare(spark, "stream_geo_balances")
    Q.start_geo_balances(log_stream(spark, tables_dir, MEASURING_LOG),
                         log_stream(spark, tables_dir, REGISTRY_LOG), out, ckpt) \
        .awaitTermination()
    return files.read_latest(spark, out, "code").select(
        "code", "count", "measuring", "date_measuring", "location")


def run_running_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _prepare(spark, "stream_running_balance")
    Q.start_running_balance(log_stream(spark, tables_dir, MEASURING_LOG), out, ckpt) \
        .awaitTermination()
    return spark.read.parquet(out).select(
        "code", "seq", "count", "measuring", "date_measuring")


def run_daily_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _prepare(spark, "stream_daily_flow")
    Q.start_daily_flow(log_stream(spark, tables_dir, MEASURING_LOG), out, ckpt) \
        .awaitTermination()
    return spark.read.parquet(out)


def run_reading_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _prepare(spark, "stream_reading_gaps")
    Q.start_reading_sessions(log_stream(spark, tables_dir, MEASURING_LOG), out, ckpt) \
        .awaitTermination()
    return spark.read.parquet(out)


def application_outputs(spark: SparkSession, root: str) -> DataFrame:
    """The application's outputs as (output, key, value) rows.

    Routes and balance log rows as appended; geo rows as the latest document
    written per code.
    """
    return last_of_each(batches.written_documents(spark, root), "output", "geo")


def last_of_each(documents: DataFrame, column: str, kept_current: str) -> DataFrame:
    """(column, key, value) of all documents; of those kept current only each key's last."""
    current = F.col(column) == kept_current
    last = documents.where(current).groupBy(column, "key").agg(F.max_by("value", "batch").alias("value"))
    return documents.where(~current).select(column, "key", "value").unionByName(last)


def station_stream_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole application over the landed logs and return its outputs."""
    configure_session(spark)
    root = work_dir(spark, "station_stream_app")
    Q.start_application(log_stream(spark, tables_dir, MEASURING_LOG),
                        log_stream(spark, tables_dir, REGISTRY_LOG), root).awaitTermination()
    return application_outputs(spark, root)


def publish_topics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream both logs through the application into landed topics, and read these back.

    Topics land as files here; with ``sinks.files.kafka_topics`` the same records
    go to Kafka.
    """
    configure_session(spark)
    root = work_dir(spark, "publish_topics_job")
    topics = os.path.join(root, "topics")

    def land(records: DataFrame, batch: int) -> None:
        files.append_batch(records, topics, batch, split_by="topic")

    Q.start_application(log_stream(spark, tables_dir, MEASURING_LOG),
                        log_stream(spark, tables_dir, REGISTRY_LOG), root, send=land).awaitTermination()
    landed = spark.read.schema("key string, value string, batch_id int, topic string").parquet(topics)
    return last_of_each(landed.withColumnRenamed("batch_id", "batch"), "topic", batches.TOPICS["geo"])


def backfill_then_stream_job(spark: SparkSession, tables_dir: str,
                             handover: str = "2026-03-16T00:00:00Z") -> DataFrame:
    """The balance log of a stream that goes on from history processed in batch.

    Each log partition is handed over at its first record that arrived at or
    after ``handover``.
    """
    configure_session(spark)
    root = work_dir(spark, "backfill_then_stream_job")
    log = measuring_log(spark, tables_dir)
    # One row per log partition; a stream can't compute it, so it is written first.
    log.groupBy("partition").agg(F.min(F.when(
        F.col("arrival") >= F.to_timestamp(F.lit(handover)), F.col("seq"))).alias("position")).write.parquet(
        os.path.join(root, "positions"))
    positions = spark.read.parquet(os.path.join(root, "positions"))
    streamed = F.coalesce(F.col("seq") >= F.col("position"), F.lit(False))
    jobs.backfill_balances(log.join(positions, "partition").where(~streamed).select(*log.columns), root,
                           os.path.join(root, batches.QUARANTINE))
    rest = log_stream(spark, tables_dir, MEASURING_LOG).join(positions, "partition").where(streamed)
    Q.start_after_backfill(rest.select(*log.columns), root).awaitTermination()
    return spark.read.schema(batches.BALANCES).parquet(os.path.join(root, "balance_log")).select(
        "code", "seq", "count", "measuring", "date_measuring")
