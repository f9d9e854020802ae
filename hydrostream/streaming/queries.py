"""Structured Streaming versions of the station application's operators.

Every query takes streaming DataFrames in the record envelope (from
``read_log_stream`` or ``read_kafka``) and a checkpoint folder, so a stopped
query resumes where it left off.

Outputs that count every reading for ever work on whole micro-batches, with the
steps of ``plans.batches``: a micro-batch is decoded once, copies of records
read before are recognised by one bit per record, and running totals go on
from those of earlier micro-batches.  What micro-batch n writes carries its
number, so a retried one replaces it.  Outputs with event-time windows use
Spark's own streaming state, which goes when the watermark passes.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrostream.functions import instants
from hydrostream.operators import balances, records, tables
from hydrostream.plans import batches
from hydrostream.sinks import files
from hydrostream.sources.logs import MEASURING_LOG, REGISTRY_LOG


def _append(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    return (df.writeStream.format("parquet").outputMode("append")
            .option("path", path).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def _each_batch(stream: DataFrame, checkpoint: str, process: Callable[[DataFrame, int], None],
                trigger: dict | None = None):
    """Hand every micro-batch to ``process`` with its number."""
    return (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def _tables(checkpoint: str) -> str:
    """Folder of the state tables that belong to a checkpoint."""
    return os.path.join(checkpoint, "application")


def both_logs(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Both logs as one stream, told apart by ``log``."""
    return readings.withColumn("log", F.lit(MEASURING_LOG)).unionByName(
        registry.withColumn("log", F.lit(REGISTRY_LOG)))


def parted(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The measurements and the registrations of a micro-batch of both logs."""
    return tuple(batch.where(F.col("log") == log).drop("log") for log in (MEASURING_LOG, REGISTRY_LOG))


# --- the application and its single outputs ------------------------------------

def start_application(readings: DataFrame, registry: DataFrame, root: str, trigger=None,
                      send: Callable[[DataFrame, int], None] | None = None):
    """Run the whole station application as one query (see ``plans.batches``).

    ``send`` gets each micro-batch's records for the message topics and its
    number; ``sinks.files.kafka_topics`` makes one for Kafka.
    """
    def process(batch: DataFrame, number: int) -> None:
        batches.run_application(*parted(batch), root, number)
        if send:
            batches.publish(batch.sparkSession, root, number, send)
    return _each_batch(both_logs(readings, registry), checkpoint_of(root, "application"), process, trigger)


def start_route_readings(readings: DataFrame, out_path: str, checkpoint: str, trigger=None):
    """Append every routed or invalid record, split by ``output``."""
    def process(batch: DataFrame, number: int) -> None:
        with batches.fresh_readings(batch, _tables(checkpoint), number) as fresh:
            batches.write_routes(fresh, out_path, number)
    return _each_batch(readings, checkpoint, process, trigger)


def start_quarantine(readings: DataFrame, registry: DataFrame, out_path: str, checkpoint: str,
                     trigger=None):
    """Append the invalid records of both logs, with their reason."""
    def process(batch: DataFrame, number: int) -> None:
        measured, registered = parted(batch)
        rejects = batches.registry_rejects(registered, _tables(checkpoint), number)
        with batches.fresh_readings(measured, _tables(checkpoint), number) as fresh:
            files.append_batch(batches.rejected(fresh).unionByName(rejects), out_path, number)
    return _each_batch(both_logs(readings, registry), checkpoint, process, trigger)


def start_late_readings(readings: DataFrame, out_path: str, checkpoint: str, trigger=None, hours: float = 1.0):
    """Append valid readings that came more than ``hours`` after they were measured."""
    def process(batch: DataFrame, number: int) -> None:
        micros = F.unix_micros("arrival") - F.unix_micros("measured")
        with batches.fresh_readings(batch, _tables(checkpoint), number, payload=False) as fresh:
            late = fresh.where(F.col("reason").isNull() & F.col("date_valid")
                               & (micros > F.lit(int(hours * 3600 * 1_000_000))))
            files.append_batch(late.select(
                "partition", "seq", "key", "type_measuring", "measured", "arrival",
                F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("delay_seconds")), out_path, number)
    return _each_batch(readings, checkpoint, process, trigger)


def start_station_balance(readings: DataFrame, table_path: str, checkpoint: str, trigger=None):
    """Write each micro-batch's changed balances as a new table version.

    No window, no watermark: nothing expires, and late readings count.
    """
    def process(batch: DataFrame, number: int) -> None:
        root = _tables(checkpoint)
        with batches.fresh_readings(batch, root, number, payload=False) as fresh:
            flows = batches.keyed_flows(fresh)
            batches.totals_table(root).add(balances.key_totals(flows), number)
            codes = flows.select(F.col("key").alias("code")).distinct()
            files.write_version(batches.current_balances(codes, root, number), table_path, number)
    return _each_batch(readings, checkpoint, process, trigger)


def start_running_balance(readings: DataFrame, out_path: str, checkpoint: str, trigger=None):
    """Append one balance row per flow reading, going on from earlier micro-batches."""
    def process(batch: DataFrame, number: int) -> None:
        root = _tables(checkpoint)
        with batches.fresh_readings(batch, root, number, payload=False) as fresh:
            flows = batches.keyed_flows(fresh)
            batches.write_balance_log(flows, root, out_path, number)
            batches.totals_table(root).add(balances.key_totals(flows), number)
    return _each_batch(readings, checkpoint, process, trigger)


def start_after_backfill(readings: DataFrame, root: str, trigger=None):
    """Stream the balance log on from what ``jobs.backfill_balances`` left under ``root``.

    Appends ``balance_log`` and ``quarantine`` there.  The past was batch 0, so
    micro-batches count from 1.
    """
    def process(batch: DataFrame, number: int) -> None:
        with batches.fresh_readings(batch, root, number + 1) as fresh:
            flows = batches.keyed_flows(fresh)
            batches.write_balance_log(flows, root, os.path.join(root, "balance_log"), number + 1)
            batches.totals_table(root).add(balances.key_totals(flows), number + 1)
            files.append_batch(batches.rejected(fresh), os.path.join(root, batches.QUARANTINE), number + 1)
    return _each_batch(readings, checkpoint_of(root, "balance_log"), process, trigger)


def start_geo_balances(readings: DataFrame, registry: DataFrame, table_path: str,
                       checkpoint: str, trigger=None):
    """Keep geo balances current as either side changes; a micro-batch writes
    the new row of every station that changed and has both sides."""
    def process(batch: DataFrame, number: int) -> None:
        root = _tables(checkpoint)
        measured, registered = parted(batch)
        with batches.fresh_readings(measured, root, number, payload=False) as fresh:
            flows = batches.keyed_flows(fresh)
            batches.totals_table(root).add(balances.key_totals(flows), number)
            batches.write_geo_balances(flows, registered, root, table_path, number)
    return _each_batch(both_logs(readings, registry), checkpoint, process, trigger)


def latest_registry_stream(registry: DataFrame) -> DataFrame:
    """Current registry row per code; an older record arriving late never wins."""
    versions = tables.registry_versions(registry)
    agg = versions.groupBy("code").agg(
        F.max(F.struct("arrival", "partition", "seq", "latitude", "longitude")).alias("_r"))
    return agg.select("code", "_r.latitude", "_r.longitude")


def start_latest_registry(registry: DataFrame, table_path: str, checkpoint: str, trigger=None):
    """Write each micro-batch's changed registry rows as a new table version."""
    def upsert(batch: DataFrame, number: int) -> None:
        files.write_version(batch, table_path, number)
    return (latest_registry_stream(registry).writeStream.outputMode("update").foreachBatch(upsert)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


# --- resent payloads ------------------------------------------------------------

def dedup_stream(readings: DataFrame) -> DataFrame:
    """First copy of every distinct (key, payload) among valid records.

    The state remembers a SHA-256 of the payload, not the payload itself.
    """
    valid = records.decode_readings(readings).where(F.col("reason").isNull()).select(
        "key", "value", F.sha2("value", 256).alias("_h"))
    return valid.dropDuplicates(["key", "_h"]).select("key", "value")


def start_dedup_readings(readings: DataFrame, out_path: str, checkpoint: str, trigger=None):
    return _append(dedup_stream(readings), out_path, checkpoint, trigger)


# --- event-time windows -----------------------------------------------------

def _timed_flows(readings: DataFrame, lateness: str, *columns: str) -> DataFrame:
    """Keyed flow readings, each record once, with a watermark on ``measured``.

    Copies have equal times, so their state goes when the watermark passes.
    """
    decoded = records.decode_readings(readings)
    flows = decoded.where(F.col("reason").isNull() & F.col("key").isNotNull() & records.is_flow())
    return flows.select("partition", "seq", "key", "measured", *columns).withWatermark(
        "measured", lateness).dropDuplicates(["partition", "seq", "measured"])


def daily_flow_stream(readings: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Daily flow balance per station on event time; a day closes once the
    watermark passes its end plus ``lateness`` and its state is dropped."""
    flows = _timed_flows(readings, lateness, "measuring_int")
    agg = (flows
           .groupBy("key", F.window("measured", "1 day").alias("_w"))
           .agg(F.count(F.lit(1)).alias("count"), F.sum("measuring_int").alias("measuring"),
                F.max("measured").alias("_t")))
    return agg.select(F.col("key").alias("code"), F.to_date("_w.start").alias("day"), "count",
                      F.col("measuring").cast("bigint"),
                      instants.format_instant(F.col("_t")).alias("date_measuring"))


def start_daily_flow(readings: DataFrame, out_path: str, checkpoint: str, trigger=None):
    return _append(daily_flow_stream(readings), out_path, checkpoint, trigger)


def reading_sessions_stream(readings: DataFrame, silence: str = "2 hours",
                            lateness: str = "1 day") -> DataFrame:
    """Sessions of flow readings per station; a session closes after ``silence``
    without readings, which marks the start of an outage."""
    flows = _timed_flows(readings, lateness)
    agg = (flows
           .groupBy("key", F.session_window("measured", silence).alias("_s"))
           .agg(F.count(F.lit(1)).alias("readings"), F.min("measured").alias("first_reading"),
                F.max("measured").alias("last_reading")))
    return agg.select(F.col("key").alias("code"), "first_reading", "last_reading", "readings",
                      F.col("_s.end").alias("silent_from"))


def start_reading_sessions(readings: DataFrame, out_path: str, checkpoint: str, trigger=None):
    return _append(reading_sessions_stream(readings), out_path, checkpoint, trigger)


def checkpoint_of(root: str, name: str) -> str:
    return os.path.join(root, "checkpoints", name)
