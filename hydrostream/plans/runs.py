"""Run the batch jobs over a folder of landed tables and read their outputs back.

Each function takes a session and the folder holding the landed logs,
runs one job into a fresh folder under the session's checkpoint root, and
returns what the job wrote as a DataFrame, so the outputs can be checked
the way their readers see them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hydrostream.operators import offsets, records
from hydrostream.plans import batches, jobs
from hydrostream.plans.queries import (
    consumer_commits, measuring_log, registry_log, station_assets,
)
from hydrostream.session import work_dir
from hydrostream.sinks import files

MERGE_SPLIT = "2026-03-16T00:00:00Z"


def route_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "route_readings_job")
    paths = jobs.route_readings_job(measuring_log(spark, tables_dir), out)
    return jobs.read_routes(spark, paths["readings"])


def decode_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded registry records; what can't be decoded is set aside beside them."""
    paths = jobs.decode_registry_job(registry_log(spark, tables_dir), work_dir(spark, "decode_registry"))
    return spark.read.parquet(paths["registry"]).drop("batch_id")


def write_flow_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    routes = route_readings_job(spark, tables_dir)
    return routes.where(F.col("route") == "flow").select("key", "value")


def write_high_ph(spark: SparkSession, tables_dir: str) -> DataFrame:
    routes = route_readings_job(spark, tables_dir)
    return routes.where(F.col("route") == "high_ph").select("key", "value")


def quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "quarantine_job")
    paths = jobs.quarantine_job(measuring_log(spark, tables_dir), registry_log(spark, tables_dir),
                                out)
    split = spark.read.parquet(paths["split"])
    return split.where(F.col("output") == jobs.QUARANTINE).select(
        "source", "partition", "seq", "key", "value", "arrival", "reason")


def _balance_log(spark: SparkSession, tables_dir: str, reruns: int = 1) -> str:
    out = work_dir(spark, "balance_log_job")
    log = measuring_log(spark, tables_dir)
    for _ in range(reruns):
        paths = jobs.balance_log_job(log, out)
    return paths["balance_log"]


def balance_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = _balance_log(spark, tables_dir)
    return spark.read.parquet(path).select(
        "code", "seq", "count", "measuring", "date_measuring", "value")


def write_balance_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The balance log after writing the same batch twice: no version repeats."""
    path = _balance_log(spark, tables_dir, reruns=2)
    return spark.read.parquet(path).select("key", "value")


def read_balance_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.read_balance_log(spark, _balance_log(spark, tables_dir))


def latest_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.latest_balance(read_balance_log(spark, tables_dir))


def geo_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "geo_balance_job")
    paths = jobs.geo_balance_job(spark, measuring_log(spark, tables_dir),
                                 registry_log(spark, tables_dir), out)
    return files.read_latest(spark, paths["geo_balances"], "key").select(
        "code", "count", "measuring", "date_measuring", "location", "value")


def write_geo_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish twice (a retry) and read back the latest version per key."""
    out = work_dir(spark, "write_geo_balances")
    m, r = measuring_log(spark, tables_dir), registry_log(spark, tables_dir)
    for _ in range(2):
        paths = jobs.geo_balance_job(spark, m, r, out)
    return files.read_latest(spark, paths["geo_balances"], "key").select("key", "value")


def registry_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "registry_table_job")
    paths = jobs.registry_table_job(registry_log(spark, tables_dir), out)
    return jobs.read_registry_table(spark, paths["registry_table"])


def tap_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts observed while the geo balance job runs, as job metrics.

    ``Observation`` attaches the counts to the job's own plan: the data passes
    unchanged and no extra output is written.
    """
    m, r = measuring_log(spark, tables_dir), registry_log(spark, tables_dir)
    registry_tap = Observation("registry")
    geo_tap = Observation("geo")
    registry_rows = records.decode_registry(r).where(F.col("code").isNotNull()) \
        .observe(registry_tap, F.count(F.lit(1)).alias("records"))
    registry_rows.write.format("noop").mode("overwrite").save()
    geo = jobs.geo_documents(m, r).observe(geo_tap, F.count(F.lit(1)).alias("records"))
    out = work_dir(spark, "tap_records")
    files.write_version(geo.withColumn("key", F.col("code")), os.path.join(out, "geo"), 0)
    counts = [("registry", int(registry_tap.get["records"])),
              ("geo", int(geo_tap.get["records"]))]
    return spark.createDataFrame(counts, "tap string, records bigint")


def geo_balance_merge(spark: SparkSession, tables_dir: str, split: str = MERGE_SPLIT) -> DataFrame:
    """Build state from records before ``split``, then merge the rest, twice."""
    m, r = measuring_log(spark, tables_dir), registry_log(spark, tables_dir)
    cut = F.to_timestamp(F.lit(split))
    state = os.path.join(work_dir(spark, "geo_balance_merge"), "state")
    jobs.merge_batch(spark, state, m.where(F.col("arrival") < cut), r.where(F.col("arrival") < cut),
                     "before")
    later_m, later_r = m.where(F.col("arrival") >= cut), r.where(F.col("arrival") >= cut)
    jobs.merge_batch(spark, state, later_m, later_r, "after")
    return jobs.merge_batch(spark, state, later_m, later_r, "after")


def resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = os.path.join(work_dir(spark, "resume_after_stop"), "state")
    return jobs.resume_after_stop(spark, measuring_log(spark, tables_dir),
                                  registry_log(spark, tables_dir),
                                  consumer_commits(spark, tables_dir), state)


def replay_from_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    positions = offsets.group_positions(consumer_commits(spark, tables_dir), "measuring_log")
    return offsets.records_from_positions(measuring_log(spark, tables_dir), positions)


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    logs = {"measuring_log": measuring_log(spark, tables_dir),
            "registry_log": registry_log(spark, tables_dir)}
    return offsets.consumer_lag(consumer_commits(spark, tables_dir), logs)


def read_geo_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published geo balance documents, decoded as their consumers do."""
    return jobs.read_geo_documents(write_geo_balances(spark, tables_dir))


def located_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reading history with each station's place at the time."""
    paths = jobs.located_readings_job(measuring_log(spark, tables_dir), registry_log(spark, tables_dir),
                                      work_dir(spark, "located_readings_job"))
    return spark.read.parquet(paths["located_readings"]).drop("batch_id")


def daily_balance_restatements(spark: SparkSession, tables_dir: str, split: str = MERGE_SPLIT) -> DataFrame:
    """Every published version of the daily balances: the backlog up to ``split``, then the rest."""
    log, out = measuring_log(spark, tables_dir), work_dir(spark, "daily_balance_restatements")
    cut = F.to_timestamp(F.lit(split))
    jobs.daily_balances_job(log.where(F.col("arrival") < cut), out, 0)
    path = jobs.daily_balances_job(log.where(F.col("arrival") >= cut), out, 1)
    return spark.read.parquet(path).drop("batch_id")


def station_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which each station's place, kind and network stayed the same."""
    paths = jobs.station_history_job(registry_log(spark, tables_dir), station_assets(spark, tables_dir),
                                     work_dir(spark, "station_history_job"))
    return spark.read.parquet(paths["station_history"]).drop("batch_id")


def repair_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of the records that the application set aside, after a batch of repairs."""
    root = work_dir(spark, "repair_rejects_job")
    batches.run_application(measuring_log(spark, tables_dir), registry_log(spark, tables_dir), root, 0)
    batches.repair_rejects(spark, root, 1)
    return spark.read.parquet(os.path.join(root, "repairs")).select(
        "source", "partition", "seq", "key", "reason", "repaired")
