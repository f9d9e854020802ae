"""Batch jobs of the station application: read the logs, validate, write outputs.

Each job reads whole logs, writes its outputs under ``out_dir`` and returns
the paths it wrote.  Outputs that come from one scan are written in one pass,
split by an output column, so the log is read and decoded once per job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostream.operators import balances, history, offsets, records, tables
from hydrostream.operators.readings import route_tags
from hydrostream.plans import batches
from hydrostream.plans.batches import QUARANTINE
from hydrostream.schemas import GEO_BALANCE
from hydrostream.sinks import files, state
from hydrostream.sources.logs import distinct_records

ENVELOPE_DDL = "partition int, seq bigint, key string, value string, arrival timestamp"


class InvalidRecord(ValueError):
    """A log holds a record that the application cannot process."""


def require_valid(rejects: DataFrame) -> None:
    """Raise InvalidRecord for the first of the rejected records, if there are any."""
    first = rejects.orderBy("partition", "seq").select("partition", "seq", "reason").first()
    if first:
        raise InvalidRecord(f"partition {first.partition}, seq {first.seq}: {first.reason}")


def route_readings_job(measuring_log: DataFrame, out_dir: str, batch_id: str = "0", *,
                       fail_on_invalid: bool = False) -> dict[str, str]:
    """Validate the log and write quarantine, flow and high-pH outputs in one pass.

    Every record gets an array of outputs: ``quarantine`` when invalid,
    otherwise each route it matches.  One write split by output serves all.
    Batches add up; running one again replaces it.  With ``fail_on_invalid``
    a log with an invalid record raises InvalidRecord and nothing is written.
    """
    if fail_on_invalid:
        require_valid(records.validate_records(measuring_log))
    outputs = F.when(F.col("reason").isNotNull(), F.array(F.lit(QUARANTINE))) \
        .otherwise(route_tags())
    rows = distinct_records(records.decode_readings(measuring_log).select(
        F.explode(outputs).alias("output"), "partition", "seq", "key", "value", "arrival", "reason"), "output")
    path = os.path.join(out_dir, "readings")
    files.append_batch(rows, path, batch_id, split_by="output")
    return {"readings": path}


def read_routes(spark: SparkSession, path: str) -> DataFrame:
    """Route rows written by ``route_readings_job`` (quarantine left out)."""
    df = spark.read.schema(f"{ENVELOPE_DDL}, reason string, batch_id string, output string").parquet(path)
    return df.where(F.col("output") != QUARANTINE).select(
        F.col("output").alias("route"), "partition", "seq", "key", "value", "arrival")


def balance_log_job(measuring_log: DataFrame, out_dir: str, batch: int = 0) -> dict[str, str]:
    """Continue the balance log with a batch of records, and write its quarantine.

    The first batch is 0, and each later one goes on counting where the one
    before it stopped; records that an earlier batch had are left out.  Running
    the latest batch again replaces its rows, so no balance version is written
    twice.  Files in the order of their names hold each key's log in order.
    """
    paths = {name: os.path.join(out_dir, name) for name in ("balance_log", QUARANTINE)}
    with batches.fresh_readings(measuring_log, out_dir, batch) as fresh:
        flows = batches.keyed_flows(fresh)
        batches.write_balance_log(flows, out_dir, paths["balance_log"], batch)
        batches.totals_table(out_dir).add(balances.key_totals(flows), batch)
        files.append_batch(fresh.where(F.col("reason").isNotNull()).select(
            "partition", "seq", "key", "value", "reason"), paths[QUARANTINE], batch)
    return paths


def located_readings_job(measuring_log: DataFrame, registry_log: DataFrame, out_dir: str,
                         batch: int = 0) -> dict[str, str]:
    """Add a batch of valid readings, with their stations' places, to the reading history.

    ``registry_log`` is the whole log so far.  Later moves leave readings where
    they were.  Readings that an earlier batch had are left out, and running
    the latest batch again replaces it, so none is there twice.
    """
    paths = {name: os.path.join(out_dir, name) for name in ("located_readings", QUARANTINE)}
    with batches.fresh_readings(measuring_log, out_dir, batch) as fresh:
        readings = fresh.where(F.col("reason").isNull()).select(
            "partition", "seq", F.col("key").alias("code"), "measured", "type_measuring", "measuring")
        files.append_batch(history.located(readings, registry_log), paths["located_readings"], batch)
        registered = records.registry_rejects(registry_log).select(F.lit("registry_log").alias("source"), "*")
        files.append_batch(batches.rejected(fresh), os.path.join(paths[QUARANTINE], "measuring_log"), batch)
        files.append_batch(registered, os.path.join(paths[QUARANTINE], "registry_log"), 0)
    return paths


def station_history_job(registry_log: DataFrame, assets: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the station dimension from both registers whole, and the undecodable registrations.

    Running it again without new input leaves the table as it is.
    """
    paths = {name: os.path.join(out_dir, name) for name in ("station_history", QUARANTINE)}
    files.append_batch(history.station_periods(registry_log, assets), paths["station_history"], 0)
    files.append_batch(records.registry_rejects(registry_log), paths[QUARANTINE], 0)
    return paths


def backfill_balances(past: DataFrame, root: str, rejects_path: str) -> None:
    """Take the readings of the past as batch 0, of which only the stations' totals stay."""
    with batches.fresh_readings(past, root, 0) as fresh:
        batches.totals_table(root).add(balances.key_totals(batches.keyed_flows(fresh)), 0)
        files.append_batch(batches.rejected(fresh), rejects_path, 0)


def daily_balances_job(measuring_log: DataFrame, out_dir: str, night: int = 0) -> str:
    """Publish the daily flow balances that a night's arrivals changed, as new versions.

    Nights are numbered from 0 and hold whole dates of arrival, in order.  Days
    without new readings are neither read nor written again, and every
    earlier version stays.  Running the latest night again replaces its own.
    """
    path = os.path.join(out_dir, "daily_balances")
    published = state.StateTable(
        os.path.join(out_dir, "state", "daily"),
        "key string, day date, n bigint, total bigint, latest timestamp, versions bigint",
        {"n": F.sum, "total": F.sum, "latest": F.max, "versions": F.sum})
    with batches.fresh_readings(measuring_log, out_dir, night, payload=False) as fresh:
        flows = batches.keyed_flows(fresh, "arrival").withColumn("day", F.to_date("measured"))
        earlier = published.before(flows.sparkSession, night, flows)
        files.append_batch(history.daily_versions(flows, earlier), path, night)
        published.add(flows.groupBy("key", "day").agg(
            F.count(F.lit(1)).alias("n"), F.sum("measuring_int").cast("bigint").alias("total"),
            F.max("measured").alias("latest"), F.count_distinct(F.to_date("arrival")).alias("versions")), night)
    return path


def decode_registry_job(registry_log: DataFrame, out_dir: str, batch_id: str = "0") -> dict[str, str]:
    """Write the registry records' fields, and those that can't be decoded to quarantine."""
    paths = {"registry": os.path.join(out_dir, "registry"), QUARANTINE: os.path.join(out_dir, QUARANTINE)}
    files.append_batch(records.decode_registry(registry_log), paths["registry"], batch_id)
    files.append_batch(records.registry_rejects(registry_log), paths[QUARANTINE], batch_id)
    return paths


def read_balance_log(spark: SparkSession, path: str) -> DataFrame:
    """Balance log records decoded with the balance schema."""
    raw = spark.read.parquet(path).select("key", "value")
    doc = F.from_json("value", "code string, count bigint, measuring bigint, "
                               "date_measuring string")
    return raw.select("key", doc.alias("_d")).select(
        "key", "_d.code", "_d.count", "_d.measuring", "_d.date_measuring")


def latest_balance(balance_log: DataFrame) -> DataFrame:
    """Current balance per code from the balance log: the version with the greatest count.

    ``max`` over a struct led by ``count`` merges partially, like a count.
    """
    latest = balance_log.where(F.col("code").isNotNull()).groupBy("code").agg(
        F.max(F.struct("count", "measuring", "date_measuring")).alias("_b"))
    return latest.select("code", "_b.count", "_b.measuring", "_b.date_measuring")


def geo_documents(measuring_log: DataFrame, registry_log: DataFrame) -> DataFrame:
    return with_document(tables.geo_balances(measuring_log, registry_log))


def with_document(geo: DataFrame) -> DataFrame:
    return geo.withColumn("value", tables.geo_json(
        F.col("code"), F.col("count"), F.col("measuring"), F.col("date_measuring"),
        F.col("location")))


def read_geo_documents(documents: DataFrame) -> DataFrame:
    """Typed rows of geo balance documents (key, value); unknown fields are ignored."""
    return documents.select("key", F.from_json("value", GEO_BALANCE).alias("_d")).select("key", "_d.*")


def geo_balance_job(spark: SparkSession, measuring_log: DataFrame, registry_log: DataFrame,
                    out_dir: str, version: int | None = None) -> dict[str, str]:
    """Write the geo balance table as a version keyed by code, and the quarantine.

    Without ``version`` the newest arrival in the logs, in microseconds, is
    the version: logs read later give later versions, whenever they are
    written.  The measurements are decoded once for both outputs.
    """
    if version is None:
        version = measuring_log.select("arrival").union(registry_log.select("arrival")).agg(
            F.coalesce(F.unix_micros(F.max("arrival")), F.lit(0))).first()[0]
    invalid = F.col("reason").isNotNull()
    counted = ~invalid & F.col("key").isNotNull() & records.is_flow()
    gpath, qpath = os.path.join(out_dir, "geo_balances"), os.path.join(out_dir, QUARANTINE)
    # Only what is set aside needs its document.
    readings = distinct_records(records.decode_readings(measuring_log).where(invalid | counted).select(
        "partition", "seq", "key", F.when(invalid, F.col("value")).alias("value"), "arrival", "reason",
        "measuring_int", "measured")).persist()
    try:
        geo = with_document(tables.geo_projection(
            balances.balances_of(readings.where(~invalid)), tables.latest_registry(registry_log)))
        files.write_version(geo.withColumn("key", F.col("code")), gpath, version)
        rejects = readings.where(invalid).select("partition", "seq", "key", "value", "arrival", "reason")
        files.append_batch(records.both_rejects(rejects, registry_log), qpath, version)
    finally:
        readings.unpersist()
    return {"geo_balances": gpath, QUARANTINE: qpath}


def registry_table_job(registry_log: DataFrame, out_dir: str, batch_id: str = "0") -> dict[str, str]:
    """Upsert the registry table by code with a batch of records, and write its quarantine.

    Each batch adds its latest row per code; ``read_registry_table`` reduces
    them to the current table.  Running a batch again replaces its rows.
    """
    table = tables.registry_table(registry_log)
    tpath = os.path.join(out_dir, "registry_table")
    files.append_batch(table, tpath, batch_id)
    qpath = os.path.join(out_dir, QUARANTINE)
    files.append_batch(records.registry_rejects(registry_log), qpath, batch_id)
    return {"registry_table": tpath, QUARANTINE: qpath}


def read_registry_table(spark: SparkSession, path: str) -> DataFrame:
    """The current registry row of each code over all batches."""
    rows = spark.read.parquet(path).groupBy("code").agg(F.max(F.struct(
        "arrival", "partition", "seq", "latitude", "longitude")).alias("_r"))
    return rows.select("code", *(f"_r.{c}" for c in ("latitude", "longitude", "arrival", "partition", "seq")))


def quarantine_job(measuring_log: DataFrame, registry_log: DataFrame,
                   out_dir: str) -> dict[str, str]:
    """Split both logs into quarantined records (with reason) and valid records."""
    readings = distinct_records(records.decode_readings(measuring_log).select(
        "partition", "seq", "key", "value", "arrival", "reason"))
    registry = distinct_records(records.parse_registry(registry_log)
                                .withColumn("reason", records.registry_reason())
                                .select("partition", "seq", "key", "value", "arrival", "reason"))
    both = (readings.withColumn("source", F.lit("measuring_log"))
            .unionByName(registry.withColumn("source", F.lit("registry_log"))))
    both = both.withColumn("output", F.when(F.col("reason").isNotNull(), QUARANTINE)
                           .otherwise("valid"))
    path = os.path.join(out_dir, "split")
    files.append_batch(both, path, "0", split_by="output")
    return {"split": path}


# --- incremental geo balances --------------------------------------------

def balance_state(measuring_log: DataFrame, registry_log: DataFrame) -> DataFrame:
    """Per-code partial state of both sides, mergeable by summing and maxing.

    Balance side: count, truncated sum and greatest time of keyed flow
    readings.  Registry side: the latest (arrival, partition, seq) version.
    """
    flows = records.keyed_flow_readings(measuring_log, "measuring_int", "measured")
    bal = flows.groupBy(F.col("key").alias("code")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("measuring_int").alias("total"),
        F.max("measured").alias("latest"))
    reg = tables.registry_versions(registry_log).groupBy("code").agg(
        F.max(F.struct("arrival", "partition", "seq", "latitude", "longitude")).alias("reg"))
    return bal.join(reg, "code", "full")


def merge_states(states: DataFrame) -> DataFrame:
    """Fold state rows of several batches into one row per code."""
    return states.groupBy("code").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.max("latest").alias("latest"),
        F.max("reg").alias("reg"))


def geo_from_state(state: DataFrame) -> DataFrame:
    """Geo balance rows for codes whose state has both sides."""
    both = state.where((F.coalesce(F.col("n"), F.lit(0)) > 0) & F.col("reg").isNotNull())
    return both.select(
        "code", *balances.balance_columns(F.col("n"), F.col("total"), F.col("latest")),
        tables.location(F.col("reg.latitude"), F.col("reg.longitude")).alias("location"))


def merge_batch(spark: SparkSession, state_path: str, measuring_batch: DataFrame,
                registry_batch: DataFrame, batch_id: str) -> DataFrame:
    """Upsert one batch of records into the geo balance state at ``state_path``.

    The batch's state is written under its ``batch_id``: merging the same
    batch again rewrites the same folder, so the result does not change.
    Returns the merged geo balances.
    """
    files.append_batch(balance_state(measuring_batch, registry_batch), state_path, batch_id)
    state = spark.read.parquet(state_path).drop("batch_id")
    return geo_from_state(merge_states(state))


def resume_after_stop(spark: SparkSession, measuring_log: DataFrame, registry_log: DataFrame,
                      commits: DataFrame, state_path: str,
                      group_id: str = offsets.APP_GROUP) -> DataFrame:
    """Run up to the group's committed positions, save state, then resume with the rest."""
    m_pos = offsets.group_positions(commits, "measuring_log", group_id)
    r_pos = offsets.group_positions(commits, "registry_log", group_id)
    first_m = offsets.records_before_positions(measuring_log, m_pos)
    first_r = offsets.records_before_positions(registry_log, r_pos)
    merge_batch(spark, state_path, first_m, first_r, "run-1")
    rest_m = _rows_from(measuring_log, m_pos)
    rest_r = _rows_from(registry_log, r_pos)
    geo = merge_batch(spark, state_path, rest_m, rest_r, "run-2")
    files.write_version(geo.withColumn("key", F.col("code")), f"{state_path}-geo_balances", 2)
    return geo


def _rows_from(log: DataFrame, positions: DataFrame) -> DataFrame:
    tagged = offsets.with_positions(log, positions)
    return tagged.where(F.col("seq") >= F.col("position")).select(*log.columns)
