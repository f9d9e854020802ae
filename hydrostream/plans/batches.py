"""The station application on one batch of its logs after another.

A batch is what arrived since the last one: the next landing of a batch job
or a micro-batch of a stream.  Its measurements are decoded once for all
outputs.  What later batches need is kept in state tables under ``state``: the
offsets already read, each station's totals and its latest registration.
Everything a batch writes carries its number, so a batch that stopped half-way
is simply run again.  Batches are numbered 0, 1, 2 and so on.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostream.operators import balances, records, repair, tables
from hydrostream.operators.readings import route_tags
from hydrostream.schemas import ENVELOPE_COLUMNS
from hydrostream.sinks import files, state
from hydrostream.sources.logs import MEASURING_LOG, REGISTRY_LOG, distinct_records, spread

QUARANTINE = "quarantine"
REJECTS = ("source string, partition int, seq bigint, key string, value string, arrival timestamp, reason string, "
           "batch_id int")
ROUTES = ("output string, partition int, seq bigint, key string, value string, arrival timestamp, reason string, "
          "batch_id int")
BALANCES = ("key string, value string, code string, partition int, seq bigint, count bigint, measuring bigint, "
            "date_measuring string, batch_id int")
GEO = ("code string, count bigint, measuring bigint, date_measuring string, "
       "location struct<lat: string, lon: string>, version int")
#: Topic that each output of the application is published to.
TOPICS = {
    "flow": "kstream-measuring-q",
    "high_ph": "kstream-measuring-ph",
    "balance": "kstream-qbalance-temp",
    "geo": "kstream-qbalace-registry-geo",
}


def seen_table(root: str) -> state.StateTable:
    return state.seen_offsets(os.path.join(root, "state", "seen"))


def totals_table(root: str) -> state.StateTable:
    """Totals of each station key's flow readings, stored as increments."""
    return state.StateTable(os.path.join(root, "state", "totals"),
                            "key string, n bigint, total bigint, latest timestamp",
                            {"n": F.sum, "total": F.sum, "latest": F.max})


def registry_table(root: str) -> state.StateTable:
    """Each code's latest registration."""
    return state.StateTable(os.path.join(root, "state", "registry"),
                            "code string, row struct<arrival: timestamp, partition: int, seq: bigint, "
                            "latitude: string, longitude: string>", {"row": F.max})


@contextmanager
def fresh_readings(readings: DataFrame, root: str, batch: int, payload: bool = True,
                   origin: str = "") -> Iterator[DataFrame]:
    """The batch's decoded measurements, each record once and none of an earlier batch.

    They are kept while the block runs, and marked as seen when it ends well.
    Without ``payload`` they lack the document, which balances don't need.
    Records of another ``origin`` have offsets of their own.
    """
    decoded = distinct_records(records.decode_readings(spread(readings)).select(
        F.lit(origin + MEASURING_LOG).alias("log"), "partition", "seq", "key", *(["value"] if payload else []), "arrival",
        "reason", "type_measuring", F.when(F.col("has_measuring"), F.col("measuring")).alias("measuring"),
        "measuring_int", "date_valid", "measured"))
    seen = seen_table(root)
    fresh = state.unseen(decoded, seen, batch).persist()
    try:
        yield fresh
        state.mark_seen(fresh, seen, batch)
    finally:
        fresh.unpersist()


def keyed_flows(fresh: DataFrame, *columns: str) -> DataFrame:
    return fresh.where(F.col("reason").isNull() & F.col("key").isNotNull() & records.is_flow()).select(
        "partition", "seq", "key", "measuring_int", "measured", *columns)


def rejected(fresh: DataFrame) -> DataFrame:
    """The invalid records among decoded ones, with their source and reason."""
    return fresh.where(F.col("reason").isNotNull()).select(
        F.col("log").alias("source"), "partition", "seq", "key", "value", "arrival", "reason")


def write_routes(fresh: DataFrame, path: str, batch: int) -> None:
    """Append flow and high-pH readings and the invalid records, split by ``output``."""
    outputs = F.when(F.col("reason").isNotNull(), F.array(F.lit(QUARANTINE))).otherwise(route_tags())
    files.append_batch(fresh.select(F.explode(outputs).alias("output"), "partition", "seq", "key", "value",
                                    "arrival", "reason"), path, batch, split_by="output")


def write_balance_log(flows: DataFrame, root: str, path: str, batch: int) -> None:
    """Append the batch's balance documents, which go on from the totals of earlier batches.

    Files read in the order of their names give each station's balances in log
    order.  A busy station may fill several of them.
    """
    earlier = totals_table(root).before(flows.sparkSession, batch, flows.select("key"))
    rows = balances.running_totals(flows, earlier=earlier).select(
        F.col("key").alias("code"), "partition", "seq",
        *balances.balance_columns(F.col("count"), F.col("total"), F.col("latest")))
    rows = rows.select(F.col("code").alias("key"), balances.balance_json(
        *map(F.col, ("code", "count", "measuring", "date_measuring"))).alias("value"), "*")
    files.append_batch(rows.repartitionByRange("code", "seq").sortWithinPartitions("code", "seq"), path, batch)


def current_balances(codes: DataFrame, root: str, batch: int) -> DataFrame:
    """Balance of each of the ``codes`` after ``batch``."""
    found = totals_table(root).before(codes.sparkSession, batch + 1, codes.select(F.col("code").alias("key")))
    return found.select(F.col("key").alias("code"),
                        *balances.balance_columns(F.col("n"), F.col("total"), F.col("latest")))


def add_registrations(registry: DataFrame, root: str, batch: int) -> DataFrame:
    """Remember the batch's registrations; gives its codes."""
    found = tables.registry_versions(registry).groupBy("code").agg(
        F.max(F.struct("arrival", "partition", "seq", "latitude", "longitude")).alias("row"))
    registry_table(root).add(found, batch)
    return found.sparkSession.read.parquet(f"{registry_table(root).path}/changes={batch}").select("code")


def write_geo_balances(flows: DataFrame, registry: DataFrame, root: str, path: str, batch: int) -> None:
    """Publish the geo balance of every station that either log changed and both know."""
    changed = add_registrations(registry, root, batch).union(flows.select("key")).distinct()
    places = registry_table(root).before(flows.sparkSession, batch + 1, changed)
    rows = current_balances(changed, root, batch).join(places, "code").select(
        "code", "count", "measuring", "date_measuring",
        tables.location(F.col("row.latitude"), F.col("row.longitude")).alias("location"))
    files.write_version(rows, path, batch)


def registry_rejects(registry: DataFrame, root: str, batch: int, origin: str = "") -> DataFrame:
    """The batch's registry records that can't be decoded, each once; all are marked as seen."""
    seen = state.seen_offsets(os.path.join(root, "state", "seen-registry"))
    fresh = state.unseen(records.registry_rejects(registry).withColumn("log", F.lit(origin + REGISTRY_LOG)), seen, batch)
    state.mark_seen(registry.withColumn("log", F.lit(origin + REGISTRY_LOG)), seen, batch)
    return fresh.select(F.col("log").alias("source"), "partition", "seq", "key", "value", "arrival", "reason")


def written_documents(spark: SparkSession, root: str, batch: int | None = None) -> DataFrame:
    """(output, key, value, batch, seq) of what one batch wrote, or all of them."""
    def read(name: str, schema: str, number: str) -> DataFrame:
        rows = spark.read.schema(schema).parquet(os.path.join(root, name)).withColumnRenamed(number, "batch")
        return rows if batch is None else rows.where(F.col("batch") == batch)

    routes = read("routes", ROUTES, "batch_id").where(F.col("output") != QUARANTINE)
    logged = read("balance_log", BALANCES, "batch_id").withColumn("output", F.lit("balance"))
    geo = read("geo", GEO, "version").select(
        F.lit("geo").alias("output"), F.col("code").alias("key"),
        tables.geo_json(*map(F.col, ("code", "count", "measuring", "date_measuring", "location"))).alias("value"),
        "batch", F.lit(None).cast("bigint").alias("seq"))
    return routes.select(geo.columns).unionByName(logged.select(geo.columns)).unionByName(geo)


def publish(spark: SparkSession, root: str, batch: int, send: Callable[[DataFrame, int], None]) -> None:
    """Hand what a batch wrote to ``send`` as (topic, key, value), in order per topic and key.

    A key's records lie in one partition, sorted, as they will in the topic.
    A batch that is run again is sent again.
    """
    topic = F.element_at(F.create_map(*(F.lit(x) for pair in TOPICS.items() for x in pair)), F.col("output"))
    rows = written_documents(spark, root, batch).select(topic.alias("topic"), "key", "value", "seq")
    apart = F.when(F.col("key").isNull(), F.col("seq") % 1024)  # records without a key have no order to keep
    send(rows.repartition("topic", "key", apart).sortWithinPartitions("topic", "key", "seq").drop("seq"), batch)


def run_application(readings: DataFrame, registry: DataFrame, root: str, batch: int, origin: str = "") -> None:
    """Route the batch, continue the balance log and keep the geo balances current.

    Writes ``routes``, ``balance_log``, ``geo`` and ``registry_rejects`` under
    ``root``.
    """
    with fresh_readings(readings, root, batch, origin=origin) as fresh:
        write_routes(fresh, os.path.join(root, "routes"), batch)
        flows = keyed_flows(fresh)
        write_balance_log(flows, root, os.path.join(root, "balance_log"), batch)
        totals_table(root).add(balances.key_totals(flows), batch)
        write_geo_balances(flows, registry, root, os.path.join(root, "geo"), batch)
        files.append_batch(registry_rejects(registry, root, batch, origin), os.path.join(root, "registry_rejects"), batch)


def application_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Invalid records of both logs that the application set aside, with their reason."""
    readings = spark.read.schema(ROUTES).parquet(os.path.join(root, "routes")).where(
        F.col("output") == QUARANTINE).withColumn("source", F.lit(MEASURING_LOG))
    registry = spark.read.schema(REJECTS).parquet(os.path.join(root, "registry_rejects"))
    columns = [c for c in registry.columns if c != "batch_id"]
    return readings.select(columns).unionByName(registry.select(columns))


def repair_rejects(spark: SparkSession, root: str, batch: int) -> None:
    """Mend what the application set aside before ``batch`` and run that as its next batch.

    Writes ``repairs`` under ``root``: every record set aside so far, with its
    mended value or null.  A record once repaired isn't processed again.
    """
    path = os.path.join(root, "repairs")
    files.append_batch(repair.repaired(application_rejects(spark, root)), path, batch)
    mended = spark.read.parquet(f"{path}/batch_id={batch}").where("repaired is not null").withColumn(
        "value", F.col("repaired"))
    readings, registry = (mended.where(F.col("source") == log).select(*ENVELOPE_COLUMNS)
                          for log in (MEASURING_LOG, REGISTRY_LOG))
    run_application(readings, registry, root, batch, origin="repaired ")
