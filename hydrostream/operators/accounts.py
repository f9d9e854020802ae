"""Balances and activity summed up for planning: by network, by zone and by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrostream.operators import balances, models, tables
from hydrostream.operators.records import decode_readings
from hydrostream.sources.logs import distinct_records


def network_balances(measuring_log: DataFrame, station_assets: DataFrame) -> DataFrame:
    """Flow balances per network region and kind of station.

    A station counts under its latest entry in the asset register (greatest
    changed_at, then change_id), whole; stations without one have neither.
    """
    entries = station_assets.where("code is not null").groupBy("code").agg(
        F.max(F.struct("changed_at", "change_id", "network", "kind")).alias("_e"))
    placed = balances.station_balance(measuring_log).join(entries, "code", "left")
    return placed.groupBy(F.col("_e.network").alias("network"), F.col("_e.kind").alias("kind")).agg(
        F.count(F.lit(1)).alias("stations"), F.sum("count").alias("count"),
        F.sum("measuring").alias("measuring"),
        F.max_by("date_measuring", F.to_timestamp("date_measuring")).alias("date_measuring"))


def zone_balances(measuring_log: DataFrame, registry_log: DataFrame) -> DataFrame:
    """Geo balances per maintenance zone; stations without a zone share a row."""
    zones = models.location_clusters(registry_log).select("code", "zone")
    return tables.geo_balances(measuring_log, registry_log).join(zones, "code", "left").groupBy("zone").agg(
        F.array_sort(F.collect_list("code")).alias("codes"), F.count(F.lit(1)).alias("stations"),
        F.sum("count").alias("count"), F.sum("measuring").alias("measuring"))


def daily_uptime(measuring_log: DataFrame) -> DataFrame:
    """Share of each day's hours in which a station's readings arrived.

    Days run from a station's first valid reading to the log's last day, so a
    station that fell silent keeps its rows, with 0 hours.
    """
    decoded = decode_readings(measuring_log)
    rows = distinct_records(decoded.where("reason is null and key is not null").select(
        "partition", "seq", F.col("key").alias("code"), F.date_trunc("hour", "arrival").alias("hour")))
    hours = rows.groupBy("code", "hour").count().groupBy("code", F.to_date("hour").alias("day")).agg(
        F.count(F.lit(1)).alias("hours"))
    last = measuring_log.agg(F.to_date(F.max("arrival"))).first()[0]
    days = hours.groupBy("code").agg(F.min("day").alias("first")).select(
        "code", F.explode(F.sequence("first", F.lit(last))).alias("day"))
    return days.join(hours, ["code", "day"], "left").select(
        "code", "day", F.coalesce("hours", F.lit(0)).cast("bigint").alias("hours")).withColumn(
        "uptime", F.col("hours") / 24)
