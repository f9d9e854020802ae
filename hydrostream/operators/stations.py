"""Station-level reports: activity, silence, alerts and location views.

Every report is a keyed aggregate (partial aggregation before one shuffle)
or a join of such aggregates, so its cost grows with the log and its skew
never concentrates one station's raw rows in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrostream.operators import balances, tables
from hydrostream.operators.records import (
    PH_THRESHOLD, PH_TYPE, decode_readings, is_flow, is_high_ph, keyed_flow_readings,
)
from hydrostream.sources.logs import distinct_records


def _valid(measuring_log: DataFrame, *columns: str) -> DataFrame:
    """Valid measurement records, one row per record, narrowed to ``columns``."""
    decoded = decode_readings(measuring_log).where(F.col("reason").isNull())
    cols = list(dict.fromkeys(["partition", "seq", *columns]))
    return distinct_records(decoded.select(*cols))


def top_flow_stations(measuring_log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` stations with the greatest truncated flow total.

    The ranking runs over station balances (one row per station), and
    ``limit`` after the sort plans as a top-k: each task keeps its best ``n``.
    """
    bal = balances.station_balance(measuring_log)
    ranked = bal.orderBy(F.col("measuring").desc(), F.col("code").asc()).limit(n)
    w = Window.orderBy(F.col("measuring").desc(), F.col("code").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"),
                         "code", "count", "measuring", "date_measuring")


def ph_exceedance_rate(measuring_log: DataFrame) -> DataFrame:
    """Per station, pH readings sent and the share above the threshold."""
    rows = _valid(measuring_log, "key", "type_measuring", "measuring").where(
        F.col("key").isNotNull() & (F.col("type_measuring") == PH_TYPE))
    agg = rows.groupBy("key").agg(
        F.count(F.lit(1)).alias("ph_readings"),
        F.count(F.when(is_high_ph(), 1)).alias("above"))
    return agg.select(F.col("key").alias("code"), "ph_readings", "above",
                      (F.col("above") / F.col("ph_readings")).cast("double").alias("share"))


def flow_stats(measuring_log: DataFrame) -> DataFrame:
    """Least, greatest and mean untruncated flow per station, NaN left out."""
    flows = keyed_flow_readings(measuring_log, "measuring")
    finite = F.when(~F.isnan("measuring"), F.col("measuring"))
    agg = flows.groupBy("key").agg(
        F.count(F.lit(1)).alias("readings"), F.min(finite).alias("min_flow"),
        F.max(finite).alias("max_flow"), F.avg(finite).alias("mean_flow"))
    return agg.withColumnRenamed("key", "code")


def hourly_high_ph(measuring_log: DataFrame) -> DataFrame:
    """High-pH alerts per station and UTC hour of measurement."""
    decoded = decode_readings(measuring_log)
    rows = distinct_records(decoded.where(
        F.col("reason").isNull() & is_high_ph() & F.col("key").isNotNull()
        & F.col("date_valid")).select("partition", "seq", "key", "measuring", "measured"))
    agg = rows.groupBy("key", F.date_trunc("hour", "measured").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.max("measuring").alias("max_ph"))
    return agg.select(F.col("key").alias("code"), "hour", "readings", "max_ph")


def high_ph_station_map(measuring_log: DataFrame, registry_log: DataFrame) -> DataFrame:
    """Registered stations with high-pH alerts: count, peak, last alert, location."""
    decoded = decode_readings(measuring_log)
    rows = distinct_records(decoded.where(
        F.col("reason").isNull() & is_high_ph() & F.col("key").isNotNull()
    ).select("partition", "seq", "key", "measuring", "measured", "date_valid"))
    alerts = rows.groupBy("key").agg(
        F.count(F.lit(1)).alias("alerts"), F.max("measuring").alias("max_ph"),
        F.max(F.when(F.col("date_valid"), F.col("measured"))).alias("last_alert"))
    reg = tables.latest_registry(registry_log)
    joined = alerts.withColumnRenamed("key", "code").join(reg, "code")
    return joined.select("code", "alerts", "max_ph", "last_alert",
                         tables.location(F.col("latitude"), F.col("longitude")).alias("location"))


def unregistered_stations(measuring_log: DataFrame, registry_log: DataFrame) -> DataFrame:
    """Stations with flow balances but no current registry row."""
    bal = balances.station_balance(measuring_log)
    reg = tables.latest_registry(registry_log).select("code")
    return bal.join(reg, "code", "left_anti")


def silent_stations(measuring_log: DataFrame, registry_log: DataFrame) -> DataFrame:
    """Registered stations without valid keyed flow readings, with their other readings."""
    reg = tables.latest_registry(registry_log)
    valid = _valid(measuring_log, "key", "type_measuring").where(F.col("key").isNotNull())
    per_key = valid.groupBy("key").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(is_flow(), 1)).alias("_flows"))
    with_flows = per_key.where(F.col("_flows") > 0).select(F.col("key").alias("code"))
    silent = reg.join(with_flows, "code", "left_anti")
    counts = per_key.select(F.col("key").alias("code"), "readings")
    return silent.join(counts, "code", "left").select(
        "code", "latitude", "longitude",
        F.coalesce(F.col("readings"), F.lit(0)).cast("bigint").alias("readings"))


def max_arrival(log: DataFrame):
    """Greatest arrival of any row, a single scalar taken from the log."""
    return log.agg(F.max("arrival")).first()[0]


def stale_stations(measuring_log: DataFrame, registry_log: DataFrame,
                   hours: int = 24) -> DataFrame:
    """Registered stations with no valid record in the last ``hours`` of the log."""
    reference = max_arrival(measuring_log)
    reg = tables.latest_registry(registry_log).select("code")
    last = _valid(measuring_log, "key", "arrival").where(F.col("key").isNotNull()) \
        .groupBy("key").agg(F.max("arrival").alias("last_arrival"))
    joined = reg.join(last.withColumnRenamed("key", "code"), "code", "left")
    ref = F.lit(reference).cast("timestamp")
    silent_seconds = F.unix_micros(ref) - F.unix_micros(F.col("last_arrival"))
    return joined.where(
        F.col("last_arrival").isNull()
        | (silent_seconds > F.lit(hours * 3600 * 1_000_000))
    ).select("code", "last_arrival",
             F.floor(silent_seconds / F.lit(3600 * 1_000_000)).cast("bigint").alias("hours_silent"))


def reading_gaps(measuring_log: DataFrame, hours: float = 12.0) -> DataFrame:
    """Stretches of more than ``hours`` between consecutive flow readings.

    Consecutive readings are found per station in time order.  To keep a busy
    station out of a single task the readings are first reduced to distinct
    times (resent copies share a time), then each day's first and last time
    carries the gap across day boundaries, so the ordered window runs per
    (station, day) and a small second pass per station links the days.
    """
    flows = keyed_flow_readings(measuring_log, "measured")
    times = flows.select("key", "measured").distinct()
    times = times.withColumn("_day", F.to_date("measured"))
    within = Window.partitionBy("key", "_day").orderBy("measured")
    in_day = times.select("key", "_day", F.lag("measured").over(within).alias("gap_start"),
                          F.col("measured").alias("gap_end"))
    days = times.groupBy("key", "_day").agg(F.min("measured").alias("_first"),
                                            F.max("measured").alias("_last"))
    across = Window.partitionBy("key").orderBy("_day")
    between = days.select("key", F.lag("_last").over(across).alias("gap_start"),
                          F.col("_first").alias("gap_end"))
    pairs = in_day.select("key", "gap_start", "gap_end").unionByName(between) \
        .where(F.col("gap_start").isNotNull())
    micros = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    limit = int(hours * 3600 * 1_000_000)
    return pairs.where(micros > F.lit(limit)).select(
        F.col("key").alias("code"), "gap_start", "gap_end",
        F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("gap_seconds"))


def geo_grid_balances(measuring_log: DataFrame, registry_log: DataFrame,
                      cell: str = "0.1") -> DataFrame:
    """Geo balances summed over a grid of ``cell`` degrees.

    Coordinates are parsed as exact decimals, so a cell edge such as -3.05
    falls into the cell below (-3.1) without binary rounding.
    """
    geo = tables.geo_balances(measuring_log, registry_log)
    size = Decimal(cell)

    def cell_of(text: F.Column) -> F.Column:
        t = F.regexp_replace(text, r"^\s+|\s+$", "")
        number = F.when(t.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"),
                        t.try_cast("decimal(38,12)"))
        return (F.floor(number / F.lit(size)) * F.lit(size)).cast("double")

    lat = cell_of(F.col("location.lat"))
    lon = cell_of(F.col("location.lon"))
    both = lat.isNotNull() & lon.isNotNull()
    cells = geo.select(F.when(both, lat).alias("cell_lat"), F.when(both, lon).alias("cell_lon"),
                       "count", "measuring")
    return cells.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("stations"), F.sum("count").cast("bigint").alias("count"),
        F.sum("measuring").cast("bigint").alias("measuring"))


def station_last_seen(measuring_log: DataFrame) -> DataFrame:
    """Per key: valid records, last arrival, last measured time and types sent."""
    valid = _valid(measuring_log, "key", "arrival", "type_measuring", "measured") \
        .where(F.col("key").isNotNull())
    agg = valid.groupBy("key").agg(
        F.count(F.lit(1)).alias("readings"), F.max("arrival").alias("last_arrival"),
        F.max("measured").alias("last_measured"),
        F.array_sort(F.collect_set("type_measuring")).alias("types"))
    return agg.withColumnRenamed("key", "code")
