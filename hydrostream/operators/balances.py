"""Per-station flow balances: the current balance and its running history.

A balance is the number of valid keyed flow readings of a station key, the
sum of their values truncated toward zero and the greatest measurement time,
never before the epoch.  Readings resent under a new offset all count; rows
landed twice under the same offset count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrostream.functions import instants
from hydrostream.operators.records import keyed_flow_readings

# Rows of one station's log that one task orders at a time when computing
# running values.  Bounds the work of a task however busy the station is.
SEGMENT_ROWS = 1 << 16


def balance_columns(count: F.Column, total: F.Column, latest: F.Column) -> list[F.Column]:
    return [
        count.cast("bigint").alias("count"),
        total.cast("bigint").alias("measuring"),
        instants.format_instant(F.greatest(latest, instants.epoch())).alias("date_measuring"),
    ]


def station_balance(measuring_log: DataFrame) -> DataFrame:
    """One row per station key: count, truncated sum and latest time.

    Plans as a partial aggregate before one shuffle on the key, so a station
    sending a third of all rows still reduces to one row per map task.
    """
    return balances_of(keyed_flow_readings(measuring_log, "measuring_int", "measured"))


def balances_of(flows: DataFrame) -> DataFrame:
    """The balances that keyed flow readings, one row per record, add up to."""
    return key_totals(flows).select(F.col("key").alias("code"),
                                    *balance_columns(F.col("n"), F.col("total"), F.col("latest")))


def key_totals(flows: DataFrame) -> DataFrame:
    """Count ``n``, truncated sum ``total`` and greatest time ``latest`` per key."""
    return flows.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("measuring_int").cast("bigint").alias("total"),
        F.max("measured").alias("latest"))


def running_totals(flows: DataFrame, segment_rows: int = SEGMENT_ROWS,
                   earlier: DataFrame | None = None) -> DataFrame:
    """Running count, truncated sum and greatest time per key, in seq order.

    ``flows`` holds ``key, seq, measuring_int, measured`` and one row per
    record.  A station's readings are cut into segments of ``segment_rows``
    offsets: each segment is totalled, the totals are accumulated across
    segments, and only then are the rows of one segment ordered, in their
    own task.  The result is exact; no task orders more than one segment.
    Adds ``count``, ``total`` and ``latest`` (a timestamp).  ``earlier`` has
    the totals (see ``key_totals``) that the running values go on from.
    """
    seg = F.floor(F.col("seq") / F.lit(segment_rows)).cast("bigint")
    rows = flows.withColumn("_seg", seg)
    per_segment = rows.groupBy("key", "_seg").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("measuring_int").alias("_s"),
        F.max("measured").alias("_t"))
    before = Window.partitionBy("key").orderBy("_seg").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = per_segment.select(
        "key", "_seg",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n0"),
        F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s0"),
        F.max("_t").over(before).alias("_t0"))
    if earlier is not None:
        before_all = earlier.select("key", F.col("n").alias("_n1"), F.col("total").alias("_s1"),
                                    F.col("latest").alias("_t1"))
        carried = carried.join(before_all, "key", "left").select(
            "key", "_seg", (F.col("_n0") + F.coalesce("_n1", F.lit(0))).alias("_n0"),
            (F.col("_s0") + F.coalesce("_s1", F.lit(0))).alias("_s0"), F.greatest("_t0", "_t1").alias("_t0"))
    within = Window.partitionBy("key", "_seg").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    joined = rows.join(carried, ["key", "_seg"])
    return joined.select(
        *[c for c in flows.columns],
        (F.col("_n0") + F.count(F.lit(1)).over(within)).alias("count"),
        (F.col("_s0") + F.sum("measuring_int").over(within)).alias("total"),
        F.greatest(F.col("_t0"), F.max("measured").over(within)).alias("latest"),
    )


def running_balance_changes(measuring_log: DataFrame,
                            segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Running balances with each reading's partition and arrival."""
    flows = keyed_flow_readings(measuring_log, "arrival", "measuring_int", "measured")
    totals = running_totals(flows, segment_rows)
    return totals.select(
        F.col("key").alias("code"), "partition", "seq", "arrival",
        *balance_columns(F.col("count"), F.col("total"), F.col("latest")))


def running_balance(measuring_log: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """One row per valid keyed flow reading with its station's running balance."""
    changes = running_balance_changes(measuring_log, segment_rows)
    return changes.select("code", "seq", "count", "measuring", "date_measuring")


def balance_json(code: F.Column, count: F.Column, measuring: F.Column,
                 date_measuring: F.Column) -> F.Column:
    """The balance document, fields in their published order, no spaces."""
    return F.to_json(F.struct(code.alias("code"), count.alias("count"),
                              measuring.alias("measuring"),
                              date_measuring.alias("date_measuring")))


def balance_log(measuring_log: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Balance log records: one balance document per keyed flow reading."""
    rb = running_balance(measuring_log, segment_rows)
    return rb.withColumn("value", balance_json(F.col("code"), F.col("count"),
                                               F.col("measuring"), F.col("date_measuring")))


def hourly_flow_profile(measuring_log: DataFrame) -> DataFrame:
    """Flow balance per station and UTC hour of measurement, for load curves."""
    flows = keyed_flow_readings(measuring_log, "measuring_int", "measured")
    agg = flows.groupBy("key", F.date_trunc("hour", "measured").alias("hour")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("measuring_int").alias("_s"),
        F.max("measured").alias("_t"))
    return agg.select(F.col("key").alias("code"), "hour",
                      F.col("_n").alias("count"), F.col("_s").cast("bigint").alias("measuring"),
                      instants.format_instant(F.col("_t")).alias("date_measuring"))


def daily_flow_balance(measuring_log: DataFrame) -> DataFrame:
    """Flow balance per station and UTC day of measurement."""
    flows = keyed_flow_readings(measuring_log, "measuring_int", "measured")
    agg = flows.groupBy("key", F.to_date("measured").alias("day")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("measuring_int").alias("_s"),
        F.max("measured").alias("_t"))
    return agg.select(F.col("key").alias("code"), "day",
                      F.col("_n").alias("count"), F.col("_s").cast("bigint").alias("measuring"),
                      instants.format_instant(F.col("_t")).alias("date_measuring"))


def station_balance_deduped(measuring_log: DataFrame) -> DataFrame:
    """Balance counting each distinct (key, payload) once, with the resend count.

    The first aggregate on (key, SHA-256 of the payload) collapses resends;
    its partial step already merges copies inside each map task.
    """
    payload = F.sha2(F.col("value"), 256).alias("_payload")
    flows = keyed_flow_readings(measuring_log, "measuring_int", "measured", payload)
    per_value = flows.groupBy("key", "_payload").agg(
        F.count(F.lit(1)).alias("_copies"), F.first("measuring_int").alias("_m"),
        F.max("measured").alias("_t"))
    agg = per_value.groupBy("key").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_m").alias("_s"), F.max("_t").alias("_t"),
        F.sum("_copies").alias("_all"))
    return agg.select(F.col("key").alias("code"),
                      *balance_columns(F.col("_n"), F.col("_s"), F.col("_t")),
                      (F.col("_all") - F.col("_n")).alias("resent"))
