"""Keyed tables derived from the logs, and the geolocated balance join.

``latest_registry`` reduces the registry log to one row per code: the whole
row of its latest record by (arrival, partition, seq).  ``geo_balances``
joins the current balance of each station to its current registry row.
``geo_balance_changes`` replays the history of that join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrostream.operators.balances import running_balance_changes, station_balance
from hydrostream.operators.records import REGISTRY_FIELDS, decode_registry, parse_registry

# Width of the time slices in which registry and balance changes are merged
# in order; a busy station's history is split into slices of this width.
CHANGE_SEGMENT_SECONDS = 3600


def registry_versions(registry_log: DataFrame) -> DataFrame:
    """Decodable registry records with a code, copies not removed.

    Enough for reductions that pick one record, where copies are harmless.
    """
    decoded = parse_registry(registry_log).where(F.col("decodable") & F.col("code").isNotNull())
    return decoded.select("partition", "seq", "arrival", *REGISTRY_FIELDS)


def registry_table(registry_log: DataFrame) -> DataFrame:
    """Current registry row per code with the arrival, partition and seq of its record.

    The latest record replaces the row whole: its null fields stay null.
    ``max`` over a struct led by the order columns merges partially on the
    map side, so a code with many versions does not gather in one task.
    """
    versions = registry_versions(registry_log)
    latest = versions.groupBy("code").agg(
        F.max(F.struct("arrival", "partition", "seq", "latitude", "longitude")).alias("_r"))
    return latest.select("code", "_r.latitude", "_r.longitude",
                         "_r.arrival", "_r.partition", "_r.seq")


def latest_registry(registry_log: DataFrame) -> DataFrame:
    return registry_table(registry_log).select("code", "latitude", "longitude")


def location(lat: F.Column, lon: F.Column) -> F.Column:
    return F.struct(lat.alias("lat"), lon.alias("lon"))


def geo_projection(balance: DataFrame, registry: DataFrame) -> DataFrame:
    """Shape matched balance and registry rows into the result record.

    Inner equi-join on the exact code.  Both inputs come out of aggregations
    keyed on the code, so a shuffled join reuses their partitioning; adaptive
    execution broadcasts a side only once its real size is known to be small.
    """
    joined = balance.join(registry, "code", "inner")
    return joined.select("code", "count", "measuring", "date_measuring",
                         location(F.col("latitude"), F.col("longitude")).alias("location"))


def geo_balances(measuring_log: DataFrame, registry_log: DataFrame) -> DataFrame:
    return geo_projection(station_balance(measuring_log), latest_registry(registry_log))


def geo_json(code: F.Column, count: F.Column, measuring: F.Column,
             date_measuring: F.Column, loc: F.Column) -> F.Column:
    """The geo balance document in its fixed field order.

    Null top-level fields are left out; a null lat or lon is written as null.
    """
    head = F.to_json(F.struct(code.alias("code"), count.alias("count"),
                              measuring.alias("measuring"),
                              date_measuring.alias("date_measuring")))
    loc_json = F.to_json(loc, {"ignoreNullFields": "false"})
    opener = F.when(F.length(head) > 2, F.lit(",")).otherwise(F.lit(""))
    body = F.regexp_replace(head, r"\}$", "")
    return F.when(loc.isNull(), head).otherwise(
        F.concat(body, opener, F.lit('"location":'), loc_json, F.lit("}")))


def encode_geo_json(geo: DataFrame) -> DataFrame:
    """Keyed JSON documents for geo balance rows."""
    return geo.select(F.col("code").alias("key"),
                      geo_json(F.col("code"), F.col("count"), F.col("measuring"),
                               F.col("date_measuring"), F.col("location")).alias("value"))


def _order(side: F.Column, first: F.Column, second: F.Column) -> F.Column:
    """Sort key of a change: arrival, then side (registry 0 before balance 1),
    then the side's own offsets."""
    return F.struct(F.col("arrival"), side.alias("side"), first.cast("bigint").alias("o1"),
                    second.cast("bigint").alias("o2")).alias("_ord")


def geo_balance_changes(measuring_log: DataFrame, registry_log: DataFrame,
                        segment_seconds: int = CHANGE_SEGMENT_SECONDS) -> DataFrame:
    """The history of the geo balance table, one row per change with a partner.

    A balance change pairs with the station's latest registry change at or
    before its arrival; a registry change with the latest balance change
    strictly before its arrival (on equal arrival the registry comes first).

    Both kinds of change are merged into one stream per code ordered by
    (arrival, side, offsets) and the latest value of each side is carried
    forward.  Carrying forward is associative, so it runs per time slice of
    ``segment_seconds``: each slice carries within itself, the last value of
    every slice is carried across slices (one small row per code and slice),
    and the two are combined.  No task orders more than one slice of one
    station.
    """
    bal = running_balance_changes(measuring_log).select(
        "code", "arrival", F.lit(1).alias("_side"),
        _order(F.lit(1), F.col("seq"), F.col("partition")),
        F.struct("partition", "seq", "count", "measuring", "date_measuring").alias("_bal"),
        F.lit(None).cast("struct<partition:int,seq:bigint,lat:string,lon:string>").alias("_reg"))
    reg = decode_registry(registry_log).where(F.col("code").isNotNull()).select(
        "code", "arrival", F.lit(0).alias("_side"),
        _order(F.lit(0), F.col("partition"), F.col("seq")),
        F.lit(None).cast(
            "struct<partition:int,seq:bigint,count:bigint,measuring:bigint,"
            "date_measuring:string>").alias("_bal"),
        F.struct("partition", "seq", F.col("latitude").alias("lat"),
                 F.col("longitude").alias("lon")).alias("_reg"))
    changes = bal.unionByName(reg).withColumn(
        "_slice", F.floor(F.unix_seconds("arrival") / F.lit(segment_seconds)).cast("bigint"))

    in_slice = Window.partitionBy("code", "_slice").orderBy("_ord").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    carried_in = changes.select(
        "*",
        F.last("_reg", ignorenulls=True).over(in_slice).alias("_reg_in"),
        F.last("_bal", ignorenulls=True).over(in_slice).alias("_bal_in"))

    per_slice = changes.groupBy("code", "_slice").agg(
        F.max_by("_reg", F.when(F.col("_reg").isNotNull(), F.col("_ord"))).alias("_reg_last"),
        F.max_by("_bal", F.when(F.col("_bal").isNotNull(), F.col("_ord"))).alias("_bal_last"))
    earlier = Window.partitionBy("code").orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = per_slice.select(
        "code", "_slice",
        F.last("_reg_last", ignorenulls=True).over(earlier).alias("_reg_prev"),
        F.last("_bal_last", ignorenulls=True).over(earlier).alias("_bal_prev"))

    full = carried_in.join(carry, ["code", "_slice"], "left").select(
        "code", "arrival", "_side", "_bal", "_reg",
        F.coalesce("_reg_in", "_reg_prev").alias("_reg_eff"),
        F.coalesce("_bal_in", "_bal_prev").alias("_bal_eff"))
    is_bal = F.col("_side") == 1
    bal_row = F.when(is_bal, F.col("_bal")).otherwise(F.col("_bal_eff"))
    reg_row = F.when(is_bal, F.col("_reg_eff")).otherwise(F.col("_reg"))
    out = full.where(bal_row.isNotNull() & reg_row.isNotNull()).select(
        F.when(is_bal, "balance").otherwise("registry").alias("side"),
        F.when(is_bal, F.col("_bal.partition")).otherwise(F.col("_reg.partition"))
        .alias("partition"),
        F.when(is_bal, F.col("_bal.seq")).otherwise(F.col("_reg.seq")).alias("seq"),
        "arrival", "code",
        bal_row.getField("count").alias("count"),
        bal_row.getField("measuring").alias("measuring"),
        bal_row.getField("date_measuring").alias("date_measuring"),
        location(reg_row.getField("lat"), reg_row.getField("lon")).alias("location"))
    return out
