"""Histories: where stations stood and moved, what they were, and how daily balances were restated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrostream.functions import instants
from hydrostream.operators.tables import registry_versions
from hydrostream.sources.logs import distinct_records

# Width of the time slices in which a busy station's rows are put in order.
SLICE_SECONDS = 3600
REGISTRY_SLICE_SECONDS = 30 * 24 * 3600


def _sliced(rows: DataFrame, time: str, seconds: int) -> DataFrame:
    return rows.withColumn("_slice", F.floor(F.unix_seconds(time) / F.lit(seconds)))


def carry_on(rows: DataFrame, key: str, order: list[str], values: list[str], seconds: int) -> DataFrame:
    """Adds ``<value>_before``: the last value that is not null on the key's earlier rows.

    ``order`` starts with a time.  Values are carried on within slices of so
    many seconds first, then from slice to slice, so no task orders more than
    one slice of a key.
    """
    sliced = _sliced(rows, order[0], seconds)
    within = Window.partitionBy(key, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    last = sliced.groupBy(key, "_slice").agg(*(
        F.max_by(v, F.when(F.col(v).isNotNull(), F.struct(*order))).alias(v) for v in values))
    earlier = last.select(key, "_slice", *(
        F.last(v, ignorenulls=True).over(across).alias(f"_{v}_earlier") for v in values))
    own = sliced.select("*", *(F.last(v, ignorenulls=True).over(within).alias(f"_{v}_own") for v in values))
    return own.join(earlier, [key, "_slice"]).select(
        *rows.columns, *(F.coalesce(f"_{v}_own", f"_{v}_earlier").alias(f"{v}_before") for v in values))


def located(readings: DataFrame, registry_log: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """The readings with the latitude and longitude in force when they were measured.

    ``readings`` has code and measured.  In force is the code's latest
    registration, by (arrival, partition, seq), among those that had arrived by
    then; without one, or without code or time, both are null.
    """
    place = "struct<latitude: string, longitude: string>"
    placed = readings.where(F.col("code").isNotNull() & F.col("measured").isNotNull())
    # On equal times registrations come first.
    times = placed.select(
        "code", F.col("measured").alias("time"), F.lit(1).alias("side"), F.lit(None).cast("int").alias("p"),
        F.lit(None).cast("bigint").alias("s"), F.lit(None).cast(place).alias("place"),
        F.struct(*readings.columns).alias("reading"))
    registered = registry_versions(registry_log).select(
        "code", F.col("arrival").alias("time"), F.lit(0).alias("side"), F.col("partition").alias("p"),
        F.col("seq").alias("s"), F.struct("latitude", "longitude").alias("place"),
        F.lit(None).cast(times.schema["reading"].dataType).alias("reading"))
    found = carry_on(times.unionByName(registered), "code", ["time", "side", "p", "s"], ["place"], slice_seconds)
    rest = readings.where(F.col("code").isNull() | F.col("measured").isNull()).withColumn(
        "place_before", F.lit(None).cast(place))
    return found.where("side = 1").select("reading.*", "place_before").unionByName(rest).select(
        *readings.columns, "place_before.latitude", "place_before.longitude")


def station_periods(registry_log: DataFrame, assets: DataFrame,
                    slice_seconds: int = REGISTRY_SLICE_SECONDS) -> DataFrame:
    """Every period in which a station's place, kind and network stayed the same.

    The place is that of the code's latest registration by (arrival, partition,
    seq), kind and network those of its latest change in the asset register by
    (changed_at, change_id); each replaces the one before whole.  ``valid_to`` is
    the start of the next period, null for the last.
    """
    places = registry_versions(registry_log).groupBy("code", F.col("arrival").alias("time")).agg(
        F.max(F.struct("partition", "seq", "latitude", "longitude")).alias("place"))
    entries = assets.where("code is not null").groupBy("code", F.col("changed_at").alias("time")).agg(
        F.max(F.struct("change_id", "kind", "network")).alias("entry"))
    moments = places.join(entries, ["code", "time"], "full")
    fields = {"latitude": "place", "longitude": "place", "kind": "entry", "network": "entry"}
    carried = carry_on(moments, "code", ["time"], ["place", "entry"], slice_seconds).select(
        "code", "time", (F.col("place_before").isNull() & F.col("entry_before").isNull()).alias("first"),
        *(F.coalesce(side, f"{side}_before")[name].alias(name) for name, side in fields.items()),
        *(F.col(f"{side}_before")[name].alias(f"{name}_before") for name, side in fields.items()))
    same = F.lit(True)
    for name in fields:
        same &= F.col(name).eqNullSafe(F.col(f"{name}_before"))
    starts = _sliced(carried.where(F.col("first") | ~same), "time", slice_seconds)
    later = starts.groupBy("code", "_slice").agg(F.min("time").alias("_start")).select(
        "code", "_slice", F.lead("_start").over(Window.partitionBy("code").orderBy("_slice")).alias("_later"))
    follows = F.lead("time").over(Window.partitionBy("code", "_slice").orderBy("time"))
    return starts.withColumn("_next", follows).join(later, ["code", "_slice"]).select(
        "code", F.col("time").alias("valid_from"), F.coalesce("_next", "_later").alias("valid_to"), *fields)


def station_moves(registry_log: DataFrame, slice_seconds: int = REGISTRY_SLICE_SECONDS) -> DataFrame:
    """First registration and every later change of coordinates per station."""
    versions = distinct_records(registry_versions(registry_log)).withColumn(
        "place", F.struct("latitude", "longitude"))
    before = {f"prev_{name}": F.col("place_before")[name] for name in ("latitude", "longitude")}
    found = carry_on(versions, "code", ["arrival", "partition", "seq"], ["place"], slice_seconds).withColumns(before)
    first = F.col("place_before").isNull()
    moved = ~(F.col("latitude").eqNullSafe(F.col("prev_latitude"))
              & F.col("longitude").eqNullSafe(F.col("prev_longitude")))
    return found.where(first | moved).select(
        "code", F.when(first, "registered").otherwise("moved").alias("kind"), "partition", "seq", "arrival",
        *before, "latitude", "longitude")


def daily_versions(flows: DataFrame, earlier: DataFrame) -> DataFrame:
    """Daily balances as published on each date that brought readings of a station's day.

    ``flows`` has key, measured, measuring_int and arrival; ``earlier`` what was
    published of the same days before: key, day, n, total, latest and versions.
    Days are summed per date of arrival first, so what is put in order is one
    row per station, day and date.
    """
    dated = flows.groupBy("key", F.to_date("measured").alias("day"), F.to_date("arrival").alias("published_on")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("measuring_int").alias("_s"), F.max("measured").alias("_t"))
    by_date = Window.partitionBy("key", "day").orderBy("published_on")
    upto = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return dated.join(earlier, ["key", "day"], "left").select(
        F.col("key").alias("code"), "day", "published_on",
        (F.coalesce("versions", F.lit(0)) + F.row_number().over(by_date)).cast("bigint").alias("version"),
        (F.coalesce("n", F.lit(0)) + F.sum("_n").over(upto)).cast("bigint").alias("count"),
        (F.coalesce("total", F.lit(0)) + F.sum("_s").over(upto)).cast("bigint").alias("measuring"),
        instants.format_instant(F.greatest("latest", F.max("_t").over(upto))).alias("date_measuring"))
