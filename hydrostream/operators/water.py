"""Water reports from readings in time: flow volumes, quality sheets, high-pH alarms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrostream.operators.records import decode_readings, is_high_ph, keyed_flow_readings, PH_TYPE
from hydrostream.sources.logs import distinct_records

HOUR = 3_600_000_000  # microseconds
DAY = 24 * HOUR
#: Types that stations send, by their name in the quality sheet.
MEASUREMENT_TYPES = ["ph", "tu", "h1", "hr", "ta", "t", "q"]


def finite(value: str) -> Column:
    """Whether a value is a number other than NaN and the infinities."""
    return F.abs(value) < float("inf")  # NaN sorts above infinity


def _date(day: Column) -> Column:
    return F.date_from_unix_date(day.cast("int"))


def daily_quality_report(measuring_log: DataFrame) -> DataFrame:
    """Mean value of each measurement type per station and UTC day, side by side.

    Only numbers count.  Spellings of a type that differ in ASCII case or
    surrounding spaces are one type; types that stations do not send are left
    out, and so is a day without any reading.
    """
    kind = F.lower(F.trim("type_measuring"))
    rows = decode_readings(measuring_log).where(
        F.col("reason").isNull() & F.col("key").isNotNull() & F.col("date_valid")
        & F.col("measuring_numeric") & finite("measuring") & kind.isin(MEASUREMENT_TYPES))
    rows = distinct_records(rows.select(
        "partition", "seq", "key", F.to_date("measured").alias("day"), kind.alias("kind"), "measuring"))
    return rows.groupBy(F.col("key").alias("code"), "day").agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.avg(F.when(F.col("kind") == t, F.col("measuring"))).alias(t) for t in MEASUREMENT_TYPES])


def high_ph_episodes(measuring_log: DataFrame) -> DataFrame:
    """Alarms per station: unbroken runs of moments with a pH above the threshold.

    An episode is numbered by the moments without a high reading before it.
    Those are counted per day first and carried from day to day, so no task
    orders more than one day of a station's moments.  The moment that ends an
    episode is the next without a high reading; ``cleared`` is null while
    there is none.
    """
    rows = decode_readings(measuring_log).where(
        F.col("reason").isNull() & F.col("key").isNotNull() & F.col("date_valid")
        & (F.col("type_measuring") == PH_TYPE))
    rows = distinct_records(rows.select(
        "partition", "seq", "key", "measured", F.when(is_high_ph(), F.col("measuring")).alias("high")))
    moments = rows.groupBy("key", "measured").agg(
        F.count("high").alias("readings"), F.max("high").alias("max_ph")).withColumn(
        "day", F.to_date("measured"))
    calm = F.count(F.when(F.col("readings") == 0, 1))
    earlier = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = moments.groupBy("key", "day").agg(calm.alias("calm")).select(
        "key", "day", F.coalesce(F.sum("calm").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("key", "day").orderBy("measured")
    is_high = F.col("readings") > 0
    # A calm moment belongs to the episode that it ends.
    numbered = moments.withColumn("calm", calm.over(within)).join(carried, ["key", "day"]).withColumn(
        "episode", F.col("before") + F.col("calm") - F.when(is_high, 0).otherwise(1))
    high_time = F.when(is_high, F.col("measured"))
    return numbered.groupBy("key", "episode").agg(
        F.min(high_time).alias("started"), F.max(high_time).alias("last_high"),
        F.min(F.when(~is_high, F.col("measured"))).alias("cleared"),
        F.sum("readings").alias("readings"), F.max("max_ph").alias("max_ph")).where(
        "started is not null").select(
        F.col("key").alias("code"), "started", "last_high", "cleared", "readings", "max_ph")


def flow_volume_daily(measuring_log: DataFrame, most_hours: int = 12) -> DataFrame:
    """Volume that passed each station per UTC day, however often it reports.

    Flow runs in a straight line between neighbouring readings at most
    ``most_hours`` (up to 24) apart; longer gaps are not covered.  Readings at
    one time count as their mean.  A stretch over midnight is split there.

    Readings are ordered per station and day.  Those late enough to reach into
    the next day are also handed to it, as starting points only.
    """
    flows = keyed_flow_readings(measuring_log, "measured", "measuring", "measuring_numeric")
    points = flows.where(F.col("measuring_numeric") & finite("measuring")).groupBy(
        "key", F.unix_micros("measured").alias("at")).agg(F.avg("measuring").alias("flow"))
    day = F.floor(F.col("at") / DAY)
    reaches_on = F.pmod("at", F.lit(DAY)) >= DAY - most_hours * HOUR
    points = points.select("key", "at", "flow", F.explode(F.when(
        reaches_on, F.array(day, day + 1)).otherwise(F.array(day))).alias("day"))
    order = Window.partitionBy("key", "day").orderBy("at")
    lines = points.select(
        "key", "day", "at", "flow", F.lag("at").over(order).alias("at0"), F.lag("flow").over(order).alias("flow0"),
        (F.col("day") * DAY).alias("midnight")).where(
        (F.col("at") >= F.col("midnight")) & (F.col("at") - F.col("at0") <= most_hours * HOUR))
    over = F.col("at0") < F.col("midnight")
    at_midnight = F.col("flow0") + (F.col("flow") - F.col("flow0")) * (
        F.col("midnight") - F.col("at0")) / (F.col("at") - F.col("at0"))

    def part(on: Column, start: Column, end: Column, first: Column, last: Column) -> Column:
        hours = (end - start) / HOUR
        return F.struct(on.alias("day"), hours.alias("hours"), (hours * (first + last) / 2).alias("volume"))

    day, at, at0, flow, flow0, midnight = map(F.col, ("day", "at", "at0", "flow", "flow0", "midnight"))
    parts = lines.select("key", F.inline(F.when(over, F.array(
        part(day - 1, at0, midnight, flow0, at_midnight), part(day, midnight, at, at_midnight, flow))).otherwise(
        F.array(part(day, at0, at, flow0, flow)))))
    return parts.where("hours > 0").groupBy("key", "day").agg(
        F.sum("hours").alias("covered_hours"), F.sum("volume").alias("volume")).select(
        F.col("key").alias("code"), _date(F.col("day")).alias("day"), "covered_hours", "volume",
        (F.col("volume") / F.col("covered_hours")).alias("mean_flow"))
