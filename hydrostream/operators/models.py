"""Learned views of the readings: maintenance zones, flow forecasts, anomaly scores.

All three learn from aggregates that merge partially (moments per group) or
from Spark ML on one row per station, so none gathers raw readings of a
station in one task.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrostream.operators import balances, tables
from hydrostream.operators.records import decode_readings, keyed_flow_readings
from hydrostream.session import checkpoint_root
from hydrostream.sources.logs import distinct_records

_DECIMAL_DOT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def _coordinate(text: F.Column) -> F.Column:
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(t.rlike(_DECIMAL_DOT), t.try_cast("double"))


def location_clusters(registry_log: DataFrame, k: int | None = None, seed: int = 7) -> DataFrame:
    """Maintenance zones: k-means over the current coordinates of registered stations.

    Stations whose coordinates do not parse have a null zone.  With ``k`` unset
    it is about sqrt(stations / 2), and 2 at least; a single located station is
    a zone of its own.  The model trains on one row per station.
    """
    reg = tables.latest_registry(registry_log).select(
        "code", "latitude", "longitude",
        _coordinate(F.col("latitude")).alias("_lat"), _coordinate(F.col("longitude")).alias("_lon"))
    checkpoint_root(reg.sparkSession)
    points = reg.where(F.col("_lat").isNotNull() & F.col("_lon").isNotNull()).checkpoint()
    n = points.count()
    unplaced = reg.where(F.col("_lat").isNull() | F.col("_lon").isNull()).select(
        "code", "latitude", "longitude", F.lit(None).cast("int").alias("zone"),
        F.lit(None).cast("double").alias("zone_lat"), F.lit(None).cast("double").alias("zone_lon"))
    if n < 2:
        return unplaced.union(points.select(
            "code", "latitude", "longitude", F.lit(0).alias("zone"), "_lat", "_lon"))
    k = max(2, k or round((n / 2) ** 0.5))
    features = VectorAssembler(inputCols=["_lat", "_lon"], outputCol="_features").transform(points)
    model = KMeans(k=min(k, n), seed=seed, featuresCol="_features",
                   predictionCol="zone").fit(features)
    centers = model.clusterCenters()
    spark = registry_log.sparkSession
    center_df = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centers)],
        "zone int, zone_lat double, zone_lon double")
    assigned = model.transform(features).select("code", "latitude", "longitude",
                                                F.col("zone").cast("int"))
    # One row per zone: bounded by k, so a broadcast is safe.
    return assigned.join(F.broadcast(center_df), "zone").select(
        "code", "latitude", "longitude", "zone", "zone_lat", "zone_lon").union(unplaced)


def daily_series(measuring_log: DataFrame) -> DataFrame:
    """Daily truncated flow totals per station, with 0 for silent days between
    its first and last day.

    A station's series starts no earlier than the day its first flow reading
    arrived, so that a reset clock cannot stretch it.
    """
    began = keyed_flow_readings(measuring_log, "arrival").groupBy(F.col("key").alias("code")).agg(
        F.to_date(F.min("arrival")).alias("_began"))
    daily = balances.daily_flow_balance(measuring_log).select("code", "day", "measuring").join(
        began, "code").where(F.col("day") >= F.col("_began")).drop("_began")
    span = daily.groupBy("code").agg(F.min("day").alias("_d0"), F.max("day").alias("_d1"))
    days = span.select("code", F.explode(F.sequence("_d0", "_d1")).alias("day"))
    return days.join(daily, ["code", "day"], "left").select(
        "code", "day", F.coalesce("measuring", F.lit(0)).cast("bigint").alias("measuring"))


def forecast_from_series(series: DataFrame, window_days: int | None = None) -> DataFrame:
    """Next-day forecast per station from a linear trend over all its days.

    ``window_days`` limits it to the latest ones.  Fits
    total = a + b * day_index by least squares (falling back to the mean when a single day is known).
    """
    if window_days:
        last = series.groupBy("code").agg(F.max("day").alias("_last"))
        series = series.join(last, "code").where(F.datediff("_last", "day") < window_days)
    x = F.datediff("day", F.to_date(F.lit("1970-01-01"))).cast("double")
    fit = series.groupBy("code").agg(
        F.max("day").alias("last_day"), F.count(F.lit(1)).alias("days_used"),
        F.avg("measuring").alias("mean_daily"),
        F.regr_slope(F.col("measuring").cast("double"), x).alias("_b"),
        F.regr_intercept(F.col("measuring").cast("double"), x).alias("_a"))
    next_x = (F.datediff("last_day", F.to_date(F.lit("1970-01-01"))) + 1).cast("double")
    trend = F.col("_a") + F.col("_b") * next_x
    predicted = F.coalesce(trend, F.col("mean_daily"))
    return fit.select(
        "code", "last_day", F.date_add("last_day", 1).alias("forecast_day"),
        F.round(predicted).cast("bigint").alias("forecast_measuring"),
        "days_used", "mean_daily", F.coalesce(F.col("_b"), F.lit(0.0)).alias("trend_per_day"))


def flow_forecast(measuring_log: DataFrame) -> DataFrame:
    """Each station's forecast truncated flow total for the day after its last."""
    return forecast_from_series(daily_series(measuring_log))


def reading_anomaly_model(measuring_log: DataFrame, train_until: str | None = None,
                          threshold: float = 4.0) -> DataFrame:
    """Score readings that arrive after ``train_until`` against a model of earlier ones.

    Unset, it is seven days before the newest arrival.

    The model holds, per station key and exact type, the mean and standard
    deviation of the finite values (mergeable moments), with the type's
    overall moments where the station's own values do not vary or are too few
    to tell.  The score is
    the absolute z-score; ``is_anomaly`` marks scores above ``threshold``.
    """
    decoded = decode_readings(measuring_log)
    rows = distinct_records(decoded.where(
        F.col("reason").isNull() & F.col("measuring_numeric") & ~F.isnan("measuring")
        & (F.abs(F.col("measuring")) != F.lit(float("inf")))
    ).select("partition", "seq", "key", "type_measuring", "measuring", "arrival"))
    if train_until is None:
        newest = measuring_log.agg(F.max("arrival")).first()[0]
        cut = F.lit(newest) - F.expr("INTERVAL 7 DAYS")
    else:
        cut = F.to_timestamp(F.lit(train_until))
    train = rows.where(F.col("arrival") < cut)
    score_rows = rows.where(F.col("arrival") >= cut)
    per_station = train.groupBy("key", "type_measuring").agg(
        F.avg("measuring").alias("_mu"),
        F.stddev_samp("measuring").alias("_sd"))
    per_type = train.groupBy("type_measuring").agg(
        F.avg("measuring").alias("_tmu"), F.stddev_samp("measuring").alias("_tsd"))
    scored = (score_rows
              .join(per_station, ["key", "type_measuring"], "left")
              .join(per_type, "type_measuring", "left"))
    use_station = F.col("_sd") > 0
    mu = F.when(use_station, F.col("_mu")).otherwise(F.col("_tmu"))
    sd = F.when(use_station, F.col("_sd")).otherwise(F.col("_tsd"))
    score = F.when(sd > 0, F.abs(F.col("measuring") - mu) / sd)
    return scored.select(
        "partition", "seq", "key", "type_measuring", "measuring", "arrival",
        score.alias("score"), F.coalesce(score > F.lit(threshold), F.lit(False)).alias("is_anomaly"))
