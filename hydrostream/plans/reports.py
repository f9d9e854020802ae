"""Report and model queries over a folder of landed tables.

Each function takes a session and the folder holding the landed logs and
returns a DataFrame, computed from the whole logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrostream.operators import accounts, graph, history, models, quality, sketches, stations, water
from hydrostream.plans.queries import measuring_log, registry_log, station_assets
from hydrostream.session import checkpoint_root


def _logs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return measuring_log(spark, tables_dir), registry_log(spark, tables_dir)


def top_flow_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.top_flow_stations(measuring_log(spark, tables_dir))


def ph_exceedance_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.ph_exceedance_rate(measuring_log(spark, tables_dir))


def flow_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.flow_stats(measuring_log(spark, tables_dir))


def hourly_high_ph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.hourly_high_ph(measuring_log(spark, tables_dir))


def high_ph_station_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.high_ph_station_map(*_logs(spark, tables_dir))


def unregistered_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.unregistered_stations(*_logs(spark, tables_dir))


def silent_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.silent_stations(*_logs(spark, tables_dir))


def stale_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.stale_stations(*_logs(spark, tables_dir))


def reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.reading_gaps(measuring_log(spark, tables_dir))


def geo_grid_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.geo_grid_balances(*_logs(spark, tables_dir))


def station_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.station_last_seen(measuring_log(spark, tables_dir))


def station_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.station_moves(registry_log(spark, tables_dir))


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_readings(measuring_log(spark, tables_dir))


def resent_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.resent_readings(measuring_log(spark, tables_dir))


def landed_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.landed_twice(*_logs(spark, tables_dir))


def key_code_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.key_code_mismatch(*_logs(spark, tables_dir))


def type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.type_profile(measuring_log(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reject_summary(*_logs(spark, tables_dir))


def approx_distinct_stations_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_stations_daily(measuring_log(spark, tables_dir))


def approx_flow_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_flow_quantiles(measuring_log(spark, tables_dir))


def heavy_hitter_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.heavy_hitter_stations(measuring_log(spark, tables_dir))


def flow_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.flow_outliers(measuring_log(spark, tables_dir))


def ph_drift_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.ph_drift_trend(measuring_log(spark, tables_dir))


def shared_location_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return graph.shared_location_groups(registry_log(spark, tables_dir))


def location_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.location_clusters(registry_log(spark, tables_dir))


def flow_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.flow_forecast(measuring_log(spark, tables_dir))


def reading_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.reading_anomaly_model(measuring_log(spark, tables_dir))


def network_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flow balances per network region and kind of station, for the water accounts."""
    return accounts.network_balances(measuring_log(spark, tables_dir), station_assets(spark, tables_dir))


def flow_balance_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geo balances per maintenance zone, to plan crews."""
    return accounts.zone_balances(*_logs(spark, tables_dir))


def station_uptime_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours of each day in which a station was heard."""
    return accounts.daily_uptime(measuring_log(spark, tables_dir))


def stopping_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each log partition stops if invalid records end its processing."""
    return quality.stopping_points(*_logs(spark, tables_dir))


def flow_volume_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return water.flow_volume_daily(measuring_log(spark, tables_dir))


def high_ph_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return water.high_ph_episodes(measuring_log(spark, tables_dir))


def daily_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return water.daily_quality_report(measuring_log(spark, tables_dir))
