"""Batch queries over a folder of landed tables.

Each function takes a session and the folder holding ``measuring_log``,
``registry_log`` and ``consumer_commits`` (one Parquet table each) and
returns a DataFrame.  They are thin: read the logs, call the operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostream.functions import instants
from hydrostream.operators import balances, records, tables
from hydrostream.session import configure_session
from hydrostream.sources.logs import (
    CONSUMER_COMMITS_TABLE, MEASURING_LOG, REGISTRY_LOG, distinct_records, read_commits,
    read_log, table_path,
)


def measuring_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure_session(spark)
    return read_log(spark, table_path(tables_dir, MEASURING_LOG))


def registry_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure_session(spark)
    return read_log(spark, table_path(tables_dir, REGISTRY_LOG))


def station_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of the asset register."""
    configure_session(spark)
    return spark.read.parquet(table_path(tables_dir, "station_assets"))


def consumer_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure_session(spark)
    return read_commits(spark, table_path(tables_dir, CONSUMER_COMMITS_TABLE))


# --- sources --------------------------------------------------------------

def read_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole measurement log as the envelope, one row per record."""
    return distinct_records(measuring_log(spark, tables_dir))


def read_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole registry log as the envelope, one row per record."""
    return distinct_records(registry_log(spark, tables_dir))


# --- scalar functions over every measurement ------------------------------

def _objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = records.decode_readings(measuring_log(spark, tables_dir))
    return decoded.where(F.col("is_object"))


def field_as_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each main payload field of every JSON-object record, as text."""
    return records.field_texts(measuring_log(spark, tables_dir))


def field_as_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measuring field of every JSON-object record as a lenient double."""
    return distinct_records(_objects(spark, tables_dir).select("partition", "seq", "measuring"))


def field_as_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measuring field of every JSON-object record, truncated to bigint."""
    return distinct_records(_objects(spark, tables_dir).select(
        "partition", "seq", F.col("measuring_int").alias("measuring")))


def parse_instant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """date_measuring of every JSON-object record holding it, parsed strictly."""
    rows = _objects(spark, tables_dir).where(F.col("has_date"))
    return distinct_records(rows.select(
        "partition", "seq", F.col("date_text").alias("text"),
        F.col("date_valid").alias("valid"), F.col("measured").alias("instant")))


def format_instant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid measurement time written back as ISO-8601 UTC text."""
    rows = _objects(spark, tables_dir).where(F.col("has_date") & F.col("date_valid"))
    return distinct_records(rows.select(
        "partition", "seq", instants.format_instant(F.col("measured")).alias("text")))


# --- records ----------------------------------------------------------------

def decode_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.decode_measurements(measuring_log(spark, tables_dir))


def validate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.validate_records(measuring_log(spark, tables_dir))


def decode_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.decode_registry(registry_log(spark, tables_dir))


def rekey_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.rekey_by_code(registry_log(spark, tables_dir))


def quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.quarantine(measuring_log(spark, tables_dir), registry_log(spark, tables_dir))


# --- readings -------------------------------------------------------------


# --- balances and tables --------------------------------------------------

def station_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balances.station_balance(measuring_log(spark, tables_dir))


def running_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balances.running_balance(measuring_log(spark, tables_dir))


def daily_flow_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balances.daily_flow_balance(measuring_log(spark, tables_dir))


def hourly_flow_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balances.hourly_flow_profile(measuring_log(spark, tables_dir))


def station_balance_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balances.station_balance_deduped(measuring_log(spark, tables_dir))


def latest_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.latest_registry(registry_log(spark, tables_dir))


def geo_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.geo_balances(measuring_log(spark, tables_dir), registry_log(spark, tables_dir))


def geo_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo_balances(spark, tables_dir)


def encode_geo_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.encode_geo_json(geo_balances(spark, tables_dir))


def geo_balance_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.geo_balance_changes(measuring_log(spark, tables_dir),
                                      registry_log(spark, tables_dir))


DEFAULT_AS_OF = "2026-03-20T00:00:00Z"


def _as_of(df: DataFrame, as_of: str) -> DataFrame:
    # A plain column predicate: it reaches the Parquet scan as a pushed filter.
    return df.where(F.col("arrival") <= F.to_timestamp(F.lit(as_of)))


def balance_as_of(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Geo balances from the records that had arrived by ``as_of``."""
    return tables.geo_balances(_as_of(measuring_log(spark, tables_dir), as_of),
                               _as_of(registry_log(spark, tables_dir), as_of))


def registry_as_of(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The registry table from the records that had arrived by ``as_of``."""
    return tables.latest_registry(_as_of(registry_log(spark, tables_dir), as_of))

