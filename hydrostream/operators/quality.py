"""Input quality reports: late, resent, duplicated, mismatched and rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrostream.operators.records import decode_readings, parse_registry, quarantine
from hydrostream.sources.logs import distinct_records


def late_readings(measuring_log: DataFrame, hours: float = 1.0) -> DataFrame:
    """Valid readings that reached the log more than ``hours`` after measurement."""
    decoded = decode_readings(measuring_log)
    micros = F.unix_micros("arrival") - F.unix_micros("measured")
    late = decoded.where(F.col("reason").isNull() & F.col("date_valid")
                         & (micros > F.lit(int(hours * 3600 * 1_000_000))))
    return distinct_records(late.select(
        "partition", "seq", "key", "type_measuring", "measured", "arrival",
        F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("delay_seconds")))


def resent_readings(measuring_log: DataFrame) -> DataFrame:
    """(key, payload) pairs held by two or more records.

    Grouping uses a SHA-256 of the payload so the shuffle carries 32 bytes
    per record instead of payloads of many kilobytes; the payload itself is
    kept as an aggregate of the group.
    """
    records = distinct_records(measuring_log.where(F.col("value").isNotNull()).select(
        "partition", "seq", "key", "value", "arrival"))
    grouped = records.groupBy("key", F.sha2("value", 256).alias("_h")).agg(
        F.count(F.lit(1)).alias("copies"), F.min("arrival").alias("first_arrival"),
        F.max("arrival").alias("last_arrival"), F.first("value").alias("value"))
    return grouped.where(F.col("copies") > 1).select(
        "key", "value", "copies", "first_arrival", "last_arrival")


def landed_twice(measuring_log: DataFrame, registry_log: DataFrame) -> DataFrame:
    """(source, partition, seq) occurring in two or more rows of a log."""
    def dupes(log: DataFrame, source: str) -> DataFrame:
        return (log.groupBy("partition", "seq").agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1)
                .select(F.lit(source).alias("source"), "partition", "seq", "copies"))
    return dupes(measuring_log, "measuring_log").unionByName(dupes(registry_log, "registry_log"))


def key_code_mismatch(measuring_log: DataFrame, registry_log: DataFrame) -> DataFrame:
    """Records whose key differs from the payload code (null equals only null)."""
    readings = decode_readings(measuring_log).where(F.col("reason").isNull())
    registry = parse_registry(registry_log).where(F.col("decodable"))

    def mismatches(df: DataFrame, source: str) -> DataFrame:
        rows = df.where(~F.col("key").eqNullSafe(F.col("code")))
        return distinct_records(rows.select(
            F.lit(source).alias("source"), "partition", "seq", "key", "code"))
    return mismatches(readings, "measuring_log").unionByName(
        mismatches(registry, "registry_log"))


def type_profile(measuring_log: DataFrame) -> DataFrame:
    """Per exact type text: readings, stations, null and non-numeric values, range."""
    decoded = decode_readings(measuring_log).where(F.col("reason").isNull())
    rows = distinct_records(decoded.select(
        "partition", "seq", "key", "type_measuring", "measuring", "measuring_kind",
        "measuring_numeric", "has_measuring"))
    is_null = ~F.col("has_measuring") | (F.col("measuring_kind") == "VOID")
    numeric = F.col("measuring_numeric")
    value = F.when(numeric & ~F.isnan("measuring"), F.col("measuring"))
    return rows.groupBy("type_measuring").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("key").alias("stations"),
        F.count(F.when(is_null, 1)).alias("null_values"),
        F.count(F.when(~is_null & ~numeric, 1)).alias("non_numeric"),
        F.min(value).alias("min_value"), F.max(value).alias("max_value"))


def reject_summary(measuring_log: DataFrame, registry_log: DataFrame) -> DataFrame:
    """Invalid records by source and reason: counts, keys and arrival range."""
    q = quarantine(measuring_log, registry_log)
    return q.groupBy("source", "reason").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("key").alias("keys"),
        F.min("arrival").alias("first_arrival"), F.max("arrival").alias("last_arrival"))


def stopping_points(measuring_log: DataFrame, registry_log: DataFrame) -> DataFrame:
    """Where each log partition stops when processing ends at invalid records.

    A partition is processed in seq order up to its first invalid record.
    Payloads are decoded once; the records on either side are then counted
    from their positions alone.
    """
    first = quarantine(measuring_log, registry_log).groupBy("source", "partition").agg(
        F.min(F.struct(F.col("seq").alias("failed_seq"), "reason")).alias("failed"))
    positions = measuring_log.select(F.lit("measuring_log").alias("source"), "partition", "seq").unionByName(
        registry_log.select(F.lit("registry_log").alias("source"), "partition", "seq")).distinct()
    done = F.coalesce(F.col("seq") < F.col("failed.failed_seq"), F.lit(True))
    return positions.join(first, ["source", "partition"], "left").groupBy("source", "partition").agg(
        F.first("failed").alias("failed"), F.count_if(done).alias("processed"),
        F.count_if(~done).alias("unprocessed")).select(
        "source", "partition", "failed.failed_seq", "failed.reason", "processed", "unprocessed")
