import re

import pytest
from pyspark.sql import functions as F

from hydrostream import configure_session
from hydrostream.operators import balances, records, tables
from hydrostream.sources.logs import distinct_records
from tests.conftest import make_log
from tests.fixtures import GEO_DOCUMENTS, INVALID_READINGS, READINGS, REGISTRY, RUNNING


def test_valid_fixture_records_have_no_reason(spark):
    log = make_log(spark, READINGS)
    assert records.validate_records(log).count() == 0


def test_invalid_records_get_their_reason(spark):
    log = make_log(spark, [r[:3] for r in INVALID_READINGS])
    got = {r.seq: r.reason for r in records.validate_records(log).collect()}
    assert got == {r[0]: r[3] for r in INVALID_READINGS}


def test_running_balance_matches_golden_rows(spark):
    log = make_log(spark, READINGS)
    got = sorted(tuple(r) for r in balances.running_balance(log)
                 .select("seq", "code", "count", "measuring", "date_measuring").collect())
    assert got == sorted(RUNNING)


def test_running_balance_is_exact_across_segments(spark):
    log = make_log(spark, READINGS)
    small = sorted(tuple(r) for r in balances.running_balance(log, segment_rows=2)
                   .select("seq", "code", "count", "measuring", "date_measuring").collect())
    assert small == sorted(RUNNING)


def test_station_balance_is_last_running_row(spark):
    log = make_log(spark, READINGS)
    got = {r.code: (r["count"], r.measuring, r.date_measuring)
           for r in balances.station_balance(log).collect()}
    last = {}
    for seq, code, count, measuring, date in sorted(RUNNING):
        last[code] = (count, measuring, date)
    assert got == last


def test_rows_landed_twice_count_once(spark):
    log = make_log(spark, READINGS + [READINGS[0]])
    got = {r.code: r["count"] for r in balances.station_balance(log).collect()}
    assert got["VA000001"] == 3


@pytest.mark.parametrize("kept", [False, True])
def test_log_is_dealt_to_several_tasks_where_one_was_asked_for(spark, kept):
    asked = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        configure_session(spark)
        # Made-up payloads that don't compress, 10 MB in all.
        log = spark.range(80_000).select(F.lit(0).alias("partition"), F.col("id").alias("seq"), F.concat(
            F.sha2(F.col("id").cast("string"), 512), F.sha2((-F.col("id")).cast("string"), 512)).alias("value"))
        rows = distinct_records(log)
        if kept:
            rows.persist()
        tasks = rows.rdd.getNumPartitions()
        assert rows.count() == 80_000
        rows.unpersist()
        assert 1 < tasks < 50
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", asked)


def test_geo_documents(spark):
    log = make_log(spark, READINGS)
    reg = make_log(spark, REGISTRY)
    docs = {r.key: r.value for r in tables.encode_geo_json(tables.geo_balances(log, reg)).collect()}
    assert docs == GEO_DOCUMENTS


def test_latest_registry_replaces_whole_row(spark):
    reg = make_log(spark, REGISTRY)
    got = {r.code: (r.latitude, r.longitude) for r in tables.latest_registry(reg).collect()}
    assert got == {"VA000001": ("12.6000000", "-45.3000000"), "VA000002": ("12.7500003", None),
                   "RB000010": ("13.1000005", "-46.1000006")}


def test_field_text_keeps_number_as_written(spark):
    log = make_log(spark, [(1, "A", '{"type_measuring":"Tu","measuring":1.27560}'),
                           (2, "A", '{"type_measuring":"Tu","measuring":2.360E+01}')])
    got = {r.seq: r.measuring for r in records.decode_measurements(log).collect()}
    assert got == {1: 1.2756, 2: 23.6}
    dec = records.decode_readings(log).select("seq", F.col("measuring_int")).collect()
    assert {r.seq: r.measuring_int for r in dec} == {1: 1, 2: 23}


def test_decoding_is_compiled_into_methods_the_jvm_compiles_too(spark, tmp_path, capsys):
    make_log(spark, READINGS).write.parquet(str(tmp_path / "log"))
    records.decode_readings(spark.read.parquet(str(tmp_path / "log"))).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
