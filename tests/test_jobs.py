"""Jobs that write: several batches, repeated batches, late retries and empty input."""

import json

from conftest import make_log
from pyspark.sql import functions as F

from hydrostream.functions import instants, json_fields
from hydrostream.operators import accounts, graph, models, records
from hydrostream.plans import jobs
from hydrostream.sinks import files
from hydrostream.sources.logs import distinct_records


def flow(value, code="A"):
    return json.dumps({"code": code, "date_measuring": "2026-03-01T00:00:00Z",
                       "type_measuring": "Q", "measuring": value})


def registry(code, latitude="1.0", longitude="2.0"):
    return json.dumps({"code": code, "latitude": latitude, "longitude": longitude})


def test_routes_add_up_over_batches(spark, tmp_path):
    first, second = (make_log(spark, [(k, "A", flow(k))]) for k in (1, 2))
    for log, batch in ((first, "1"), (second, "2"), (second, "2")):
        path = jobs.route_readings_job(log, str(tmp_path), batch)["readings"]
    assert sorted(r.seq for r in jobs.read_routes(spark, path).collect()) == [1, 2]
    jobs.route_readings_job(first.limit(0), str(tmp_path), "1")
    assert [r.seq for r in jobs.read_routes(spark, path).collect()] == [2]


def test_nothing_routed_can_be_read(spark, tmp_path):
    log = make_log(spark, [(1, "A", flow(1).replace('"Q"', '"T"'))])
    path = jobs.route_readings_job(log, str(tmp_path))["readings"]
    assert jobs.read_routes(spark, path).collect() == []


def test_registry_table_is_upserted(spark, tmp_path):
    for k, code in enumerate("AB"):
        log = make_log(spark, [(k, code, registry(code))])
        path = jobs.registry_table_job(log, str(tmp_path), str(k))["registry_table"]
    assert sorted(r.code for r in jobs.read_registry_table(spark, path).collect()) == ["A", "B"]


def test_late_retry_does_not_bring_old_balances_back(spark, tmp_path):
    stations = make_log(spark, [(0, "A", registry("A"))])
    old = make_log(spark, [(1, "A", flow(1))])
    new = make_log(spark, [(1, "A", flow(1)), (2, "A", flow(5))])
    for log in (old, new, old):
        path = jobs.geo_balance_job(spark, log, stations, str(tmp_path))["geo_balances"]
    assert [r.measuring for r in files.read_latest(spark, path).collect()] == [6]


def test_resume_without_commits(spark, tmp_path):
    commits = spark.createDataFrame([], "group_id string, topic string, partition int, "
                                        "committed_offset bigint, commit_time timestamp, metadata string")
    found = jobs.resume_after_stop(spark, make_log(spark, [(1, "A", flow(3))]),
                                   make_log(spark, [(0, "A", registry("A"))]), commits, str(tmp_path / "state"))
    assert [(r.code, r["count"], r.measuring) for r in found.collect()] == [("A", 1, 3)]


def test_accounts(spark):
    log = make_log(spark, [(1, "A", flow(3)), (2, "B", flow(4)), (3, "B", flow(5)), (4, "C", "{"), (5, None, flow(9))],
                   step_seconds=3600 * 12)
    assets = spark.createDataFrame(
        [(1, "A", "well", "N", 5), (2, "A", "tank", None, 5), (3, "B", "well", "N", 1), (3, "B", "well", "N", 1)],
        "change_id long, code string, kind string, network string, changed_at long")
    assert {(r.network, r.kind, r.stations, r["count"], r.measuring) for r in accounts.network_balances(
        log, assets).collect()} == {(None, "tank", 1, 1, 3), ("N", "well", 1, 2, 9)}
    assert sorted((r.code, r.day.day, r.hours) for r in accounts.daily_uptime(log).collect()) == [
        ("A", 1, 1), ("A", 2, 0), ("A", 3, 0), ("B", 1, 1), ("B", 2, 1), ("B", 3, 0)]
    stations = make_log(spark, [(0, "A", registry("A")), (1, "B", registry("B", "?"))])
    assert {(r.zone, *r.codes, r.measuring) for r in accounts.zone_balances(log, stations).collect()} == {
        (0, "A", 3), (None, "B", 9)}


def test_number_text_is_the_fields_own(spark):
    values = ['{"probe":{"code":7},"code":8.50}', '{"a":"\\"code\\":1","code":12.5000010}', '{"code":1,"code":2e0}']
    df = spark.createDataFrame([(v,) for v in values], "value string")
    text = json_fields.field_as_text("value", json_fields.parse_wrapped("value"), "code")
    assert [r[0] for r in df.select(text).collect()] == ["8.50", "12.5000010", "2e0"]


def test_time_ends_with_its_zone(spark):
    df = spark.createDataFrame([("2026-03-04T10:15:00Z",), ("2026-03-04T10:15:00Z\n",)], "t string")
    assert [r[0] for r in df.select(instants.valid_from(F.col("t"), instants.whole_seconds(F.col("t")))).collect()] == [True, False]


def test_long_chain_of_aliases_is_one_group(spark):
    rows = [(2 * k + side, f"S{k:03}", registry(f"S{k:03}", str(k + side)))
            for k in range(200) for side in (0, 1)]
    groups = graph.shared_location_groups(make_log(spark, rows)).collect()
    assert len(groups) == 200 and {r.group_code for r in groups} == {"S000"}


def test_zones_of_one_station_and_of_none(spark):
    log = make_log(spark, [(0, "A", registry("A")), (1, "B", registry("B", "no latitude"))])
    zones = {r.code: r.zone for r in models.location_clusters(log).collect()}
    assert zones == {"A": 0, "B": None}


def test_forecast_ignores_a_reset_clock(spark):
    rows = [(k, "A", flow(100).replace("03-01", f"03-{k + 1:02}"), 0, None) for k in range(6)]
    log = make_log(spark, [r[:3] for r in rows] + [(9, "A", flow(1).replace("2026-03-01", "1970-01-01"))])
    found = models.flow_forecast(log).collect()
    assert [(r.forecast_measuring, r.days_used) for r in found] == [(100, 6)]


def test_map_tasks_hold_no_rows_back(spark):
    """Copies are looked for only after the rows were dealt out by record."""
    log = make_log(spark, [(k, "A", flow(k)) for k in (1, 2)])
    found = distinct_records(log.union(log))
    before_shuffle = found._jdf.queryExecution().executedPlan().toString().partition("Exchange")[2]
    assert before_shuffle and "Aggregate" not in before_shuffle and "Sort" not in before_shuffle
    assert sorted((r.seq, r.value) for r in found.collect()) == [(1, flow(1)), (2, flow(2))]


def test_fields_are_listed_after_copies_are_gone(spark):
    log = make_log(spark, [(1, "A", '{"measuring":1.50,"code":null}'), (2, "A", '{"a":"\\"measuring\\":3","measuring":4.0}')])
    found = records.field_texts(log.union(log))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan.partition("Exchange")[0]
    assert {(r.seq, r.field, r.text) for r in found.collect() if r.present} == {
        (1, "measuring", "1.50"), (1, "code", None), (2, "measuring", "4.0")}


def test_geo_balance_job_decodes_once(spark, tmp_path):
    """Every payload is decoded for one of the two outputs only, and both are whole."""
    decoded = spark.sparkContext.accumulator(0)

    def passed(rows):
        for batch in rows:
            decoded.add(batch.num_rows)
            yield batch

    log = make_log(spark, [(1, "A", flow(2.5)), (2, "A", flow(3)), (3, "A", "no document"), (4, None, flow(9))])
    registry = make_log(spark, [(1, "A", '{"code":"A","latitude":"1","longitude":"2"}'), (2, "B", "{")])
    paths = jobs.geo_balance_job(spark, log.mapInArrow(passed, log.schema), registry, str(tmp_path), version=0)
    assert decoded.value == 4
    geo = spark.read.parquet(paths["geo_balances"]).collect()
    assert [(r.code, r["count"], r.measuring, r.location.lat) for r in geo] == [("A", 2, 5, "1")]
    rejects = spark.read.parquet(paths["quarantine"]).collect()
    assert sorted((r.source, r.seq, r.value, r.reason) for r in rejects) == [
        ("measuring_log", 3, "no document", "bad_json"), ("registry_log", 2, "{", "bad_json")]
