"""Operators checked against plain-Python versions on small built logs (made-up records)."""

import datetime as dt
import random
import statistics

from hydrostream.operators import graph, offsets, tables
from tests.conftest import BASE, make_log


def _flow(code, value, when):
    return ('{"code":"%s","type_measuring":"Q","measuring":%s,"date_measuring":"%s"}'
            % (code, value, when.strftime("%Y-%m-%dT%H:%M:%SZ")))


def test_geo_balance_changes_matches_replay(spark):
    rng = random.Random(3)
    readings, registry = [], []
    for i in range(120):
        code = rng.choice(["A", "B", "C"])
        arrival = BASE + dt.timedelta(minutes=rng.randrange(0, 600))
        readings.append((i, code, _flow(code, rng.randrange(1, 50), arrival), 0, arrival))
    versions = sorted((BASE + dt.timedelta(minutes=rng.randrange(0, 600)),
                       rng.choice(["A", "B", "D"])) for _ in range(12))
    for j, (arrival, code) in enumerate(versions):
        registry.append((j, code, '{"code":"%s","latitude":"%d","longitude":"0"}' % (code, j),
                         0, arrival))
    # Offsets follow arrival, as the history assumes.
    readings = [(i, k, v, p, a) for i, (_, k, v, p, a) in
                enumerate(sorted(readings, key=lambda r: r[4]))]
    got = tables.geo_balance_changes(make_log(spark, readings), make_log(spark, registry),
                                     segment_seconds=3600)
    got = sorted((r.side, r.seq, r.code, r["count"], r.location.lat) for r in got.collect())

    expected = []
    for side, seq, code, arrival in (
            [("balance", s, k, a) for s, k, _, _, a in readings]
            + [("registry", s, k, a) for s, k, _, _, a in registry]):
        if side == "balance":
            bal = sum(1 for s, k, _, _, a in readings if k == code and s <= seq)
            regs = [r for r in registry if r[1] == code and r[4] <= arrival]
            if regs:
                lat = max(regs, key=lambda r: (r[4], r[3], r[0]))[0]
                expected.append(("balance", seq, code, bal, str(lat)))
        else:
            prior = [r for r in readings if r[1] == code and r[4] < arrival]
            if prior:
                last = max(prior, key=lambda r: (r[4], r[0]))
                bal = sum(1 for s, k, _, _, a in readings if k == code and s <= last[0])
                expected.append(("registry", seq, code, bal, str(seq)))
    assert got == sorted(expected)


def test_alias_groups_are_connected_components(spark):
    reg = [
        (1, "A", '{"code":"A","latitude":"1","longitude":"1"}'),
        (2, "B", '{"code":"B","latitude":"1","longitude":"1"}'),
        (3, "B", '{"code":"B","latitude":"2","longitude":"2"}'),
        (4, "C", '{"code":"C","latitude":"2","longitude":"2"}'),
        (5, "D", '{"code":"D","latitude":"3","longitude":"3"}'),
        (6, "E", '{"code":"E","latitude":"4","longitude":"4"}'),
        (7, "F", '{"code":"F","latitude":"4","longitude":"4"}'),
        (8, "G", '{"code":"G","latitude":"4"}'),
    ]
    got = {r.code: r.group_code for r in
           graph.shared_location_groups(make_log(spark, reg)).collect()}
    assert got == {"A": "A", "B": "A", "C": "A", "E": "E", "F": "E"}


def test_consumer_lag_counts_pending_records(spark):
    log = make_log(spark, [(s, "K", "{}", p) for p in (0, 1) for s in range(0, 50)
                           if s % 7 != 3] + [(10, "K", "{}", 0)])
    commits = spark.createDataFrame([
        ("g", "measuring_log", 0, 12, dt.datetime(2026, 3, 2), None),
        ("g", "measuring_log", 0, 40, dt.datetime(2026, 3, 1), None),
        ("g", "measuring_log", 1, 0, dt.datetime(2026, 3, 1), None),
        ("g", "old_log", 0, 5, dt.datetime(2026, 3, 1), None),
    ], "group_id string, topic string, partition int, committed_offset bigint, "
       "commit_time timestamp, metadata string")
    got = {(r.topic, r.partition): (r.committed_offset, r.end_offset, r.pending) for r in
           offsets.consumer_lag(commits, {"measuring_log": log}, block=8).collect()}
    seqs = [s for s in range(50) if s % 7 != 3]
    assert got[("measuring_log", 0)] == (12, 50, sum(1 for s in seqs if s >= 12))
    assert got[("measuring_log", 1)] == (0, 50, len(seqs))
    assert got[("old_log", 0)] == (5, None, None)


def test_running_balance_segments_split_a_busy_station(spark):
    from hydrostream.operators import balances
    rows = [(i, "GZ", _flow("GZ", i % 13, BASE + dt.timedelta(minutes=i))) for i in range(500)]
    log = make_log(spark, rows)
    got = balances.running_balance(log, segment_rows=64).orderBy("seq").collect()
    total = 0
    for i, r in enumerate(got):
        total += i % 13
        assert (r["count"], r.measuring) == (i + 1, total)


def test_forecast_follows_a_linear_trend(spark):
    from hydrostream.operators import models
    days = [dt.date(2026, 3, 1) + dt.timedelta(days=i) for i in range(10)]
    series = spark.createDataFrame([("S", d, 100 + 10 * i) for i, d in enumerate(days)],
                                   "code string, day date, measuring bigint")
    row = models.forecast_from_series(series, window_days=7).collect()[0]
    assert row.forecast_day == dt.date(2026, 3, 11) and row.forecast_measuring == 200
