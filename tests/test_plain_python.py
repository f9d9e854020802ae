"""Queries over a small landed folder against plain Python over the same records.

All records are made up, the broken ones on purpose.
"""

import datetime as dt
import json
import math
import random
from collections import Counter, defaultdict

import pytest
from conftest import make_log
from pyspark.sql import functions as F

from hydrostream.plans import queries, reports, runs
from hydrostream.streaming import app

UTC = dt.timezone.utc
START = dt.datetime(2026, 3, 18, tzinfo=UTC)
AS_OF = dt.datetime(2026, 3, 20, tzinfo=UTC)


def text_of(time):
    return time.strftime("%Y-%m-%dT%H:%M:%SZ")


@pytest.fixture(scope="module")
def readings():
    """(seq, key, value, partition, arrival) of the measurement log, without copies."""
    pick, out = random.Random(11), []
    for seq in range(500):
        key = pick.choice(["A", "A", "B", "C", "D", None])
        arrival = START + dt.timedelta(minutes=pick.randrange(6000))
        document = {"type_measuring": pick.choice(["Q", "Q", "pH", "T"]), "measuring": pick.randrange(100) / 8,
                    "date_measuring": text_of(arrival - dt.timedelta(hours=pick.choice([0, 0, 1, 5, 40])))}
        value = pick.choice([None, "{broken", '{"measuring":1}']) if pick.random() < 0.05 else json.dumps(document)
        out.append((seq, key, value, seq % 3, arrival))
    return out + [(500 + k, *out[7 * k][1:]) for k in range(20)]  # sent again


@pytest.fixture(scope="module")
def registrations():
    pick = random.Random(12)
    out = [(k, None, json.dumps({"code": pick.choice("ABCE"), "latitude": pick.choice(["43.05", "-3.05", "43,1"]),
                                 "longitude": str(k)}), k % 2, START + dt.timedelta(hours=pick.randrange(90)))
           for k in range(20)]
    return out + [(20, "A", "[broken", 0, START), (21, "A", '{"latitude":"1"}', 1, START), (22, None, None, 0, START)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, readings, registrations):
    """The landed folder; some rows landed twice."""
    path = tmp_path_factory.mktemp("landed")
    make_log(spark, readings + readings[:30]).write.parquet(f"{path}/measuring_log.parquet")
    make_log(spark, registrations + registrations[:3]).write.parquet(f"{path}/registry_log.parquet")
    return str(path)


@pytest.fixture(scope="module")
def valid(readings):
    """(seq, key, type, value, measured, arrival, document) of the valid records."""
    out = []
    for seq, key, value, partition, arrival in readings:
        if value and value.startswith("{") and "type_measuring" in value:
            d = json.loads(value)
            out.append((seq, key, d["type_measuring"], d["measuring"],
                        dt.datetime.fromisoformat(d["date_measuring"]), arrival, value))
    return out


def rows(df):
    """All rows as tuples, times in UTC."""
    times = [c for c, kind in df.dtypes if kind == "timestamp"]
    return sorted(map(tuple, df.withColumns({c: F.unix_seconds(c) for c in times}).collect()), key=str)


def seconds(time):
    return int(time.timestamp())


def balance(found):
    return len(found), sum(int(r[3]) for r in found), text_of(max(r[4] for r in found))


def flows_by_key(valid):
    out = defaultdict(list)
    for r in valid:
        if r[1] is not None and r[2] == "Q":
            out[r[1]].append(r)
    return out


def latest(registrations, until=None):
    """Latitude and longitude of each code's latest registration."""
    out = {}
    for seq, _, value, partition, arrival in sorted(registrations, key=lambda r: (r[4], r[3], r[0])):
        if value and value.startswith("{") and (until is None or arrival <= until):
            d = json.loads(value)
            if "code" in d:
                out[d["code"]] = (d["latitude"], d["longitude"])
    return out


def test_fields_and_times(spark, folder, valid, readings):
    objects = {r[0]: json.loads(r[2]) for r in readings if r[2] and r[2].startswith('{"')}
    measured = {k: d for k, d in objects.items() if "date_measuring" in d}
    found = {r.seq: r for r in queries.parse_instant(spark, folder).collect()}
    assert found.keys() == measured.keys() and all(r.valid and r.text == measured[k]["date_measuring"]
                                                   for k, r in found.items())
    assert {r.seq: r.text for r in queries.format_instant(spark, folder).collect()} == {
        k: d["date_measuring"] for k, d in measured.items()}
    doubles = {r.seq: r[-1] for r in queries.field_as_double(spark, folder).collect()}
    whole = {r.seq: r[-1] for r in queries.field_as_int(spark, folder).collect()}
    assert doubles == {k: d["measuring"] for k, d in objects.items()}
    assert whole == {k: int(d["measuring"]) for k, d in objects.items()}


def test_registry_records(spark, folder, registrations):
    assert {r.seq: r.value for r in queries.read_registry(spark, folder).collect()} == {r[0]: r[2] for r in registrations}
    coded = {r[0]: json.loads(r[2]) for r in registrations if r[2] and '"code"' in r[2]}
    found = queries.rekey_by_code(spark, folder).collect()
    assert {r.seq: (r.key, r.old_key) for r in found} == {k: (d["code"], None) for k, d in coded.items()}
    assert len(found) == len(coded)
    assert {r.seq for r in runs.decode_registry(spark, folder).collect()} == {*coded, 21}


def test_written_outputs(spark, folder, valid, readings, registrations):
    flows = Counter((r[1], r[6]) for r in valid if r[2] == "Q")
    assert Counter(map(tuple, runs.write_flow_readings(spark, folder).collect())) == flows
    assert Counter(map(tuple, runs.write_high_ph(spark, folder).collect())) == Counter(
        (r[1], r[6]) for r in valid if r[2] == "pH" and r[3] > 7)
    places = latest(registrations)
    expected = {k: (k, *balance(v), places[k]) for k, v in flows_by_key(valid).items() if k in places}
    for job in (runs.read_geo_balances, runs.geo_balance_merge):
        found = {r.code: (r.code, r["count"], r.measuring, r.date_measuring, tuple(r.location))
                 for r in job(spark, folder).collect()}
        assert found == expected
    assert dict(map(tuple, runs.tap_records(spark, folder).collect())) == {"registry": 20, "geo": len(expected)}


def test_rejected_records(spark, folder, readings, registrations):
    reasons = {None: "null_value", "{": "bad_json", "[": "bad_json"}
    bad = [("measuring_log", r[0], reasons.get(r[2] and r[2][0] if r[2] != '{"measuring":1}' else "-", "no_type"), r[1], r[4])
           for r in readings if not r[2] or "type_measuring" not in r[2]]
    bad += [("registry_log", r[0], reasons[r[2] and r[2][0]], r[1], r[4]) for r in registrations
            if not r[2] or r[2][0] == "["]
    for found in (runs.quarantine_job(spark, folder), app.run_quarantine(spark, folder)):
        assert sorted((r.source, r.seq, r.reason) for r in found.collect()) == sorted(r[:3] for r in bad)
    groups = defaultdict(list)
    for r in bad:
        groups[r[0], r[2]].append(r)
    assert rows(reports.reject_summary(spark, folder)) == sorted(
        ((*k, len(v), len({r[3] for r in v} - {None}), seconds(min(r[4] for r in v)), seconds(max(r[4] for r in v)))
         for k, v in groups.items()), key=str)


def test_balances_as_of_and_deduped(spark, folder, valid, registrations):
    known, places = flows_by_key([r for r in valid if r[5] <= AS_OF]), latest(registrations, AS_OF)
    assert rows(queries.registry_as_of(spark, folder)) == sorted((k, *v) for k, v in places.items())
    assert {r.code: (r["count"], r.measuring, r.date_measuring, tuple(r.location))
            for r in queries.balance_as_of(spark, folder).collect()} == {
        k: (*balance(v), places[k]) for k, v in known.items() if k in places}
    expected = []
    for key, found in flows_by_key(valid).items():
        once = list({r[6]: r for r in found}.values())
        expected.append((key, *balance(once), len(found) - len(once)))
    assert rows(queries.station_balance_deduped(spark, folder)) == sorted(expected)


def test_station_reports(spark, folder, valid, registrations, readings):
    places, now = latest(registrations), max(r[4] for r in readings)
    last = {k: max(r[5] for r in valid if r[1] == k) for k in "ABCD"}
    silent = {k: math.floor((now - last[k]).total_seconds() / 3600) if k in last else None for k in places}
    assert {r.code: r.hours_silent for r in reports.stale_stations(spark, folder).collect()} == {
        k: h for k, h in silent.items() if k not in last or now - last[k] > dt.timedelta(hours=24)}
    high = defaultdict(list)
    for r in valid:
        if r[2] == "pH" and r[3] > 7 and r[1] in places:
            high[r[1]].append(r)
    found = reports.high_ph_station_map(spark, folder)
    assert [r[:4] for r in rows(found)] == sorted(
        (k, len(v), max(r[3] for r in v), seconds(max(r[4] for r in v))) for k, v in high.items())
    gaps = []
    for key, own in flows_by_key(valid).items():
        times = sorted(r[4] for r in own)
        gaps += [(key, seconds(a), seconds(b), seconds(b) - seconds(a)) for a, b in zip(times, times[1:])
                 if b - a > dt.timedelta(hours=12)]
    assert rows(reports.reading_gaps(spark, folder)) == sorted(gaps)
    cells = defaultdict(list)
    for key, own in flows_by_key(valid).items():
        if key in places:
            lat, lon = places[key]
            cell = (None, None) if "," in lat else ({"43.05": 43.0, "-3.05": -3.1}[lat], float(lon))
            cells[cell].append(balance(own))
    assert rows(reports.geo_grid_balances(spark, folder)) == sorted(
        ((*k, len(v), sum(b[0] for b in v), sum(b[1] for b in v)) for k, v in cells.items()), key=str)


def test_profiles_and_sketches(spark, folder, valid):
    kinds = defaultdict(list)
    for r in valid:
        kinds[r[2]].append(r)
    assert rows(reports.type_profile(spark, folder)) == sorted(
        (k, len(v), len({r[1] for r in v} - {None}), 0, 0, min(r[3] for r in v), max(r[3] for r in v))
        for k, v in kinds.items())
    days = defaultdict(set)
    for r in valid:
        if r[1]:
            days[r[5].date()].add(r[1])
    assert {r.day: r.stations for r in reports.approx_distinct_stations_daily(spark, folder).collect()} == {
        k: len(v) for k, v in days.items()}
    for r in reports.approx_flow_quantiles(spark, folder).collect():
        own = sorted(x[3] for x in flows_by_key(valid)[r.code])
        assert r.readings == len(own)
        for q, value in ((0.5, r.p50), (0.95, r.p95)):
            low, high = max(1, math.floor((q - 0.01) * len(own))), min(len(own), math.ceil((q + 0.01) * len(own)))
            assert own[low - 1] <= value <= own[high - 1]
    assert dict(map(tuple, reports.heavy_hitter_stations(spark, folder).collect())) == Counter(r[1] for r in valid if r[1])
    scored = reports.reading_anomaly_model(spark, folder)
    assert scored.count() > 0 and scored.columns[:2] == ["partition", "seq"]


def test_streams(spark, folder, valid):
    late = {r[0] for r in valid if r[5] - r[4] > dt.timedelta(hours=1)}
    found = [r.seq for r in app.run_late_readings(spark, folder).collect()]
    assert set(found) == late and len(found) == len(late)
    assert Counter(map(tuple, app.run_dedup_readings(spark, folder).collect())) == Counter(
        {(r[1], r[6]) for r in valid})
    daily = {(r.code, r.day): (r["count"], r.measuring, r.date_measuring)
             for r in queries.daily_flow_balance(spark, folder).collect()}
    closed = app.run_daily_flow(spark, folder).collect()
    assert closed and all(daily[r.code, r.day] == (r["count"], r.measuring, r.date_measuring) for r in closed)
    sessions = app.run_reading_sessions(spark, folder).collect()
    assert sessions and all(r.first_reading <= r.last_reading < r.silent_from for r in sessions)
