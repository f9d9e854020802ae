"""The application over several batches: copies, continued balances, retries and topics."""

import datetime as dt
import glob
import json
import random
import statistics

from conftest import make_log
from pyspark.sql import functions as F

from hydrostream.operators import balances, history
from hydrostream.plans import batches, jobs, queries
from hydrostream.sinks import files, state
from hydrostream.streaming import app


def flow(value, day=1):
    return json.dumps({"date_measuring": f"2026-03-{day:02}T00:00:00Z", "type_measuring": "Q", "measuring": value})


def test_copies_are_found_much_later(spark, tmp_path):
    seen = state.seen_offsets(str(tmp_path))
    pick, known = random.Random(4), set()
    for batch in range(state.FULL_EVERY + 3):
        # Offsets around the edges of bitmaps, some of them again and again.
        rows = {(pick.randrange(2), pick.choice([0, 1, 7, 8, 9, 32767, 32768, 32769, 65536, 10 ** 12]) + pick.randrange(3))
                for _ in range(4)}
        table = spark.createDataFrame([("m", *r) for r in rows], "log string, partition int, seq long")
        for _ in range(2 if batch % 9 == 0 else 1):  # some batches are run twice
            found = {(r.partition, r.seq) for r in state.unseen(table, seen, batch).collect()}
            assert found == rows - known
            state.mark_seen(table, seen, batch)
        known |= rows
    assert glob.glob(f"{tmp_path}/full=1/*.parquet")
    bits = seen.before(spark, batch + 1).agg(F.sum(F.bitmap_count("bits"))).first()[0]
    assert bits == len(known)


def test_blocks_read_whole_need_no_bitmap(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(state, "FULL_EVERY", 2)
    seen, known = state.seen_offsets(str(tmp_path)), set()
    size = state.BLOCK_OFFSETS  # the second block holds offsets 1 to size
    for batch, (first, end) in enumerate([(1, 20_000), (20_000, size + 6), (0, size + 9), (5, 7), (size - 1, size + 12)]):
        table = spark.range(first, end).select(F.lit("m").alias("log"), F.lit(0).alias("partition"), F.col("id").alias("seq"))
        fresh = state.unseen(table, seen, batch)
        assert {r.seq for r in fresh.collect()} == set(range(first, end)) - known
        state.mark_seen(fresh, seen, batch)
        known |= set(range(first, end))
    for full in (1, 2):
        rows = {r.block: r for r in spark.read.parquet(f"{tmp_path}/full={full}").collect()}
        assert rows[1].every and rows[1].bits is None
        assert not rows[2].every and rows[2].bits is not None


def test_balance_log_goes_on_and_keeps_its_order(spark, tmp_path):
    pick = random.Random(5)
    rows = [(k, pick.choice("AAAB"), flow(pick.randint(1, 99), pick.randint(1, 28))) for k in range(90)]
    parts = [rows[:40], rows[20:40] + rows[40:70], rows[70:], []]
    for batch, part in enumerate(parts):
        for _ in range(2):
            log = make_log(spark, part).repartition(3)
            path = jobs.balance_log_job(log, str(tmp_path), batch)["balance_log"]
    found = jobs.read_balance_log(spark, path)
    whole = balances.running_balance(make_log(spark, rows)).drop("seq")
    assert sorted(map(tuple, found.drop("key").collect())) == sorted(map(tuple, whole.collect()))
    assert {(r.code, r["count"]) for r in jobs.latest_balance(found).collect()} == {
        (code, sum(r[1] == code for r in rows)) for code in "AB"}
    counts = {"A": [], "B": []}
    for batch in range(3):
        for file in sorted(glob.glob(f"{path}/batch_id={batch}/part-*.parquet")):
            for r in spark.read.parquet(file).collect():
                counts[r.code].append(r["count"])
    assert all(c == list(range(1, len(c) + 1)) for c in counts.values())


def test_half_written_batch_is_replaced(spark, tmp_path, monkeypatch):
    log = make_log(spark, [(1, "A", flow(2)), (2, "A", flow(3))])
    places = make_log(spark, [(1, "A", '{"code":"A","latitude":"1","longitude":"2"}')])
    write = files.write_version
    with monkeypatch.context() as m:
        m.setattr(files, "write_version", lambda *a: 1 / 0)
        try:
            batches.run_application(log, places, str(tmp_path), 0)
        except ZeroDivisionError:
            pass
    assert files.write_version is write
    batches.run_application(log, places, str(tmp_path), 0)
    batches.run_application(log, places, str(tmp_path), 1)  # copies alone
    found = batches.written_documents(spark, str(tmp_path))
    assert sorted((r.output, r.seq or 0) for r in found.where("batch = 0").collect()) == [
        ("balance", 1), ("balance", 2), ("flow", 1), ("flow", 2), ("geo", 0)]
    assert {r.output for r in found.where("batch = 1").collect()} <= {"geo"}


def test_topics_get_their_records_in_order(spark, tmp_path):
    readings = [(k, "AB"[k % 2] if k % 5 else None, flow(k)) for k in range(30)]
    readings += [(40, "A", '{"type_measuring":"pH","measuring":9}'), (41, "A", "{")]
    places = make_log(spark, [(1, "A", '{"code":"A","latitude":"1","longitude":"2"}')])
    sent = []

    def send(records, batch):
        sent.append([[tuple(r) for r in part] for part in records.rdd.glom().collect()])

    for batch, part in enumerate((readings[:15], readings[15:])):
        batches.run_application(make_log(spark, part), places, str(tmp_path), batch)
        batches.publish(spark, str(tmp_path), batch, send)
    by_key = {}
    for parts in sent:
        for part in parts:
            for topic, key, value in part:
                by_key.setdefault((topic, key), []).append(value)
    keyed = [r for r in readings[:30] if r[1]]
    for code in "AB":
        assert by_key["kstream-measuring-q", code] == [r[2] for r in keyed if r[1] == code]
        counts = [json.loads(v)["count"] for v in by_key["kstream-qbalance-temp", code]]
        assert counts == list(range(1, len(counts) + 1)) and counts
    assert len(by_key["kstream-measuring-q", None]) == 6
    assert by_key["kstream-measuring-ph", "A"] == [readings[30][2]]
    assert [json.loads(v)["count"] for v in by_key["kstream-qbalace-registry-geo", "A"]] == [
        sum(r[1] == "A" for r in readings[:15]), sum(r[1] == "A" for r in keyed)]
    assert len(by_key) == 7


def test_readings_stand_where_their_station_was(spark, tmp_path):
    """Equal arrivals, moves, times before 1970 and readings without key or time; all made up."""
    pick = random.Random(6)

    def moment():
        return dt.datetime(*pick.choice([(2026, 3, 1), (2026, 3, 2), (1969, 12, 31)]), pick.randrange(4),
                           pick.choice([0, 30]), tzinfo=dt.timezone.utc)

    moves = [(k, None, json.dumps({"code": pick.choice("AB"), "latitude": str(k)}), k % 2, moment()) for k in range(25)]
    rows = []
    for k in range(150):
        time = moment().strftime("%Y-%m-%dT%H:%M:%SZ") if k % 7 else "no time"
        rows.append((k, pick.choice(["A", "B", "C", None]), json.dumps(
            {"type_measuring": "T", "measuring": k, "date_measuring": time})))
    rows += [(200, "A", "{"), (201, "A", '{"type_measuring":"T"}')]
    for batch, part in enumerate((rows[:90], rows[60:], rows[60:])):
        path = jobs.located_readings_job(make_log(spark, part), make_log(spark, moves), str(tmp_path),
                                         min(batch, 1))["located_readings"]
    found = {r.seq: r for r in spark.read.parquet(path).collect()}
    assert len(found) == spark.read.parquet(path).count() == 151 and found[201].measuring is None
    for k, key, value in rows[:150]:
        time = json.loads(value)["date_measuring"]
        time = None if time == "no time" else dt.datetime.fromisoformat(time)
        known = [(at, p, s, json.loads(v)["latitude"]) for s, _, v, p, at in moves
                 if time and at <= time and json.loads(v)["code"] == key]
        assert (found[k].code, found[k].latitude) == (key, max(known)[3] if known else None)
        assert (found[k].measured is None) == (time is None) and found[k].longitude is None


def test_daily_balances_are_restated(spark, tmp_path):
    pick = random.Random(7)
    rows = []
    for k in range(200):
        arrival = dt.datetime(2026, 3, 1 + k // 40, pick.randrange(24), tzinfo=dt.timezone.utc)
        day = pick.choice(["2026-03-01", "2026-03-02", "1969-12-31"])
        rows.append((k, pick.choice("AB"), json.dumps(
            {"type_measuring": "Q", "measuring": k + 0.5, "date_measuring": f"{day}T0{k % 10}:00:00Z"}), 0, arrival))
    nights = [rows[:80], rows[80:120], rows[120:], rows[120:]]
    for night, part in enumerate(nights):
        path = jobs.daily_balances_job(make_log(spark, part), str(tmp_path), min(night, 2))
    expected = []
    for code in "AB":
        for day in ("2026-03-01", "2026-03-02", "1969-12-31"):
            own = [(r[4].date(), r[0], json.loads(r[2])["date_measuring"]) for r in rows if r[1] == code and day in r[2]]
            for version, date in enumerate(sorted({r[0] for r in own}), 1):
                known = [r for r in own if r[0] <= date]
                expected.append((code, dt.date.fromisoformat(day), date, version, len(known),
                                 sum(r[1] for r in known), max(r[2] for r in known)))
    assert sorted(map(tuple, spark.read.parquet(path).drop("batch_id").collect())) == sorted(expected)


def test_station_periods_and_moves(spark, tmp_path):
    """Registrations and asset changes at equal times, with nulls and copies; all made up."""
    pick = random.Random(9)

    def moment():
        return dt.datetime(2026, pick.randrange(1, 7), pick.choice([1, 2]), tzinfo=dt.timezone.utc)

    moves = [(k, None, json.dumps({"code": pick.choice("ABC"), "latitude": pick.choice(["1", "2", None])}), k % 2,
              moment()) for k in range(40)]
    changes = [(k, pick.choice(["A", "B", "D", None]), pick.choice(["well", None]), pick.choice("NM"), moment())
               for k in range(30)]
    assets = spark.createDataFrame(changes + changes[:5], "change_id long, code string, kind string, network string, "
                                                          "changed_at timestamp")
    log = make_log(spark, moves + moves[:5])
    for _ in range(2):
        path = jobs.station_history_job(log, assets, str(tmp_path))["station_history"]
    expected, moved = [], []
    for code in "ABCD":
        own = sorted((at, p, s, json.loads(v)["latitude"]) for s, _, v, p, at in moves if json.loads(v)["code"] == code)
        entries = sorted((at, k, kind, network) for k, c, kind, network, at in changes if c == code)
        periods = []
        for time in sorted({r[0] for r in own + entries}):
            place = [r for r in own if r[0] <= time][-1:] or [(None,) * 4]
            entry = [r for r in entries if r[0] <= time][-1:] or [(None,) * 4]
            now = (place[0][3], None, entry[0][2], entry[0][3])
            if not periods or periods[-1][1] != now:
                periods.append((time, now))
        ends = [p[0] for p in periods[1:]] + [None]
        expected += [(code, time, end, *now) for (time, now), end in zip(periods, ends)]
        moved += [(code, r[2]) for k, r in enumerate(own) if not k or own[k - 1][3] != r[3]]
    times = [F.col(c).cast("long").alias(c) for c in ("valid_from", "valid_to")]
    found = spark.read.parquet(path).select("code", *times, "latitude", "longitude", "kind", "network")

    def seconds(time):
        return None if time is None else int(time.timestamp())

    assert set(map(tuple, found.collect())) == {(r[0], seconds(r[1]), seconds(r[2]), *r[3:]) for r in expected}
    assert found.count() == len(expected)
    assert sorted((r.code, r.seq) for r in history.station_moves(log).collect()) == sorted(moved)


def test_stream_goes_on_from_history(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    found = {(r.code, r.seq): r for r in app.backfill_then_stream_job(spark, tables).collect()}
    log = queries.measuring_log(spark, tables)
    first = {r.partition: r.seq for r in log.where("arrival >= '2026-03-16'").groupBy("partition").agg(
        F.min("seq").alias("seq")).collect()}
    whole = balances.running_balance_changes(log).collect()
    expected = {(r.code, r.seq): (r["count"], r.measuring, r.date_measuring)
                for r in whole if r.seq >= first.get(r.partition, 10 ** 18)}
    assert {k: (r["count"], r.measuring, r.date_measuring) for k, r in found.items()} == expected
    assert 0 < len(found) < len(whole)


def test_repaired_records_are_processed_once(spark, tmp_path):
    """The faults are made up, one of each kind."""
    good = '{"type_measuring":"Q","measuring":5,"date_measuring":"2026-03-01T00:00:00Z"}'
    late = good.replace("00Z", "00.250+01:30")
    cases = [(good + "}", good), (good[:-1] + ", }", good[:-1] + " }"), (good.replace('"', "'"), good), (good[:-1], None),
             (late, good.replace("03-01T00:00:00Z", "02-28T22:30:00.250Z")), (late + "}", good.replace(
                 "03-01T00:00:00Z", "02-28T22:30:00.250Z")), (good.replace("00Z", "00-19:00"), None),
             (good.replace("T00:00:00Z", ""), None), (None, None), ('{"measuring":1}', None), ("", None),
             (good.replace("00Z", "00-18:00"), good.replace("T00:00:00Z", "T18:00:00Z"))]
    places = [(1, "A", '{"code":"A","latitude":"1","longitude":"2",}'), (2, "A", "[")]
    root = str(tmp_path)
    batches.run_application(make_log(spark, [(k, "A", c[0]) for k, c in enumerate(cases)]), make_log(spark, places), root, 0)
    for batch in (1, 2, 2):
        batches.repair_rejects(spark, root, batch)
    found = spark.read.parquet(f"{root}/repairs/batch_id=1").collect()
    assert {r.seq: r.repaired for r in found if r.source == "measuring_log"} == {k: c[1] for k, c in enumerate(cases)}
    assert {r.seq: r.repaired for r in found if r.source == "registry_log"} == {1: places[0][2].replace(",}", "}"), 2: None}
    written = batches.written_documents(spark, root)
    mended = [k for k, c in enumerate(cases) if c[1]]
    assert sorted(r.seq for r in written.where("output = 'flow'").collect()) == mended
    last = written.where("output = 'geo'").orderBy(F.desc("batch")).first().value
    assert json.loads(last) == {"code": "A", "count": len(mended), "measuring": 5 * len(mended),
                                "date_measuring": "2026-03-01T18:00:00Z", "location": {"lat": "1", "lon": "2"}}
