"""Water reports and stopping at bad input on small logs (all records are made up)."""

import datetime as dt
import itertools
import random

import pytest

from hydrostream.operators import quality, water
from hydrostream.plans import jobs
from tests.conftest import make_log

START = dt.datetime(2026, 3, 1)


def reading(kind, value, hours):
    when = (START + dt.timedelta(hours=hours)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return f'{{"type_measuring":"{kind}","measuring":{value},"date_measuring":"{when}"}}'


def test_volume_is_split_at_midnight_and_skips_gaps(spark):
    log = make_log(spark, enumerated([
        ("A", reading("Q", 10, 20)), ("A", reading("Q", 20, 28)),      # over midnight, 15 there
        ("A", reading("Q", 4, 41)), ("A", reading("Q", '"8"', 41)),    # 13 hours later; mean 6
        ("A", reading("Q", 0, 42)), ("A", reading("Q", '"NaN"', 41.5)),
        ("B", reading("Q", 5, 1)), ("C", reading("Q", -2, 12)), ("C", reading("Q", -2, 24))]))
    found = {(r.code, r.day.day): (r.covered_hours, r.volume, r.mean_flow)
             for r in water.flow_volume_daily(log).collect()}
    assert found == {("A", 1): (4, 50, 12.5), ("A", 2): (5, 73, pytest.approx(14.6)), ("C", 1): (12, -24, -2)}


def test_episodes_equal_grouping_in_order(spark):
    pick = random.Random(5)
    rows = [(pick.choice("AB"), pick.choice([6, 7, 7.5, 9]), pick.randrange(90)) for _ in range(150)]
    log = make_log(spark, enumerated([(k, reading("pH", v, h)) for k, v, h in rows]
                                     + [("A", reading("pH", '"NaN"', 200)), (None, reading("pH", 9, 1))]))
    wanted = set()
    for code in "AB":
        moments = {}
        for k, v, h in rows + [("A", 0, 200)]:
            if k == code:
                moments.setdefault(h, []).append(v)
        runs = [(high, [h for h, _ in run]) for high, run in itertools.groupby(
            sorted(moments.items()), lambda m: max(m[1]) > 7)]
        for at, (high, hours) in enumerate(runs):
            if high:
                values = [v for h in hours for v in moments[h] if v > 7]
                wanted.add((code, hours[0], hours[-1], runs[at + 1][1][0] if at + 1 < len(runs) else None,
                            len(values), max(values)))
    found = water.high_ph_episodes(log).selectExpr(
        "code", *[f"cast((unix_seconds({c}) - unix_seconds(timestamp'2026-03-01')) / 3600 as int) {c}"
                  for c in ("started", "last_high", "cleared")], "readings", "max_ph")
    assert {tuple(r) for r in found.collect()} == wanted


def test_quality_sheet_joins_spellings_of_a_type(spark):
    log = make_log(spark, enumerated([
        ("A", reading("pH", 7, 1)), ("A", reading(" PH", '"8"', 2)), ("A", reading("Tu", 3, 3)),
        ("A", reading("salt", 3, 3)), ("A", reading("Ta", '"warm"', 3)), ("A", reading("q", 2, 25))]))
    found = {r.day.day: (r.readings, r.ph, r.tu, r.ta, r.q) for r in water.daily_quality_report(log).collect()}
    assert found == {1: (3, 7.5, 3, None, None), 2: (1, None, None, None, 2)}


def test_each_partition_stops_at_its_first_invalid_record(spark, tmp_path):
    good = reading("Q", 1, 1)
    log = make_log(spark, [(1, "A", good, 0, START), (5, "A", "{", 0, START), (3, "A", good, 0, START),
                           (3, "A", good, 0, START), (9, "A", None, 0, START), (1, "A", good, 1, START)])
    found = {tuple(r) for r in quality.stopping_points(log, log.limit(0)).collect()}
    assert found == {("measuring_log", 0, 5, "bad_json", 2, 2), ("measuring_log", 1, None, None, 1, 0)}
    with pytest.raises(jobs.InvalidRecord, match="partition 0, seq 5: bad_json"):
        jobs.route_readings_job(log, str(tmp_path), fail_on_invalid=True)
    assert not list(tmp_path.iterdir())


def enumerated(rows):
    return [(seq, key, value) for seq, (key, value) in enumerate(rows)]
