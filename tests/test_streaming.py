"""Streaming queries: restarts from checkpoints, and equality with batch results."""

import datetime as dt
import os
import tempfile

from hydrostream.plans import batches
from hydrostream.schemas import ENVELOPE
from hydrostream.sinks import files
from hydrostream.sources.logs import read_log_stream
from hydrostream.streaming import app, queries as Q
from tests.conftest import BASE


def _reading(code, value):
    return ('{"code":"%s","type_measuring":"Q","measuring":%s,'
            '"date_measuring":"2026-03-01T10:00:00Z"}' % (code, value))


def _land(spark, folder, name, rows):
    """Write one landed file of (key, value, partition, seq, minutes) rows."""
    data = [(k, v, p, s, BASE + dt.timedelta(minutes=m)) for k, v, p, s, m in rows]
    spark.createDataFrame(data, ENVELOPE).coalesce(1).write.parquet(os.path.join(folder, name))


def _stream(spark, folder):
    return read_log_stream(spark, folder, file_name="*.parquet")


def test_restart_scenario(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    meas, reg = os.path.join(root, "m"), os.path.join(root, "r")
    os.makedirs(meas)
    os.makedirs(reg)
    run_out, geo_out = os.path.join(root, "running"), os.path.join(root, "geo")

    def run():
        for q in (Q.start_running_balance(_stream(spark, meas), run_out,
                                          os.path.join(root, "c1")),
                  Q.start_geo_balances(_stream(spark, meas), _stream(spark, reg), geo_out,
                                       os.path.join(root, "c2"))):
            q.awaitTermination()

    # Run 1: readings A 1.9, A 2.9, B 5.5 and A registered at "1".
    _land(spark, meas, "b1", [("A", _reading("A", 1.9), 0, 0, 1), ("A", _reading("A", 2.9), 0, 1, 2),
                              ("B", _reading("B", 5.5), 1, 0, 3),
                              ("B", _reading("B", 5.5), 1, 0, 3)])
    _land(spark, reg, "b1", [("A", '{"code":"A","latitude":"1","longitude":"x"}', 0, 0, 0)])
    run()
    # Run 2: no readings; B registered at "2", A moves to "9".
    _land(spark, reg, "b2", [("B", '{"code":"B","latitude":"2","longitude":"x"}', 0, 1, 5),
                             ("A", '{"code":"A","latitude":"9","longitude":"x"}', 0, 2, 6)])
    run()
    # Run 3: A 10.1.
    _land(spark, meas, "b3", [("A", _reading("A", 10.1), 0, 2, 7)])
    run()

    running = sorted((r.code, r["count"], r.measuring)
                     for r in spark.read.parquet(run_out).collect())
    assert running == [("A", 1, 1), ("A", 2, 3), ("A", 3, 13), ("B", 1, 5)]
    versions = spark.read.parquet(geo_out)
    assert sorted((r.version, r.code, r["count"], r.location.lat) for r in versions.collect()) == [
        (0, "A", 2, "1"),
        (1, "A", 2, "9"), (1, "B", 1, "2"), (2, "A", 3, "9")]
    latest = sorted((r.code, r["count"], r.measuring, r.location.lat)
                    for r in files.read_latest(spark, geo_out, "code").collect())
    assert latest == [("A", 3, 13, "9"), ("B", 1, 5, "2")]


def test_application_resumes_and_sets_invalid_records_aside(spark, tmp_path):
    """Every record here is made up, the broken ones on purpose."""
    meas, reg, root = (str(tmp_path / name) for name in ("m", "r", "app"))
    os.makedirs(meas)
    os.makedirs(reg)

    def run():
        Q.start_application(_stream(spark, meas), _stream(spark, reg), root).awaitTermination()

    _land(spark, meas, "b1", [("A", _reading("A", 1), 0, 0, 1), ("A", "{broken", 0, 1, 2)])
    _land(spark, reg, "b1", [("A", '{"code":"A","latitude":"1","longitude":"2"}', 0, 0, 0),
                             ("A", "[broken", 0, 1, 1), ("A", "[broken", 0, 1, 1)])
    run()
    _land(spark, meas, "b2", [("A", _reading("A", 4), 0, 2, 3),
                              ("A", '{"type_measuring":"pH","measuring":8}', 0, 3, 4)])
    _land(spark, reg, "b2", [("B", None, 0, 2, 5), ("A", "[broken", 0, 1, 1)])
    run()

    found = app.application_outputs(spark, root)
    assert sorted((r.output, r.key) for r in found.collect()) == [
        ("balance", "A"), ("balance", "A"), ("flow", "A"), ("flow", "A"), ("geo", "A"), ("high_ph", "A")]
    assert found.where("output = 'geo'").first().value == (
        '{"code":"A","count":2,"measuring":5,"date_measuring":"2026-03-01T10:00:00Z",'
        '"location":{"lat":"1","lon":"2"}}')
    assert sorted((r.source, r.seq, r.reason) for r in batches.application_rejects(spark, root).collect()) == [
        ("measuring_log", 1, "bad_json"), ("registry_log", 1, "bad_json"), ("registry_log", 2, "null_value")]
