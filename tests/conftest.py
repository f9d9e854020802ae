import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from hydrostream import configure_session
from hydrostream.schemas import ENVELOPE


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="hydrostream-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("hydrostream-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    configure_session(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def make_log(spark, rows, start=BASE, step_seconds=60):
    """A log from (seq, key, value) or (seq, key, value, partition, arrival) tuples."""
    out = []
    for i, r in enumerate(rows):
        seq, key, value = r[0], r[1], r[2]
        partition = r[3] if len(r) > 3 else 0
        arrival = r[4] if len(r) > 4 else start + dt.timedelta(seconds=step_seconds * i)
        out.append((key, value, partition, seq, arrival))
    return spark.createDataFrame(out, ENVELOPE)
