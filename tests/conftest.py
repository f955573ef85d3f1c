import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from chronofeat.sources.order_events import ORDER_EVENTS_SCHEMA


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="chronofeat-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", scratch)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


# The published sample export of nine orders that FIXTURES.md lists: three users, three chargebacks.
FIXTURE_ORDERS = [
    ("a", "2018-05-12 00:00:01", "x", None),
    ("b", "2020-04-12 10:00:00", "y", None),
    ("c", "2020-05-10 00:00:01", "x", None),
    ("d", "2020-05-11 12:00:00", "z", None),
    ("e", "2020-05-11 15:00:00", "x", "2020-05-12 20:00:00"),
    ("f", "2020-05-12 21:00:00", "x", "2020-07-01 11:00:00"),
    ("g", "2020-05-13 22:00:00", "x", "2020-07-14 12:00:00"),
    ("h", "2020-07-15 02:00:00", "x", None),
    ("i", "2020-07-16 14:00:00", "x", None),
]


def raw_frame(spark, rows):
    """Raw export rows: (order_id, order_timestamp, cpf, chargeback_timestamp[, amount[, received_at]])."""
    full = []
    for r in rows:
        r = tuple(r)
        if len(r) == 4:
            r = r + ("10.00",)
        if len(r) == 5:
            r = r + (dt.datetime(2021, 1, 1),)
        full.append(r)
    return spark.createDataFrame(full, ORDER_EVENTS_SCHEMA)


@pytest.fixture
def fixture_raw(spark):
    return raw_frame(spark, FIXTURE_ORDERS)
