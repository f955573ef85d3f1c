import datetime as dt

import pytest
from pyspark.sql import functions as F
from chronofeat.plans.orders import classify_rows, current_version, duplicate_report
from chronofeat.plans.states import (
    ORDER_COUNTS,
    compacted,
    online_upsert,
    online_view,
    zero_filled,
)
from tests.conftest import raw_frame

HIST_SCHEMA = (
    "cpf string, timestamp timestamp, cpf_orders__count_over_3_days_rolling_windows int, "
    "cpf_orders__count_over_7_days_rolling_windows int, cpf_orders__count_over_30_days_rolling_windows int, "
    "year int, month int, day int"
)


def hist(spark, rows):
    return spark.createDataFrame(
        [(c, dt.datetime(2024, 1, d), a, b, e, 2024, 1, d) for c, d, a, b, e in rows], HIST_SCHEMA
    )


def test_online_view_ties_prefer_larger_counts_null_lowest(spark):
    h = hist(spark, [("k", 1, 1, 1, 1), ("k", 2, 0, 0, None), ("k", 2, 0, 0, 3), ("k", 2, 0, 0, 3), ("j", 1, None, None, None)])
    got = {r["cpf"]: (r["timestamp"].day, r[ORDER_COUNTS[2]]) for r in online_view(h, ORDER_COUNTS).collect()}
    assert got == {"k": (2, 3), "j": (1, None)}


def test_compaction_is_idempotent_and_null_safe(spark):
    h = hist(spark, [("k", 1, 1, 1, 1), ("k", 2, 1, 1, 1), ("k", 3, None, 1, 1), ("k", 4, None, 1, 1), ("k", 5, 1, 1, 1)])
    once = compacted(h, ORDER_COUNTS)
    assert sorted(r["timestamp"].day for r in once.collect()) == [1, 3, 5]
    assert compacted(once, ORDER_COUNTS).count() == 3


def test_zero_fill_touches_only_feature_columns(spark):
    h = hist(spark, [("k", 1, None, 2, None)])
    r = zero_filled(h, ORDER_COUNTS).collect()[0]
    assert (r[ORDER_COUNTS[0]], r[ORDER_COUNTS[1]], r[ORDER_COUNTS[2]]) == (0, 2, 0)


def test_online_upsert_never_moves_backwards(spark):
    old = hist(spark, [("k", 5, 1, 1, 1), ("j", 1, 0, 0, 0)]).select("cpf", "timestamp", *ORDER_COUNTS)
    new_hist = hist(spark, [("k", 3, 2, 2, 2), ("j", 1, 9, 9, 9), ("n", 2, 1, 1, 1)])
    got = {r["cpf"]: (r["timestamp"].day, r[ORDER_COUNTS[0]]) for r in online_upsert(old, new_hist, ORDER_COUNTS).collect()}
    assert got == {"k": (5, 1), "j": (1, 9), "n": (2, 1)}


def test_validation_reasons_in_check_order(spark):
    # Made-up export rows, one per failure kind.
    raw = raw_frame(
        spark,
        [
            (None, "2024-01-01 00:00:00", "k", None, "1.00"),
            ("a", "2024-01-01 00:00:00", None, None, "1.00"),
            ("b", "2024-13-01 00:00:00", "k", None, "1.00"),
            ("c", "2024-01-01 00:00:00", "k", "n/a", "1.00"),
            ("d", "2024-01-01 00:00:00", "k", "", "12,50"),
            ("e", "2024-01-01 00:00:00", "k", "", None),
        ],
    )
    got = {r["order_id"]: r["reason"] for r in classify_rows(raw).collect()}
    assert got == {
        None: "missing_order_id",
        "a": "missing_cpf",
        "b": "bad_order_timestamp",
        "c": "bad_chargeback_timestamp",
        "d": "bad_amount",
        "e": None,
    }


def test_current_version_and_duplicates(spark):
    raw = raw_frame(
        spark,
        [
            ("a", "2024-01-01 00:00:00", "k", None, "1.00", dt.datetime(2024, 1, 1)),
            ("a", "2024-01-01 00:00:00", "k", None, "1.00", dt.datetime(2024, 1, 1)),
            ("a", "2024-01-01 00:00:00", "k", "2024-01-05 00:00:00", "1.00", dt.datetime(2024, 1, 6)),
            ("b", "2024-01-01 00:00:00", "k", None, "1.00", dt.datetime(2024, 1, 1)),
        ],
    )
    cur = {r["order_id"]: (r["chargeback_timestamp"], r["n_rows"]) for r in current_version(raw).collect()}
    assert cur == {"a": ("2024-01-05 00:00:00", 3), "b": (None, 1)}
    dup = duplicate_report(raw).collect()
    assert len(dup) == 1 and dup[0]["n_versions"] == 2 and dup[0]["chargeback_added"] is True
    assert F is not None
