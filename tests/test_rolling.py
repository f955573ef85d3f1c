import datetime as dt

from pyspark.sql import functions as F

from chronofeat.plans.feature_jobs import (
    USER_CHARGEBACKS,
    USER_ORDERS,
    build_history,
    run_feature_job,
)
from tests.conftest import raw_frame

O = USER_ORDERS.feature_columns
C = USER_CHARGEBACKS.feature_columns


def triples(df, cols):
    return sorted(
        (r["cpf"], r["timestamp"].date().isoformat(), tuple(r[c] for c in cols)) for r in df.collect()
    )


ORDER_HISTORY = [
    ("x", "2018-05-12", (0, 0, 0)), ("x", "2018-05-13", (1, 1, 1)), ("x", "2018-05-16", (0, 1, 1)),
    ("x", "2018-05-20", (0, 0, 1)), ("x", "2018-06-12", (0, 0, 0)), ("x", "2020-05-11", (1, 1, 1)),
    ("x", "2020-05-12", (2, 2, 2)), ("x", "2020-05-13", (3, 3, 3)), ("x", "2020-05-14", (3, 4, 4)),
    ("x", "2020-05-15", (2, 4, 4)), ("x", "2020-05-16", (1, 4, 4)), ("x", "2020-05-17", (0, 4, 4)),
    ("x", "2020-05-18", (0, 3, 4)), ("x", "2020-05-19", (0, 2, 4)), ("x", "2020-05-20", (0, 1, 4)),
    ("x", "2020-05-21", (0, 0, 4)), ("x", "2020-06-10", (0, 0, 3)), ("x", "2020-06-11", (0, 0, 2)),
    ("x", "2020-06-12", (0, 0, 1)), ("x", "2020-06-13", (0, 0, 0)), ("x", "2020-07-16", (1, 1, 1)),
    ("x", "2020-07-17", (2, 2, 2)), ("y", "2018-05-12", (0, 0, 0)), ("y", "2020-04-13", (1, 1, 1)),
    ("y", "2020-04-16", (0, 1, 1)), ("y", "2020-04-20", (0, 0, 1)), ("y", "2020-05-13", (0, 0, 0)),
    ("z", "2018-05-12", (0, 0, 0)), ("z", "2020-05-12", (1, 1, 1)), ("z", "2020-05-15", (0, 1, 1)),
    ("z", "2020-05-19", (0, 0, 1)), ("z", "2020-06-11", (0, 0, 0)),
]

CHARGEBACK_HISTORY = [
    ("x", "2020-05-12", (0, 0, 0)), ("x", "2020-05-13", (1, 1, 1)), ("x", "2020-05-16", (0, 1, 1)),
    ("x", "2020-05-20", (0, 0, 1)), ("x", "2020-06-12", (0, 0, 0)), ("x", "2020-07-02", (1, 1, 1)),
    ("x", "2020-07-05", (0, 1, 1)), ("x", "2020-07-09", (0, 0, 1)), ("x", "2020-07-15", (1, 1, 2)),
]


def test_order_history_backfill(fixture_raw):
    h = build_history(fixture_raw, USER_ORDERS, "2020-07-17")
    assert triples(h, O) == sorted(ORDER_HISTORY)
    assert h.columns == ["cpf", "timestamp", *O, "year", "month", "day"]


def test_chargeback_history_backfill(fixture_raw):
    h = build_history(fixture_raw, USER_CHARGEBACKS, "2020-07-17")
    assert triples(h, C) == sorted(CHARGEBACK_HISTORY)


def test_latest_state_matches_published_online_table(fixture_raw):
    h = build_history(fixture_raw, USER_ORDERS, "2020-07-17")
    latest = {}
    for cpf, day, vals in triples(h, O):
        latest[cpf] = (day, vals)
    assert latest == {
        "x": ("2020-07-17", (2, 2, 2)),
        "y": ("2020-05-13", (0, 0, 0)),
        "z": ("2020-06-11", (0, 0, 0)),
    }


def test_incremental_runs_write_expected_rows_and_compact_to_backfill(spark, fixture_raw):
    store = f"{spark.conf.get('spark.checkpoint.dir')}/inc-{id(fixture_raw)}"
    runs = [
        (None, "2020-05-10", 10),
        ("2020-05-11", "2020-05-11", 3),
        ("2020-05-12", "2020-05-12", 3),
        ("2020-05-13", "2020-05-13", 3),
        ("2020-05-14", "2020-05-14", 3),
        ("2020-05-15", "2020-07-17", 17),
    ]
    total = 0
    for start, end, expected in runs:
        res = run_feature_job(fixture_raw, USER_ORDERS, store, end, start)
        assert res.rows.count() == expected
        total += expected
    stored = spark.read.parquet(store)
    assert stored.count() == total == 39
    # Rerunning a day changes nothing.
    run_feature_job(fixture_raw, USER_ORDERS, store, "2020-05-12", "2020-05-12")
    assert spark.read.parquet(store).count() == 39
    from chronofeat.plans.states import ORDER_COUNTS, compacted

    stored = spark.read.parquet(store)
    assert triples(compacted(stored, ORDER_COUNTS), O) == sorted(ORDER_HISTORY)
    online = spark.table("online_feature_store__user_orders")
    assert {r["cpf"]: r[O[2]] for r in online.collect()} == {"x": 2, "y": 0, "z": 0}


def test_odd_rows_midnight_nulls_malformed_and_repeats(spark):
    # Made-up rows: a midnight order, NULL key, malformed and impossible times, a repeat.
    raw = raw_frame(
        spark,
        [
            ("m1", "2024-01-10 00:00:00", "k", None),
            ("m1", "2024-01-10 00:00:00", "k", None),
            ("n1", "2024-01-10 10:00:00", None, None),
            ("n2", "2024-01-10 10:00:00", "k", None),
            (None, "2024-01-10 10:00:00", "k", None),
            ("b1", "10/01/2024 10:00", "k", None),
            ("b2", "2023-02-30 10:15:00", "k", None),
            ("b3", "", "k2", None),
        ],
    )
    h = build_history(raw, USER_ORDERS, "2024-01-12", "2024-01-10")
    got = triples(h, O)
    # Midnight events first count the next day; repeats count twice; bad rows ignored.
    assert got == [("k", "2024-01-10", (0, 0, 0)), ("k", "2024-01-11", (3, 3, 3))]


def test_empty_input_gives_empty_declared_schema(spark):
    raw = raw_frame(spark, [])
    h = build_history(raw, USER_ORDERS, "2024-01-12")
    assert h.count() == 0
    assert h.columns == ["cpf", "timestamp", *O, "year", "month", "day"]


def test_windows_are_monotone_and_match_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for i in range(400):
        day = dt.datetime(2024, 1, 1) + dt.timedelta(seconds=rnd.randrange(0, 60 * 86400))
        rows.append((f"o{i}", day.strftime("%Y-%m-%d %H:%M:%S"), rnd.choice("abcd"), None))
    raw = raw_frame(spark, rows)
    start, end = dt.date(2024, 1, 20), dt.date(2024, 3, 15)
    h = build_history(raw, USER_ORDERS, end, start)
    states = {}
    for cpf, day, vals in triples(h, O):
        states.setdefault(cpf, []).append((day, vals))
    for cpf, seq in states.items():
        for day, (a, b, c) in seq:
            assert a <= b <= c
    # Brute force: value at every day, compared with the state in force.
    events = [(r[2], dt.datetime.strptime(r[1], "%Y-%m-%d %H:%M:%S")) for r in rows]
    d = start
    while d <= end:
        midnight = dt.datetime(d.year, d.month, d.day)
        for cpf in "abcd":
            expect = tuple(
                sum(1 for k, t in events if k == cpf and midnight - dt.timedelta(days=w) <= t < midnight)
                for w in (3, 7, 30)
            )
            in_force = [v for day, v in states[cpf] if day <= d.isoformat()][-1]
            assert in_force == expect, (cpf, d)
        d += dt.timedelta(days=1)


def test_plan_has_no_pairwise_join_or_python(fixture_raw):
    h = build_history(fixture_raw, USER_ORDERS, "2020-07-17")
    plan = h._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    assert plan.count("Exchange") <= 2


def test_amount_statistics(spark):
    raw = raw_frame(
        spark,
        [
            ("a", "2024-01-01 10:00:00", "k", None, "10.00"),
            ("b", "2024-01-02 10:00:00", "k", None, "30.50"),
            ("c", "2024-01-02 11:00:00", "k", None, "12,50"),
            ("d", "2024-01-02 12:00:00", "k", None, None),
        ],
    )
    from chronofeat.plans.feature_jobs import USER_ORDER_AMOUNTS

    h = build_history(raw, USER_ORDER_AMOUNTS, "2024-01-05", "2024-01-02")
    rows = {r["timestamp"].date().isoformat(): r for r in h.collect()}
    r = rows["2024-01-03"]
    assert float(r["cpf_amount__sum_over_3_days_rolling_windows"]) == 40.5
    assert float(r["cpf_amount__min_over_3_days_rolling_windows"]) == 10.0
    assert r["cpf_amount__avg_over_3_days_rolling_windows"] == 20.25
    r = rows["2024-01-05"]
    assert float(r["cpf_amount__sum_over_3_days_rolling_windows"]) == 30.5
    assert r["cpf_amount__max_over_3_days_rolling_windows"] is not None
    assert F is not None
