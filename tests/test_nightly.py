import datetime as dt
import os
import random

from chronofeat.plans.feature_jobs import USER_CHARGEBACKS, USER_ORDERS, build_history, latest_state
from chronofeat.plans.nightly import NightlyStore, received_between
from chronofeat.session import fresh_folder
from tests.conftest import raw_frame

FIRST = dt.datetime(2024, 1, 10)


def made_up_rows():
    """Orders of eight users that mostly arrive at once, some weeks late, some with a chargeback."""
    draw, rows = random.Random(11), []
    for n in range(150):
        placed = FIRST + dt.timedelta(hours=draw.randrange(45 * 24))
        received = placed + dt.timedelta(minutes=5, days=draw.choice([0, 0, 0, 0, 12, 33]))
        back = f"{placed + dt.timedelta(days=9)}" if draw.random() < 0.2 else None
        rows.append((f"o{n}", f"{placed}", draw.choice("abcdefgh"), back, "5.00", received))
    return [*rows, (None, f"{FIRST}", "a", None, "1.00", FIRST), ("x", "n/a", "a", None, "1.00", dt.datetime(2024, 2, 20, 12))]


def files_of(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_store_equals_the_jobs_after_each_night(spark):
    raw = raw_frame(spark, made_up_rows())
    store = NightlyStore(spark, fresh_folder(spark, "nightly"))
    nights = [dt.date(2024, 2, 18), dt.date(2024, 2, 19), dt.date(2024, 2, 21)]
    # At last comes an order older than all others.
    oldest = raw_frame(spark, [("old", "2024-01-02 10:00:00", "z", None, "1.00", dt.datetime(2024, 2, 20, 5))])
    before = None
    for night in nights:
        rows = raw.union(oldest) if night == nights[-1] else raw
        paths = [store.history_path(fs) for fs in store.feature_sets]
        held = [files_of(path) for path in paths]
        store.refresh(received_between(rows, before, night), night)
        for fs in (USER_ORDERS, USER_CHARGEBACKS):
            want = build_history(received_between(rows, None, night), fs, night)
            got = spark.read.parquet(store.history_path(fs)).select(*want.columns)
            assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())), (fs.name, night)
            newest = want.groupBy("cpf").agg({"timestamp": "max"}).count()
            assert spark.table(f"online_feature_store__{fs.name}").count() == newest
        if night == nights[1]:
            now = [files_of(path) for path in paths]
            assert all(old & new for old, new in zip(held, now, strict=True))  # days without a change keep their files
            changed = sorted(map(tuple, store.served_changes(night).collect()))
            store.refresh(received_between(rows, before, night), night)
            assert [files_of(path) for path in paths] == now
            assert sorted(map(tuple, store.served_changes(night).collect())) == changed
        before = night
    quarantined = spark.read.parquet(f"{store.root}/quarantine").select("reason").collect()
    assert sorted(r["reason"] for r in quarantined) == ["missing_order_id", "no_usable_time"]


def test_later_nights_read_their_rows_once_and_can_be_taken_back(spark):
    """Made up for the test: the second night is repeated without the order of user b."""
    stamp, night = dt.datetime(2024, 1, 10, 9), dt.date(2024, 1, 21)
    first = [("o1", f"{stamp}", "a", None, "1.00", stamp), ("o2", f"{stamp}", "b", None, "1.00", stamp)]
    later = [(f"n{n}", "2024-01-20 08:00:00", user, None, "1.00", dt.datetime(2024, 1, 20, 9)) for n, user in enumerate("abb")]
    store, read = NightlyStore(spark, fresh_folder(spark, "repeated"), (USER_ORDERS,)), spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    store.refresh(raw_frame(spark, first), dt.date(2024, 1, 20))
    arrivals = raw_frame(spark, later)
    store.refresh(spark.createDataFrame(arrivals.rdd.map(counted), arrivals.schema), night)
    assert read.value == len(later)
    for rows in (later, later[:1]):
        store.refresh(raw_frame(spark, rows), night)
        want = build_history(raw_frame(spark, first + rows), USER_ORDERS, night)
        got = spark.read.parquet(store.history_path(USER_ORDERS)).select(*want.columns)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
        served = spark.table("online_feature_store__user_orders")
        assert sorted(map(tuple, served.collect())) == sorted(map(tuple, latest_state(want, USER_ORDERS).collect()))
