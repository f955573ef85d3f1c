import datetime as dt

import pytest

from chronofeat.plans.feature_jobs import USER_CHARGEBACKS, USER_ORDERS, build_history, latest_state
from chronofeat.session import fresh_folder
from chronofeat.streaming.feature_feed import FeatureFeed
from tests.conftest import FIXTURE_ORDERS, raw_frame

END = dt.date(2020, 8, 20)


def arrivals():
    """The sample orders arrive a minute after they were placed. Made up for the test:
    a row 40 days late, one older than all others, a user without a key and a repeat."""
    rows = [(*order, "1.00", dt.datetime.fromisoformat(order[1]) + dt.timedelta(minutes=1)) for order in FIXTURE_ORDERS]
    odd = [
        ("late", "2020-05-11 13:00:00", "z", None, "1.00", dt.datetime(2020, 6, 20)),
        ("old", "2018-05-01 00:00:00", "w", "2020-05-01 00:00:00", "1.00", dt.datetime(2020, 7, 15)),
        ("keyless", "2020-05-11 13:00:00", None, None, "1.00", dt.datetime(2020, 7, 15)),
        rows[-1],
    ]
    return sorted(rows + odd, key=lambda row: row[5])


def sorted_rows(frame):
    return sorted(map(tuple, frame.collect()))


@pytest.mark.parametrize(("feature_set", "start"), [(USER_ORDERS, None), (USER_ORDERS, dt.date(2020, 5, 12)), (USER_CHARGEBACKS, None)])
def test_fed_history_equals_the_batch_job(spark, feature_set, start):
    landing, rows = fresh_folder(spark, "landing"), arrivals()
    feed = FeatureFeed(feature_set, fresh_folder(spark, "fed"), END, start, online=True)
    stamps = {}
    for part in (rows[:6], rows[6:10], rows[10:]):  # each run restarts from the checkpoint
        raw_frame(spark, part).coalesce(1).write.mode("append").parquet(landing)
        feed.run(spark, landing)
        if feature_set is USER_ORDERS:
            now = {row["cpf"]: row["timestamp"] for row in feed.online_table(spark).collect()}
            assert all(now[cpf] >= stamp for cpf, stamp in stamps.items())
            stamps = now
    feed.take_batch(raw_frame(spark, rows[10:]), 2)  # the last batch once more, as after a failure
    feed.close_days(spark)
    batch = build_history(raw_frame(spark, rows), feature_set, END, start)
    assert sorted_rows(feed.history(spark).select(*batch.columns)) == sorted_rows(batch)
    assert sorted_rows(feed.online_table(spark)) == sorted_rows(latest_state(batch, feature_set))
