"""Large inputs go to more tasks, so that the memory of one task stays the same."""

import pytest

from chronofeat.operators import rolling
from chronofeat.plans.feature_jobs import USER_ORDERS, build_history
from chronofeat.plans.nightly import NightlyStore
from chronofeat.plans.orders import current_version
from chronofeat.session import fresh_folder


@pytest.fixture
def expected(monkeypatch):
    """The numbers of rows that window passes are told to expect."""
    told, by_key = [], rolling._by_key
    monkeypatch.setattr(rolling, "_by_key", lambda rows, keys, n: told.append(n) or by_key(rows, keys, n))
    return told


def test_history_tasks_grow_with_the_events(fixture_raw, monkeypatch):
    usual = sorted(build_history(fixture_raw, USER_ORDERS, "2020-07-17").collect())
    monkeypatch.setattr(rolling, "ROWS_PER_TASK", 1)
    many = build_history(fixture_raw, USER_ORDERS, "2020-07-17")
    assert many.rdd.getNumPartitions() == 9 * 5  # an event enters once, leaves three windows and anchors its user
    assert sorted(many.collect()) == usual


def test_nightly_runs_are_sized(spark, fixture_raw, expected):
    NightlyStore(spark, fresh_folder(spark, "sized")).refresh(fixture_raw, "2020-07-17")
    assert expected and all(expected)


def test_partials_out_of_reach_only_name_their_keys(spark):
    partials = spark.createDataFrame([("x", 1, 5), ("x", 2, 5), ("y", 98, 7), ("z", 100, 9)], "cpf string, d int, n int")
    reached = rolling.reached_partials(partials, ["cpf"], [3, 7], 100, 100)
    assert sorted(map(tuple, reached.collect()), key=str) == [("x", None, None), ("y", 98, 7), ("z", None, None)]


def test_versions_are_picked_after_one_move(fixture_raw):
    plan = current_version(fixture_raw)._jdf.queryExecution().executedPlan().toString()
    moved = plan.split("Exchange hashpartitioning(order_id")
    assert len(moved) == 2 and "Aggregate" in moved[0]
    assert "Sort" not in moved[1] and "Aggregate" not in moved[1]  # a task does not sort its whole part of the input
