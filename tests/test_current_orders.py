"""Deliveries merged into the current-orders table, with made-up orders."""

import datetime as dt
import os

from chronofeat.plans import current_orders
from chronofeat.plans.current_orders import merge_orders, read_orders
from chronofeat.session import fresh_folder
from tests.conftest import raw_frame


def delivered(spark, *rows):
    """Rows of (order, day of arrival)."""
    return raw_frame(spark, [(order, "2024-01-01 10:00:00", "x", None, f"{day}.00", dt.datetime(2024, 1, day)) for order, day in rows])


def content(spark, table):
    return {row["order_id"]: (row["amount"], row["n_rows"]) for row in read_orders(spark, table).collect()}


def test_merges_keep_the_newest_version_and_count_a_delivery_once(spark):
    table = fresh_folder(spark, "orders")
    assert content(spark, table) == {}
    merge_orders(table, delivered(spark, ("a", 5), ("b", 5), (None, 5)), delivery=0, parts=4)
    merge_orders(table, delivered(spark, ("a", 3), ("b", 9), ("c", 1), ("c", 2)), delivery=1)
    merge_orders(table, delivered(spark, ("a", 3), ("b", 9), ("c", 1), ("c", 2)), delivery=1)  # replayed
    want = {"a": ("5.00", 2), "b": ("9.00", 2), "c": ("2.00", 2)}
    assert content(spark, table) == want
    merge_orders(table, delivered(spark), delivery=2)
    assert content(spark, table) == want


def test_a_merge_leaves_other_parts_and_survives_one_that_was_cut_off(spark):
    table = fresh_folder(spark, "orders")
    merge_orders(table, delivered(spark, *[(f"o{n}", 1) for n in range(50)]), parts=8)
    os.makedirs(f"{table}/version=2/orders/part=0")  # a merge that never finished
    merge_orders(table, delivered(spark, ("o7", 2)))
    assert len([name for name in os.listdir(f"{table}/version=3/orders") if name.startswith("part=")]) == 1
    assert content(spark, table) == {f"o{n}": ("2.00", 2) if n == 7 else ("1.00", 1) for n in range(50)}


def test_a_merge_moves_its_rows_once(spark, monkeypatch):
    table, made = fresh_folder(spark, "orders"), []
    newest = current_orders.newest_of_versions
    monkeypatch.setattr(current_orders, "newest_of_versions", lambda *args: made.append(newest(*args)) or made[-1])
    merge_orders(table, delivered(spark, ("a", 1), ("b", 1)))
    merge_orders(table, delivered(spark, ("a", 2), ("a", 3)))
    assert content(spark, table) == {"a": ("3.00", 3), "b": ("1.00", 1)}
    plans = [rows._jdf.queryExecution().sparkPlan().toString() for rows in made]
    assert [plan.count("Exchange") + plan.count("InMemoryTableScan") for plan in plans] == [1, 1]
