"""Erasure of closed users and back-tests of decline rules, on made-up rows."""

from chronofeat.plans.decline_rules import backtest_rules
from chronofeat.plans.erasure import closed_users, erase_users
from chronofeat.session import fresh_folder


def test_every_spelling_goes_and_nothing_else(spark):
    registry = spark.createDataFrame([(1, "111", " Closed "), (2, "222", "active"), (3, "1-11", "closed"), (4, None, "closed")], "user_id long, cpf string, status string")
    table = spark.createDataFrame([("1.1-1",), ("11 1",), ("222",), ("222",), (None,), ("1112",)], "cpf string")
    target = fresh_folder(spark, "erased")
    report = erase_users(closed_users(registry), {"orders": table}, target)
    assert sorted(map(tuple, report.collect())) == [(1, "orders", 2), (3, "orders", 2), (4, "orders", 0)]
    kept = spark.read.parquet(f"{target}/orders.parquet")
    assert sorted(str(row.cpf) for row in kept.collect()) == ["1112", "222", "222", "None"]
    again = erase_users(closed_users(registry), {"orders": kept}, fresh_folder(spark, "erased"))
    assert {row.erased_rows for row in again.collect()} == {0}


def test_rules_count_orders_at_or_above_each_value(spark):
    rows = spark.createDataFrame([(0, None), (1, "x"), (1, None), (3, "x"), (None, None)], "n int, chargeback_timestamp string")
    assert sorted(map(tuple, backtest_rules(rows, ["n"]).collect())) == [("n", 1, 3, 2, 0.4, 1.0), ("n", 3, 1, 1, 0.8, 0.5)]
    assert backtest_rules(rows.where("chargeback_timestamp is null"), ["n"]).first().avoided_rate is None
