"""Each order's user activity so far, weighted to fade with age.

What happened at second ``s`` of a day weighs ``2^(s / half-life)`` at that day's
start, and any later time only scales the sum of all weights. So a day's orders
need a window over that day alone, plus one number per half-life for all days
before it. These come from a sequence with one row for each of a user's days, so
no task holds all orders of a busy user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronofeat.functions.parsing import SECONDS_PER_DAY
from chronofeat.plans.orders import current_orders
from chronofeat.sources.tables import load_table

HALF_LIVES = (7, 30)
MEASURES = ("orders", "amount", "chargebacks")


def faded_activity(raw: DataFrame) -> DataFrame:
    """Faded number and amount of a user's earlier orders and of their chargebacks, for each order.

    Earlier orders have an earlier time, or the same and a smaller order_id.
    Only positive amounts count. A chargeback counts from its own time on, and not
    before its order. Each value is 0 if there is nothing to add. A user's orders
    may span a thousand of the shortest half-lives.
    """
    orders = current_orders(raw).where("cpf is not null and order_time is not null")
    placed, back = F.unix_seconds("order_time"), F.unix_seconds("chargeback_time")
    afterwards = F.coalesce(back >= placed, F.lit(False))

    def row(at: Column, is_order: bool, back: Column) -> Column:
        amount = F.greatest("amount_value", F.lit(0)).cast("double") if is_order else F.lit(0.0)
        return F.struct(
            at.alias("at"), F.lit(is_order).alias("is_order"), F.lit(float(is_order)).alias("orders"), F.coalesce(amount, F.lit(0.0)).alias("amount"), back.alias("back")
        )

    # A chargeback after its order is a row of its own; a date before the order counts with the order.
    own, later = row(placed, True, F.when(~afterwards, back)), row(back, False, back)
    rows = orders.select("order_id", "cpf", "order_time", F.inline(F.when(afterwards, F.array(own, later)).otherwise(F.array(own))))
    rows = rows.withColumn("day", F.floor(F.col("at") / SECONDS_PER_DAY)).withColumn("start", F.col("day") * SECONDS_PER_DAY)

    def weight(seconds: Column, days: int) -> Column:
        return F.pow(F.lit(2.0), seconds / (days * SECONDS_PER_DAY))

    names = [f"decayed_{measure}_{days}d" for days in HALF_LIVES for measure in MEASURES]
    since = F.col("at") - F.col("start")
    weighted = []
    for days in HALF_LIVES:
        weighted += [weight(since, days) * F.col("orders"), weight(since, days) * F.col("amount"), F.coalesce(weight(F.col("back") - F.col("start"), days), F.lit(0.0))]
    rows = rows.select("*", *[value.alias(name) for name, value in zip(names, weighted, strict=True)])

    first = F.min("day").over(Window.partitionBy("cpf"))
    by_day = rows.groupBy("cpf", "day").agg(*[F.sum(name).alias(name) for name in names]).withColumn("age", (F.col("day") - first) * SECONDS_PER_DAY)
    days_before = Window.partitionBy("cpf").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    half_life = dict(zip(names, [days for days in HALF_LIVES for _ in MEASURES], strict=True))
    carried = by_day.select(
        "cpf", "day", *[(F.sum(F.col(n) * weight(F.col("age"), d)).over(days_before) / weight(F.col("age"), d)).alias(f"{n}_before") for n, d in half_life.items()]
    )
    # At the same second, a chargeback comes after the orders and does not count for them.
    same_day = Window.partitionBy("cpf", "day").orderBy("at", F.desc("is_order"), "order_id").rowsBetween(Window.unboundedPreceding, -1)
    within = rows.select("order_id", "cpf", "order_time", "is_order", "day", since.alias("since"), *[F.sum(n).over(same_day).alias(n) for n in names])
    found = within.where("is_order").join(carried, ["cpf", "day"])
    values = [((F.coalesce(n, F.lit(0.0)) + F.coalesce(f"{n}_before", F.lit(0.0))) / weight(F.col("since"), d)).alias(n) for n, d in half_life.items()]
    return found.select("order_id", "cpf", "order_time", *values)


def user_decayed_activity_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return faded_activity(load_table(spark, tables_dir, "order_events"))
