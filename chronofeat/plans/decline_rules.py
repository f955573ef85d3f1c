"""What simple decline rules would have done: chargebacks avoided against orders lost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronofeat.plans.states import CHARGEBACK_COUNTS, ORDER_COUNTS
from chronofeat.plans.training import raw_direct_training_set
from chronofeat.sources.tables import load_table


def backtest_rules(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Try 'decline an order whose count is at least v' on every feature and every v >= 1 that occurs in it.

    ``rows`` are labelled orders: those with a ``chargeback_timestamp`` were
    charged back. Per rule: the orders it declines, how many of them were
    charged back, the share of all orders it lets pass, and the share of all
    charged-back orders it stops (NULL if there are none).

    Orders are first counted per feature and value, so the running totals see
    one row for each distinct value.
    """
    valued = rows.select(
        F.col("chargeback_timestamp").isNotNull().cast("long").alias("bad"),
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("threshold")) for f in features])),
    )
    counted = valued.groupBy("feature", "threshold").agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("bad"))
    down = Window.partitionBy("feature").orderBy(F.desc("threshold"))
    whole = Window.partitionBy("feature")
    totals = counted.select(
        "feature",
        "threshold",
        F.sum("n").over(down).alias("declined"),
        F.sum("bad").over(down).alias("declined_chargebacks"),
        F.sum("n").over(whole).alias("orders"),
        F.sum("bad").over(whole).alias("chargebacks"),
    )
    return totals.where("threshold >= 1").select(
        "feature",
        "threshold",
        "declined",
        "declined_chargebacks",
        ((F.col("orders") - F.col("declined")) / F.col("orders")).alias("approval_rate"),
        F.when(F.col("chargebacks") > 0, F.col("declined_chargebacks") / F.col("chargebacks")).alias("avoided_rate"),
    )


def approval_rule_backtest(spark, tables_dir: str) -> DataFrame:
    """Back-test decline rules on each order's six counts as of the midnight before it."""
    rows = raw_direct_training_set(load_table(spark, tables_dir, "order_events"))
    return backtest_rules(rows, [*ORDER_COUNTS, *CHARGEBACK_COUNTS])
