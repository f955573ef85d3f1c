"""Give each order of the feed its final outcome, once.

An order is charged back if a row with its chargeback arrives within a time limit
from the order's own first arrival, and clean if the limit passes without one. The
clock is the feed's own, its newest arrival.

Each micro-batch is reduced to one row per order, stored under its batch id. What
these rows say with the new batch and what they said without it tells which orders
it decides. All of this is plain aggregation, and a batch that is replayed after a
failure replaces its own rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofeat.functions.parsing import parse_utc_timestamp
from chronofeat.plans.states import ORDER_COUNTS
from chronofeat.session import folder_exists
from chronofeat.streaming.feed import read_feed, run_to_end

LIMIT_DAYS = 90


def order_facts(rows: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Per order_id its first row (arrival and ``carried``), its first chargeback and its last arrival.

    Of rows that arrived together the most complete one is the first. Rows without an
    order_id are kept as one: their arrival moves the clock.
    """
    missing = sum((F.col(name).isNull().cast("int") for name in carried), F.lit(0))
    back = parse_utc_timestamp("chargeback_timestamp")
    return rows.groupBy("order_id").agg(
        F.min(F.struct("received_at", missing.alias("missing"), *carried)).alias("first"),
        F.min(F.when(back.isNotNull(), F.struct("received_at", back.alias("chargeback")))).alias("back"),
        F.max("received_at").alias("last"),
    )


def newly_decided(facts: DataFrame, batch_id: int, carried: Sequence[str] = (), limit_days: int = LIMIT_DAYS) -> DataFrame:
    """Outcomes of the orders that batch ``batch_id`` decides; ``facts`` are those of all batches so far.

    Columns: order_id, first_received_at, charged_back, chargeback_timestamp,
    decided_at, and ``carried``, copied from the order's first row. What is decided stays so,
    whatever arrives later, so an order_id comes out at most once.
    """
    earlier = F.col("batch_id") < batch_id
    clock, clock_before = facts.agg(F.max("last"), F.max(F.when(earlier, F.col("last")))).first()
    orders = facts.where("order_id is not null").groupBy("order_id").agg(
        F.min("first").alias("first"),
        F.min("back").alias("back"),
        F.min(F.when(earlier, F.col("first.received_at"))).alias("first_before"),
        F.min(F.when(earlier, F.col("back.received_at"))).alias("back_before"),
    )

    def deadline(first: str) -> Column:
        return F.col(first) + F.make_dt_interval(hours=F.lit(24 * limit_days))

    in_time = F.coalesce(F.col("back.received_at") <= deadline("first.received_at"), F.lit(False))
    decided = in_time | (deadline("first.received_at") < F.lit(clock))
    decided_before = (F.col("back_before") <= deadline("first_before")) | (deadline("first_before") < F.lit(clock_before))
    return orders.where(decided & ~F.coalesce(decided_before, F.lit(False))).select(
        "order_id",
        F.col("first.received_at").alias("first_received_at"),
        in_time.alias("charged_back"),
        F.when(in_time, F.col("back.chargeback")).alias("chargeback_timestamp"),
        F.when(in_time, F.col("back.received_at")).otherwise(deadline("first.received_at")).alias("decided_at"),
        *[f"first.{name}" for name in carried],
    )


def _decide_to_end(
    feed: DataFrame, out: str, checkpoint: str, carried: Sequence[str] = (), prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> None:
    """Append the outcomes that the new files decide to the table ``out``; what is known of the orders lies under ``checkpoint``."""
    spark, facts, decided = feed.sparkSession, f"{checkpoint}/facts", f"{checkpoint}/decided"

    def take_batch(batch: DataFrame, batch_id: int) -> None:
        order_facts(prepare(batch), carried).write.mode("overwrite").parquet(f"{facts}/batch_id={batch_id}")
        found = newly_decided(batch.sparkSession.read.parquet(facts), batch_id, carried)
        found.write.mode("overwrite").parquet(f"{decided}/batch_id={batch_id}")

    writer = feed.writeStream.foreachBatch(take_batch).option("checkpointLocation", f"{checkpoint}/feed")
    writer.trigger(availableNow=True).start().awaitTermination()
    if folder_exists(spark, decided):
        # Only finished batches get here, each once.
        schema = spark.read.option("recursiveFileLookup", True).parquet(decided).schema
        rows = spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(decided)
        run_to_end(rows, out, f"{checkpoint}/out")


def outcomes_stream(spark: SparkSession, landing: str, out: str, checkpoint: str) -> None:
    """Append the outcomes that the new files decide to the table ``out``."""
    _decide_to_end(read_feed(spark, landing), out, checkpoint)


def with_online_state(orders: DataFrame, online: DataFrame) -> DataFrame:
    """Raw order rows with their user's online state at their arrival.

    ``online`` has one state per user. A state that is newer than the order's
    arrival was not served to it, so it counts as none, as does a missing one:
    the counts are then 0 and ``state_timestamp`` is NULL.
    """
    state = online.select(F.col("cpf").alias("_user"), F.col("timestamp").alias("state_timestamp"), *ORDER_COUNTS)
    served = (F.col("cpf") == F.col("_user")) & (F.col("state_timestamp") <= F.col("received_at"))
    return orders.join(state, served, "left").drop("_user").withColumns({name: F.coalesce(name, F.lit(0)) for name in ORDER_COUNTS})


def labelled_orders_stream(spark: SparkSession, landing: str, online: DataFrame, out: str, checkpoint: str) -> None:
    """Append training rows to the table ``out``: each order with its user's online state at its arrival, once its outcome is known.

    Orders take the online state of the run in which they arrive.
    """
    carried = ["cpf", "order_timestamp", "amount", "state_timestamp", *ORDER_COUNTS]
    _decide_to_end(read_feed(spark, landing), out, checkpoint, carried, lambda orders: with_online_state(orders, online))
