"""The current-orders table: the newest version of every order, kept by merging deliveries into it.

The table is cut into parts by a hash of ``order_id``. A merge reads and rewrites
only the parts that its rows fall into and leaves the files of all others where
they are. Each merge ends with a small list of where every part now lies; readers
follow the newest finished list, so they are not disturbed by a merge that runs,
and one that was cut off is passed over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofeat.plans.orders import RAW_COLUMNS, newest_of_versions
from chronofeat.sinks.versions import new_version, newest_version

CURRENT_ORDERS_SCHEMA = (
    "order_id string, order_timestamp string, cpf string, chargeback_timestamp string, "
    "amount string, received_at timestamp, n_rows bigint"
)


def _parts_list(spark: SparkSession, table: str) -> dict[int, tuple[str | None, int, int]]:
    """Of each part its folder (None while it is empty), the number of parts and the last delivery merged."""
    newest = newest_version(spark, table, "parts/_SUCCESS")
    rows = spark.read.parquet(f"{newest}/parts").collect() if newest else []  # one row for each part
    return {row["part"]: (row["folder"], row["parts"], row["delivery"]) for row in rows}


def _merged(orders: DataFrame, stored: list[str], part: Column) -> DataFrame:
    """Raw rows and the stored orders of some folders as one row for each order, with its ``part``.

    Each raw row counts as a version of its own, so all rows move only once, to their part.
    """
    versions = orders.select(*RAW_COLUMNS, F.lit(1).cast("long").alias("n_rows"))
    if stored:
        versions = versions.unionByName(orders.sparkSession.read.schema(CURRENT_ORDERS_SCHEMA).parquet(*stored))
    return newest_of_versions(versions.withColumn("part", part).repartition("part"), "part", "order_id")


def merge_orders(table: str, deliveries: DataFrame, delivery: int = -1, parts: int = 64) -> None:
    """Merge raw rows into the table: of each order the newest arrival stays, and ``n_rows`` adds up.

    An older version that arrives late never replaces a newer one. Deliveries
    with a number of 0 or more are merged once: one that is not above the last
    merged number changes nothing. ``parts`` is settled by the first merge;
    choose it so that one part fits a task.
    """
    spark = deliveries.sparkSession
    known = _parts_list(spark, table)
    done = max((number for _, _, number in known.values()), default=-1)
    if 0 <= delivery <= done:
        return
    parts = next((n for _, n, _ in known.values()), parts)
    part = F.pmod(F.xxhash64("order_id"), F.lit(parts)).cast("int")
    orders = deliveries.where(F.col("order_id").isNotNull())
    touched = {row["part"] for row in orders.select(part.alias("part")).distinct().collect()}  # at most ``parts``
    folder = new_version(spark, table)
    if touched:
        stored = [known[n][0] for n in touched if n in known and known[n][0]]
        _merged(orders, stored, part).write.partitionBy("part").parquet(f"{folder}/orders")
    places = [
        (n, f"{folder}/orders/part={n}" if n in touched else known.get(n, (None,))[0], parts, max(delivery, done))
        for n in range(parts)
    ]
    listing = spark.createDataFrame(places, "part int, folder string, parts int, delivery long")
    listing.coalesce(1).write.parquet(f"{folder}/parts")


def read_orders(spark: SparkSession, table: str) -> DataFrame:
    """The table after the newest finished merge; without rows if there was none."""
    folders = [folder for folder, _, _ in _parts_list(spark, table).values() if folder]
    if not folders:
        return spark.createDataFrame([], CURRENT_ORDERS_SCHEMA)
    return spark.read.schema(CURRENT_ORDERS_SCHEMA).parquet(*folders)
