"""Erase the rows of users who closed their account, under any spelling of their key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronofeat.session import fresh_folder
from chronofeat.sinks.history_writer import write_history_version
from chronofeat.sources.history import PARTITION_COLUMNS
from chronofeat.sources.tables import load_table, table_path

USER_TABLES = ("order_events", "order_count_history", "chargeback_count_history", "online_order_counts")


class KeysLeft(RuntimeError):
    """A table still holds rows of erased users."""


def plain_key(cpf: Column | str) -> Column:
    """A user key without the dots, dashes and spaces that some sources put in."""
    return F.regexp_replace(cpf, r"[.\- ]", "")


def closed_users(registry: DataFrame) -> DataFrame:
    """(user_id, key) of users whose status is 'closed', in any case and with any outer space."""
    return registry.where(F.lower(F.trim("status")) == "closed").select("user_id", plain_key("cpf").alias("key"))


def erase_users(users: DataFrame, tables: dict[str, DataFrame], target_dir: str) -> DataFrame:
    """Write each table without the users' rows to ``<target_dir>/<name>.parquet``.

    ``users`` has ``user_id`` and ``key`` (see ``plain_key``). All other rows
    stay as they are, repeats and rows without a key included. Returns the
    rows erased per user and table; users who share a key each report its
    rows. Raises ``KeysLeft`` if a written table still holds one of the keys.

    A table's rows are counted per key before they meet the users, so a user
    with very many rows is no burden to one task.
    """
    keys = users.select("key").where("key is not null").distinct()
    reports = []
    for name, table in tables.items():
        path = table_path(target_dir, name)
        kept = table.withColumn("key", plain_key("cpf")).join(keys, "key", "left_anti").select(*table.columns)
        if set(PARTITION_COLUMNS) <= set(table.columns):
            write_history_version(kept, path)
        else:
            kept.write.mode("errorifexists").parquet(path)
        left = table.sparkSession.read.parquet(path).select(plain_key("cpf").alias("key")).join(keys, "key", "left_semi")
        if not left.isEmpty():
            raise KeysLeft(f"{path} still holds rows of erased users")
        counts = table.groupBy(plain_key("cpf").alias("key")).agg(F.count(F.lit(1)).alias("n"))
        reports.append(
            users.join(counts, "key", "left").select(
                "user_id", F.lit(name).alias("table_name"), F.coalesce("n", F.lit(0)).cast("long").alias("erased_rows")
            )
        )
    return reduce(DataFrame.unionByName, reports)


def closed_user_erasure(spark, tables_dir: str) -> DataFrame:
    """Write the raw orders and the feature store's tables anew without closed users; report what went."""
    users = closed_users(load_table(spark, tables_dir, "user_registry"))
    tables = {name: load_table(spark, tables_dir, name) for name in USER_TABLES}
    return erase_users(users, tables, fresh_folder(spark, "without-closed-users"))
