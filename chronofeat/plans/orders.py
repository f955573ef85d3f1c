"""Jobs over the raw order export: current versions, validation and feed reports.

All of them are single-pass aggregations keyed by order, day or user. Those by
day or user have a map-side partial step, so no large group meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronofeat.functions.parsing import is_plain_amount, parse_amount, parse_utc_timestamp
from chronofeat.sources.order_events import TEXT_COLUMNS

RAW_COLUMNS = [*TEXT_COLUMNS, "received_at"]


def _seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (floor), exact on microseconds."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)).cast("long")


# ---------------------------------------------------------------- current versions


def _version_order() -> Column:
    """A version's columns, in the order that decides which version of an order is current."""
    return F.struct(
        "received_at",
        F.col("chargeback_timestamp").isNotNull().alias("_has_cb"),
        *["order_timestamp", "cpf", "chargeback_timestamp", "amount"],
    )


def current_version(raw: DataFrame) -> DataFrame:
    """One current row per order_id: the version with the greatest received_at.

    Should versions share that arrival time, a non-NULL chargeback_timestamp
    wins, then the larger order_timestamp, cpf, chargeback_timestamp, amount
    (NULL lowest). ``n_rows`` counts every delivered row of the order. Rows
    without order_id are not orders and are skipped.

    An order has few versions, so combining them before they move saves nothing,
    but has each task sort its whole part of the input. They are moved first.
    """
    best = (
        raw.where(F.col("order_id").isNotNull())
        .repartition("order_id")
        .groupBy("order_id")
        .agg(F.max(_version_order()).alias("_v"), F.count(F.lit(1)).alias("n_rows"))
    )
    return best.select(
        "order_id",
        "_v.order_timestamp",
        "_v.cpf",
        "_v.chargeback_timestamp",
        "_v.amount",
        "_v.received_at",
        "n_rows",
    )


def newest_of_versions(versions: DataFrame, *keys: str) -> DataFrame:
    """Merge current versions of the same orders into one row for each ``keys``: the
    newer arrival wins and ``n_rows`` adds up, in whatever order they come."""
    best = versions.groupBy(*keys).agg(F.max(_version_order()).alias("_v"), F.sum("n_rows").alias("n_rows"))
    return best.select(*keys, *[f"_v.{c}" for c in RAW_COLUMNS if c not in keys], "n_rows")


def current_orders(raw: DataFrame) -> DataFrame:
    """Current versions with parsed columns: order_time, chargeback_time, amount_value."""
    cur = current_version(raw)
    return cur.select(
        *cur.columns,
        parse_utc_timestamp("order_timestamp").alias("order_time"),
        parse_utc_timestamp("chargeback_timestamp").alias("chargeback_time"),
        parse_amount("amount").alias("amount_value"),
    )


def duplicate_report(raw: DataFrame) -> DataFrame:
    """Orders delivered more than once: rows, distinct versions, first and last
    arrival, and whether a chargeback was added after the first delivery."""
    distinct_rows = (
        raw.where(F.col("order_id").isNotNull())
        .groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    has_cb = F.col("chargeback_timestamp").isNotNull().cast("int")
    per_order = distinct_rows.groupBy("order_id").agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.max(has_cb).alias("_any_cb"),
        # Earliest arrival first; at that arrival a row with a chargeback sorts first.
        F.min(F.struct(F.col("received_at"), (-has_cb).alias("_neg_cb"))).alias("_first"),
    )
    return per_order.where(F.col("n_rows") > 1).select(
        "order_id",
        F.col("n_rows").cast("long"),
        F.col("n_versions").cast("long"),
        "first_received_at",
        "last_received_at",
        ((F.col("_any_cb") == 1) & (F.col("_first._neg_cb") == 0)).alias("chargeback_added"),
    )


# ---------------------------------------------------------------- validation

QUARANTINE_REASONS = (
    "missing_order_id",
    "missing_cpf",
    "bad_order_timestamp",
    "bad_chargeback_timestamp",
    "bad_amount",
)


def classify_rows(raw: DataFrame) -> DataFrame:
    """Raw rows plus parsed columns and ``reason``: the first failed check, NULL if valid."""
    order_time = parse_utc_timestamp("order_timestamp")
    cb_text = F.col("chargeback_timestamp")
    cb_empty = cb_text.isNull() | (cb_text == "")
    chargeback_time = F.when(~cb_empty, parse_utc_timestamp(cb_text))
    amount_ok = F.col("amount").isNull() | is_plain_amount("amount")
    reason = (
        F.when(F.col("order_id").isNull(), "missing_order_id")
        .when(F.col("cpf").isNull(), "missing_cpf")
        .when(order_time.isNull(), "bad_order_timestamp")
        .when(~cb_empty & chargeback_time.isNull(), "bad_chargeback_timestamp")
        .when(~amount_ok, "bad_amount")
    )
    return raw.select(
        *RAW_COLUMNS,
        order_time.alias("order_time"),
        chargeback_time.alias("chargeback_time"),
        parse_amount("amount").alias("amount_value"),
        reason.alias("reason"),
    )


def valid_rows(classified: DataFrame) -> DataFrame:
    """The typed table: valid rows with parsed times and a decimal amount."""
    return classified.where(F.col("reason").isNull()).select(
        "order_id",
        "order_time",
        "cpf",
        "chargeback_time",
        F.col("amount_value").alias("amount"),
        "received_at",
    )


def quarantined_rows(classified: DataFrame) -> DataFrame:
    """The quarantine: raw text columns unchanged plus the reason."""
    return classified.where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")


def ingest_order_events(raw: DataFrame, typed_path: str, quarantine_path: str) -> dict:
    """Validate the export: write valid rows to a typed Parquet table and invalid
    rows with their reason to a quarantine table; return both row counts."""
    classified = classify_rows(raw)
    valid_rows(classified).write.mode("overwrite").parquet(typed_path)
    quarantined_rows(classified).write.mode("overwrite").parquet(quarantine_path)
    spark = raw.sparkSession
    return {
        "valid": spark.read.parquet(typed_path).count(),
        "quarantined": spark.read.parquet(quarantine_path).count(),
    }


# ---------------------------------------------------------------- feed reports


def daily_order_volume(raw: DataFrame) -> DataFrame:
    """Per UTC order day: rows, distinct orders, distinct users, charged-back orders.

    Rows are first reduced to one for each (day, order, user); the distinct counts
    then copy those instead of every delivered row.
    """
    charged_back = parse_utc_timestamp("chargeback_timestamp").isNotNull()
    per_order = (
        raw.select(F.to_date(parse_utc_timestamp("order_timestamp")).alias("order_date"), "order_id", "cpf", charged_back.alias("_back"))
        .where(F.col("order_date").isNotNull())
        .groupBy("order_date", "order_id", "cpf")
        .agg(F.count(F.lit(1)).alias("_rows"), F.max("_back").alias("_back"))
    )
    return per_order.groupBy("order_date").agg(
        F.sum("_rows").alias("rows"),
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("cpf").alias("users"),
        F.countDistinct(F.when(F.col("_back"), F.col("order_id"))).alias("charged_back_orders"),
    )


def chargeback_rate_by_month(raw: DataFrame) -> DataFrame:
    """Per UTC month of order time, over current versions: orders, charged back, rate."""
    cur = current_orders(raw).where(F.col("order_time").isNotNull())
    monthly = cur.groupBy(F.trunc(F.to_date("order_time"), "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.col("chargeback_time")).alias("charged_back"),
    )
    return monthly.select(
        "order_month",
        F.col("orders").cast("long"),
        F.col("charged_back").cast("long"),
        (F.col("charged_back") / F.col("orders")).cast("double").alias("rate"),
    )


def top_users_by_rows(raw: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` users with most delivered rows (ties: smaller cpf), with their share
    of all rows. A distributed top-k: each task keeps its own best ``n``."""
    total = raw.select(F.count(F.lit(1))).scalar()
    per_user = raw.where(F.col("cpf").isNotNull()).groupBy("cpf").agg(F.count(F.lit(1)).alias("rows"))
    top = per_user.orderBy(F.desc("rows"), F.asc("cpf")).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("cpf"))).cast("int").alias("rank"),
        "cpf",
        F.col("rows").cast("long"),
        (F.col("rows") / total).cast("double").alias("share"),
    )


def orphan_keys(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """User keys in orders that the registry does not know, with their row count,
    last arrival and whether removing '.', '-' and spaces would match."""
    known = registry.select(F.col("cpf").alias("_known")).distinct()
    per_key = (
        raw.where(F.col("cpf").isNotNull())
        .groupBy("cpf")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max("received_at").alias("last_received_at"))
    )
    orphans = per_key.join(known, per_key["cpf"] == known["_known"], "left_anti")
    cleaned = orphans.select("*", F.regexp_replace("cpf", r"[.\- ]", "").alias("_clean"))
    matched = cleaned.join(
        known, cleaned["_clean"] == known["_known"], "left"
    )
    return matched.select(
        "cpf",
        F.col("n_rows").cast("long"),
        "last_received_at",
        F.col("_known").isNotNull().alias("matches_after_cleanup"),
    )


def late_arrival_profile(raw: DataFrame) -> DataFrame:
    """Per UTC arrival day: rows, rows with a parsed order time, rows arriving more
    than 24 hours after the order, and the largest delay in whole seconds."""
    t = parse_utc_timestamp("order_timestamp")
    delay = _seconds_between(F.col("received_at"), t)
    late = t.isNotNull() & (F.col("received_at") > t + F.expr("INTERVAL 24 HOURS"))
    return raw.groupBy(F.to_date("received_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(t).alias("timed_rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.max(delay).alias("max_delay_seconds"),
    ).select(
        "arrival_date",
        F.col("rows").cast("long"),
        F.col("timed_rows").cast("long"),
        F.col("late_rows").cast("long"),
        F.col("max_delay_seconds").cast("long"),
    )


def chargeback_anomalies(raw: DataFrame) -> DataFrame:
    """Rows whose chargeback time is unusable: unparseable, before the order, or
    later than the row's own arrival."""
    cb_text = F.col("chargeback_timestamp")
    cb = parse_utc_timestamp(cb_text)
    t = parse_utc_timestamp("order_timestamp")
    reason = (
        F.when(cb.isNull(), "unparseable")
        .when(t.isNotNull() & (cb < t), "before_order")
        .when(cb > F.col("received_at"), "after_arrival")
    )
    return (
        raw.where(cb_text.isNotNull() & (cb_text != ""))
        .select("order_id", "cpf", "order_timestamp", "chargeback_timestamp", "received_at", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


# ---------------------------------------------------------------- entry points


def _raw(spark, tables_dir: str) -> DataFrame:
    from chronofeat.sources.tables import load_table

    return load_table(spark, tables_dir, "order_events")


def order_events_duplicate_report(spark, tables_dir: str) -> DataFrame:
    return duplicate_report(_raw(spark, tables_dir))


def order_events_ingest_validation(spark, tables_dir: str) -> DataFrame:
    """Validate the export into a typed table and a quarantine; return the typed rows."""
    from chronofeat.session import fresh_folder

    root = fresh_folder(spark, "ingest")
    ingest_order_events(_raw(spark, tables_dir), f"{root}/orders_typed", f"{root}/orders_quarantine")
    return spark.read.parquet(f"{root}/orders_typed")


def daily_order_volume_report(spark, tables_dir: str) -> DataFrame:
    return daily_order_volume(_raw(spark, tables_dir))


def chargeback_rate_by_order_month(spark, tables_dir: str) -> DataFrame:
    return chargeback_rate_by_month(_raw(spark, tables_dir))


def top_users_by_order_volume(spark, tables_dir: str) -> DataFrame:
    return top_users_by_rows(_raw(spark, tables_dir), 20)


def orphan_order_keys(spark, tables_dir: str) -> DataFrame:
    """Order keys unknown to the registry; their order rows go to a quarantine table."""
    from chronofeat.session import fresh_folder
    from chronofeat.sources.tables import load_table

    raw, registry = _raw(spark, tables_dir), load_table(spark, tables_dir, "user_registry")
    root = fresh_folder(spark, "orphan_orders")
    orphan_keys(raw, registry).write.parquet(f"{root}/keys")
    keys = spark.read.parquet(f"{root}/keys")
    raw.join(keys, "cpf", "left_semi").select(*raw.columns).write.parquet(f"{root}/quarantine")
    return keys


def late_arrival_profile_job(spark, tables_dir: str) -> DataFrame:
    return late_arrival_profile(_raw(spark, tables_dir))


def chargeback_date_anomalies(spark, tables_dir: str) -> DataFrame:
    return chargeback_anomalies(_raw(spark, tables_dir))
