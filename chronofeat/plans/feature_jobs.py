"""The rolling feature sets and their jobs.

``user_orders`` counts each user's orders over the last 3, 7 and 30 days by
order time; ``user_chargebacks`` counts chargebacks by chargeback time. Both
are stored as change-only daily histories (one row per user at the start of
a run, then a row only when a value changes), partitioned by day, and the
latest row per user is published as the online view.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofeat.functions.parsing import day_number
from chronofeat.operators.latest import latest_per_key
from chronofeat.operators.rolling import (
    RollingAggregate,
    daily_partials,
    feature_names,
    history_of_partials,
    reached_partials,
    rolling_history,
)
from chronofeat.sinks.history_writer import write_history
from chronofeat.sinks.online import publish_online_view
from chronofeat.sources.order_events import amount_events, chargeback_events, order_placed_events

EPOCH = dt.date(1970, 1, 1)
DEFAULT_WINDOWS = (3, 7, 30)
#: Counts the events of a user and day; in partial aggregates its column has the name ``EVENTS``.
EVENT_COUNT, EVENTS = RollingAggregate("events", "count"), "_count__rows"


def to_day(d: dt.date) -> int:
    return (d - EPOCH).days


def from_day(n: int) -> dt.date:
    return EPOCH + dt.timedelta(days=n)


def as_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


@dataclass(frozen=True)
class RollingFeatureSet:
    """A rolling feature set: how to derive events from the raw export and what to aggregate."""

    name: str
    description: str
    events: Callable[[DataFrame], DataFrame]
    aggregates: Sequence[RollingAggregate]
    windows: Sequence[int] = DEFAULT_WINDOWS
    keys: Sequence[str] = ("cpf",)
    time_col: str = "event_time"

    @property
    def feature_columns(self) -> list[str]:
        return feature_names(self.aggregates, self.windows)

    def with_windows(self, windows: Sequence[int]) -> "RollingFeatureSet":
        return replace(self, windows=tuple(windows))

    def with_events(self, events: Callable[[DataFrame], DataFrame]) -> "RollingFeatureSet":
        return replace(self, events=events)


USER_ORDERS = RollingFeatureSet(
    name="user_orders",
    description="Orders per user over trailing 3, 7 and 30 days, by order time.",
    events=order_placed_events,
    aggregates=(RollingAggregate("cpf_orders", "count", None, "int"),),
)

USER_CHARGEBACKS = RollingFeatureSet(
    name="user_chargebacks",
    description="Chargebacks per user over trailing 3, 7 and 30 days, by chargeback time.",
    events=chargeback_events,
    aggregates=(RollingAggregate("cpf_chargebacks", "count", None, "int"),),
)

USER_ORDER_AMOUNTS = RollingFeatureSet(
    name="user_order_amounts",
    description="Sum, minimum, maximum and mean order amount per user over 3, 7 and 30 days.",
    events=amount_events,
    aggregates=(
        RollingAggregate("cpf_amount", "sum", "amount", "decimal(22,2)"),
        RollingAggregate("cpf_amount", "min", "amount", "decimal(12,2)"),
        RollingAggregate("cpf_amount", "max", "amount", "decimal(12,2)"),
        RollingAggregate("cpf_amount", "avg", "amount", "double"),
    ),
)


def earliest_event_day(events: DataFrame, time_col: str = "event_time") -> int | None:
    """UTC day number of the earliest event (one small aggregate), or None if empty."""
    row = events.agg(F.min(day_number(time_col)).alias("d")).first()
    return None if row is None else row["d"]


def stored_partials(raw: DataFrame, feature_set: RollingFeatureSet) -> DataFrame:
    """Write the feature set's aggregates per key and event day, for several runs to share, and read them back."""
    from chronofeat.session import fresh_folder

    folder = fresh_folder(raw.sparkSession, f"{feature_set.name}_partials")
    partials = daily_partials(feature_set.events(raw), list(feature_set.keys), feature_set.time_col, feature_set.aggregates)
    partials.write.parquet(folder)
    return raw.sparkSession.read.parquet(folder)


def build_history(
    raw: DataFrame,
    feature_set: RollingFeatureSet,
    end_date: dt.date | str,
    start_date: dt.date | str | None = None,
    anchor_keys: DataFrame | None = None,
    partials: DataFrame | None = None,
) -> DataFrame:
    """Compute the feature set's change-only history for [start_date, end_date].

    ``end_date`` is inclusive and required; ``start_date`` defaults to the UTC
    day of the earliest event. Windows look back before ``start_date``.
    ``anchor_keys`` adds keys (e.g. registered users) that get a start row
    even without events. With ``partials`` (see ``stored_partials``) the raw
    rows are not read.
    """
    end_date = as_date(end_date)
    start_date = as_date(start_date)
    events = feature_set.events(raw)
    if partials is not None:
        rows = F.sum(EVENTS) if EVENTS in partials.columns else F.count(F.lit(1))
        held = partials.agg(F.min("d").alias("first"), rows.alias("rows")).first()
    if start_date is None:
        first = earliest_event_day(events, feature_set.time_col) if partials is None else held["first"]
        start_day = to_day(end_date) + 1 if first is None else first
    else:
        start_day = to_day(start_date)
    end_day = to_day(end_date)
    if start_day > end_day:
        return _empty_history(raw.sparkSession, feature_set)
    if partials is not None:
        return history_of_partials(
            reached_partials(partials, list(feature_set.keys), feature_set.windows, start_day, end_day),
            list(feature_set.keys),
            feature_set.aggregates,
            feature_set.windows,
            start_day,
            end_day,
            anchor_keys,
            expected_rows=held["rows"],
        )
    return rolling_history(
        events,
        list(feature_set.keys),
        feature_set.time_col,
        feature_set.aggregates,
        feature_set.windows,
        start_day,
        end_day,
        anchor_keys=anchor_keys,
        expected_rows=raw.count(),
    )


def _empty_history(spark: SparkSession, feature_set: RollingFeatureSet) -> DataFrame:
    sample = rolling_history(
        feature_set.events(_empty_raw(spark)),
        list(feature_set.keys),
        feature_set.time_col,
        feature_set.aggregates,
        feature_set.windows,
        0,
        0,
    )
    return sample.limit(0)


def _empty_raw(spark: SparkSession) -> DataFrame:
    from chronofeat.sources.order_events import ORDER_EVENTS_SCHEMA

    return spark.createDataFrame([], ORDER_EVENTS_SCHEMA)


def latest_state(history: DataFrame, feature_set: RollingFeatureSet) -> DataFrame:
    """Latest row per key, with its own timestamp (the online view of a run)."""
    cols = [*feature_set.keys, "timestamp", *feature_set.feature_columns]
    # Ties go to the state with the larger longest-window value, then the next shorter one.
    priority = list(reversed(feature_set.feature_columns))
    return latest_per_key(history.select(*cols), list(feature_set.keys), "timestamp", priority)


def publish_latest(spark: SparkSession, history_path: str, feature_set: RollingFeatureSet) -> str:
    """Publish a store's latest row per key as ``online_feature_store__<name>``."""
    return publish_online_view(latest_state(spark.read.parquet(history_path), feature_set), feature_set.name)


@dataclass
class RunResult:
    """What a feature job run wrote."""

    history_path: str
    online_view: str
    start_date: dt.date | None
    end_date: dt.date
    rows: DataFrame = field(repr=False)


def run_feature_job(
    raw: DataFrame,
    feature_set: RollingFeatureSet,
    history_path: str,
    end_date: dt.date | str,
    start_date: dt.date | str | None = None,
    anchor_keys: DataFrame | None = None,
    partials: DataFrame | None = None,
) -> RunResult:
    """Run a feature set for [start_date, end_date]: write its day partitions
    (replacing only those days) and publish the latest row per key as the
    online view ``online_feature_store__<name>``.

    The run's rows are computed once and persisted, so both sinks reuse them.
    Without ``start_date`` the first event's day has to be known before they can
    be; the events are then reduced to partials once, for both.
    """
    kept = None
    if start_date is None and partials is None:
        keys, aggregates = list(feature_set.keys), [*feature_set.aggregates, EVENT_COUNT]
        partials = kept = daily_partials(feature_set.events(raw), keys, feature_set.time_col, aggregates).persist()
    rows = build_history(raw, feature_set, end_date, start_date, anchor_keys, partials).persist()
    try:
        write_history(rows, history_path, list(feature_set.keys))
        view = publish_latest(raw.sparkSession, history_path, feature_set)
    finally:
        rows.unpersist()
        if kept is not None:
            kept.unpersist()
    return RunResult(history_path, view, as_date(start_date), as_date(end_date), rows)


# ---------------------------------------------------------------- entry points
# Each takes (spark, tables_dir) plus the run parameters and returns the rows
# the job stored, read back from the store.

FEATURE_END_DATE = dt.date(2025, 1, 31)


def _run_and_read(spark, raw, feature_set, end_date, start_date, label, anchor_keys=None) -> DataFrame:
    from chronofeat.session import fresh_folder

    store = fresh_folder(spark, label)
    run_feature_job(raw, feature_set, store, end_date, start_date, anchor_keys)
    return spark.read.parquet(store)


def user_orders_feature_job(
    spark: SparkSession, tables_dir: str, end_date=FEATURE_END_DATE, start_date=None
) -> DataFrame:
    """Build user_orders for [start_date, end_date] into a fresh store; return the stored rows."""
    from chronofeat.sources.tables import load_table

    raw = load_table(spark, tables_dir, "order_events")
    return _run_and_read(spark, raw, USER_ORDERS, end_date, start_date, "user_orders")


def user_chargebacks_feature_job(
    spark: SparkSession, tables_dir: str, end_date=FEATURE_END_DATE, start_date=None
) -> DataFrame:
    """Build user_chargebacks for [start_date, end_date] into a fresh store; return the stored rows."""
    from chronofeat.sources.tables import load_table

    raw = load_table(spark, tables_dir, "order_events")
    return _run_and_read(spark, raw, USER_CHARGEBACKS, end_date, start_date, "user_chargebacks")


def user_order_counts_custom_windows(
    spark: SparkSession, tables_dir: str, windows=(1, 14, 90), end_date=FEATURE_END_DATE, start_date=None
) -> DataFrame:
    """user_orders with caller-chosen windows (default 1, 14 and 90 days)."""
    from chronofeat.sources.tables import load_table

    raw = load_table(spark, tables_dir, "order_events")
    fs = USER_ORDERS.with_windows(windows)
    return build_history(raw, fs, end_date, start_date).select("cpf", "timestamp", *fs.feature_columns)


def user_order_amount_rolling_stats(
    spark: SparkSession, tables_dir: str, end_date=FEATURE_END_DATE, start_date=None
) -> DataFrame:
    """Rolling sum, min, max and mean order amount over 3, 7 and 30 days; stored by day."""
    from chronofeat.sources.tables import load_table

    raw = load_table(spark, tables_dir, "order_events")
    stored = _run_and_read(spark, raw, USER_ORDER_AMOUNTS, end_date, start_date, "user_order_amounts")
    return stored.select("cpf", "timestamp", *USER_ORDER_AMOUNTS.feature_columns)


def _current_version_events(kind: str):
    from chronofeat.plans.orders import current_version

    base = order_placed_events if kind == "order" else chargeback_events

    def events(raw: DataFrame) -> DataFrame:
        return base(current_version(raw))

    return events


def user_orders_features_deduplicated(
    spark: SparkSession, tables_dir: str, end_date=FEATURE_END_DATE, start_date=None
) -> DataFrame:
    """user_orders counting each order once: events are the current versions."""
    from chronofeat.sources.tables import load_table

    raw = load_table(spark, tables_dir, "order_events")
    fs = USER_ORDERS.with_events(_current_version_events("order"))
    return build_history(raw, fs, end_date, start_date)


def user_chargebacks_features_deduplicated(
    spark: SparkSession, tables_dir: str, end_date=FEATURE_END_DATE, start_date=None
) -> DataFrame:
    """user_chargebacks counting each charged-back order once, by its latest version."""
    from chronofeat.sources.tables import load_table

    raw = load_table(spark, tables_dir, "order_events")
    fs = USER_CHARGEBACKS.with_events(_current_version_events("chargeback"))
    return build_history(raw, fs, end_date, start_date)


def user_order_counts_registry_anchors(
    spark: SparkSession, tables_dir: str, end_date=FEATURE_END_DATE, start_date=None
) -> DataFrame:
    """user_orders with an anchor state for every registered user too (explicit zeros)."""
    from chronofeat.sources.tables import load_table

    raw = load_table(spark, tables_dir, "order_events")
    registry = load_table(spark, tables_dir, "user_registry").select("cpf")
    return _run_and_read(spark, raw, USER_ORDERS, end_date, start_date, "user_orders_anchored", registry)
