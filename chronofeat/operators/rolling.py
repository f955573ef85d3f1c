"""Sparse rolling-window aggregation on a daily UTC grid.

For key ``k``, UTC midnight ``T`` and a window of ``w`` days, the value is the
aggregate over ``k``'s events with ``T - w days <= time < T``: an event on day
``D`` first counts at ``D + 1`` and last counts at ``D + w``, and an event at
exactly midnight ``T`` first counts the next day.

A value can only change on a day when an event enters or leaves a window, so
the dense key x day grid is never built. The plan is:

1. one partial aggregate per (key, event day) -- partial/final aggregation, so
   a hot key is spread over as many tasks as it has days;
2. each partial is emitted at ``D + 1`` together with empty markers at
   ``D + w + 1`` (expiry) and at the first output day (the run's anchor);
3. rows are hash-partitioned by key once; merging rows that share a day and
   every ``RANGE`` window frame reuse that partitioning and one sort;
4. output days are bounded to the run, then compacted to change-only rows.

Per key the window input is bounded by (number of days x (windows + 2)), not by
the number of events, so the window stage is safe for skewed keys. Callers that
know how many rows they bring say so (``expected_rows``); large inputs then go to
more tasks, and the memory of one task stays the same.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronofeat.functions.naming import rolling_feature_name
from chronofeat.functions.parsing import date_of_day, day_number, day_start
from chronofeat.operators.compaction import keep_changes

SUPPORTED = ("count", "sum", "min", "max", "avg")
#: Rows that one task merges and sorts for the window frames, in some 300 MB of memory.
ROWS_PER_TASK = 1_500_000


@dataclass(frozen=True)
class MergeableFunction:
    """An aggregate of the caller's own, such as a sketch, whose daily parts can be merged.

    ``of_rows`` aggregates a day's input column to its part, ``merged`` makes
    one part of two, and ``value`` turns a part into the feature; it has to
    accept NULL and the part of no rows. Functions with the same ``part``
    share it.
    """

    name: str
    part: str
    of_rows: Callable[[Column], Column]
    merged: Callable[[Column, Column], Column]
    value: Callable[[Column], Column]

    def __str__(self) -> str:
        return self.name


@dataclass(frozen=True)
class RollingAggregate:
    """One aggregate of a rolling feature.

    ``feature`` is the name stem (``cpf_orders``), ``function`` one of count,
    sum, min, max, avg or a ``MergeableFunction``, ``column`` the input column
    (None counts rows) and ``dtype`` the declared result type (None keeps
    Spark's type).
    """

    feature: str
    function: str | MergeableFunction
    column: str | None = None
    dtype: str | None = None

    def __post_init__(self):
        if self.function not in SUPPORTED and not isinstance(self.function, MergeableFunction):
            raise ValueError(f"unsupported rolling aggregate {self.function!r}")

    def name(self, days: int) -> str:
        return rolling_feature_name(self.feature, str(self.function), days)


Kind = str | MergeableFunction


def _part_name(kind: Kind, column: str | None) -> str:
    return f"_{kind.part if isinstance(kind, MergeableFunction) else kind}_{column or '_rows'}"


def _partial_specs(aggs: Sequence[RollingAggregate]) -> dict[str, tuple[Kind, str | None]]:
    """Partial columns needed by the aggregates: name -> (kind, input column)."""
    specs: dict[str, tuple[Kind, str | None]] = {}

    def add(kind: Kind, column: str | None):
        specs[_part_name(kind, column)] = (kind, column)

    for a in aggs:
        if a.function == "avg":
            add("sum", a.column)
            add("count", a.column)
        else:
            add(a.function, a.column)
    return specs


def _partial_expr(kind: Kind, column: str | None) -> Column:
    src = F.lit(1) if column is None else F.col(column)
    if isinstance(kind, MergeableFunction):
        return kind.of_rows(src)
    return {"count": F.count, "sum": F.sum, "min": F.min, "max": F.max}[kind](src)


def _merge_expr(kind: Kind, name: str) -> Column:
    """Combine partial rows; those of a caller's own function become a list, see ``_one_part``."""
    if isinstance(kind, MergeableFunction):
        return F.collect_list(name)
    return {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}[kind](name)


def _one_part(kind: Kind, name: str) -> Column:
    """What ``_merge_expr`` left in ``name``, as one part; NULL for none.

    Most windows hold a single part, which is taken as it is: building a new
    sketch for each would take most of a run's time.
    """
    parts = F.col(name)
    if not isinstance(kind, MergeableFunction):
        return parts
    first = F.get(parts, F.lit(0))
    merged = F.reduce(F.slice(parts, 2, F.size(parts)), first, kind.merged)
    return F.when(F.size(parts) > 1, merged).otherwise(first).alias(name)


def _window_value(agg: RollingAggregate, days: int) -> Column:
    def part(kind):
        return F.col(f"{_part_name(kind, agg.column)}_{days}")

    if isinstance(agg.function, MergeableFunction):
        value = agg.function.value(part(agg.function))
    elif agg.function in ("count", "sum"):
        value = F.coalesce(part(agg.function), F.lit(0))
    elif agg.function in ("min", "max"):
        value = part(agg.function)
    else:
        s, n = part("sum"), part("count")
        value = F.when(n > 0, s.cast("double") / n.cast("double"))
    if agg.dtype is not None:
        value = value.cast(agg.dtype)
    return value


def _null_like(name: str) -> Column:
    """A NULL with the type of column ``name`` (marker rows carry no partials)."""
    return F.when(F.lit(False), F.col(name))


def feature_names(aggs: Sequence[RollingAggregate], windows: Sequence[int]) -> list[str]:
    """Output feature columns, window-major: every aggregate for 3 days, then 7, ..."""
    return [a.name(w) for w in windows for a in aggs]


def _by_key(rows: DataFrame, keys: Sequence[str], expected_rows: int | None) -> DataFrame:
    """Rows with each key in one partition, in as many partitions as ``expected_rows`` need.

    Spark chooses the number for inputs that its usual tasks can hold.
    """
    tasks = math.ceil((expected_rows or 0) / ROWS_PER_TASK)
    if tasks <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(*keys)
    return rows.repartition(tasks, *keys)


def _windowed(
    rows: DataFrame,
    keys: Sequence[str],
    aggs: Sequence[RollingAggregate],
    windows: Sequence[int],
    specs,
    expected_rows: int | None = None,
) -> DataFrame:
    """One row per (key, day) with every window frame evaluated at that day."""
    probe = ["_probe"] if "_probe" in rows.columns else []
    order = Window.partitionBy(*keys).orderBy("p")
    daily = _by_key(rows, keys, expected_rows)
    if any(isinstance(kind, MergeableFunction) for kind, _ in specs.values()):
        # Windows list a day's sketches anyway. A day's rows have the same values, so its first one is kept.
        is_first = F.row_number().over(order) == F.rank().over(order)
        probe = [F.max(c).over(order.rangeBetween(0, 0)).alias(c) for c in probe]
    else:
        is_first = F.lit(True)
        daily = daily.groupBy(*keys, "p").agg(
            *[_merge_expr(kind, name).alias(name) for name, (kind, _) in specs.items()], *[F.max(c).alias(c) for c in probe]
        )
    frames = {w: order.rangeBetween(-(w - 1), 0) for w in windows}
    parts = {f"{name}_{w}": (kind, _merge_expr(kind, name).over(frame)) for w, frame in frames.items() for name, (kind, _) in specs.items()}
    framed = daily.select(*keys, "p", *probe, is_first.alias("_first"), *[part.alias(name) for name, (_, part) in parts.items()])
    kept = [c for c in framed.columns if c not in parts and c != "_first"]
    merged = framed.where("_first").select(*kept, *[_one_part(kind, name) for name, (kind, _) in parts.items()])
    return merged.select(*kept, *[_window_value(a, w).alias(a.name(w)) for w in windows for a in aggs])


def daily_partials(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggs: Sequence[RollingAggregate],
    first_day: int | None = None,
    last_day: int | None = None,
) -> DataFrame:
    """One row per (key, UTC event day ``d``) with the partial aggregates.

    Events outside [first_day, last_day] are folded into one row per key with
    ``d`` NULL: they no longer contribute values but still prove the key exists.
    """
    specs = _partial_specs(aggs)
    d = day_number(time_col)
    in_range = F.lit(True)
    if first_day is not None:
        in_range = in_range & (d >= first_day)
    if last_day is not None:
        in_range = in_range & (d <= last_day)
    return events.where(F.col(time_col).isNotNull()).groupBy(
        *keys, F.when(in_range, d).alias("d")
    ).agg(*[_partial_expr(kind, col).alias(name) for name, (kind, col) in specs.items()])


def rolling_history(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggs: Sequence[RollingAggregate],
    windows: Sequence[int],
    start_day: int,
    end_day: int,
    anchor_keys: DataFrame | None = None,
    expected_rows: int | None = None,
) -> DataFrame:
    """Change-only daily history of rolling aggregates for days [start_day, end_day].

    Every key with an event at any time (plus every row of ``anchor_keys``)
    gets a row at ``start_day``; after that a row appears only on days where
    some value differs from the day before. Output columns: keys, timestamp
    (UTC midnight), the features window-major, year, month, day.
    ``expected_rows`` is about how many events there are, if known.
    """
    partials = daily_partials(events, keys, time_col, aggs, start_day - max(windows), end_day - 1)
    return history_of_partials(partials, keys, aggs, windows, start_day, end_day, anchor_keys, expected_rows=expected_rows)


def reached_partials(partials: DataFrame, keys: Sequence[str], windows: Sequence[int], start_day: int, end_day: int) -> DataFrame:
    """Partials in the windows of the midnights [start_day, end_day]; of all others one row per key, with ``d`` NULL."""
    in_reach = F.coalesce(F.col("d").between(start_day - max(windows), end_day - 1), F.lit(False))
    others = partials.where(~in_reach).select(*keys).distinct()
    return partials.where(in_reach).unionByName(others, allowMissingColumns=True)


def history_of_partials(
    partials: DataFrame,
    keys: Sequence[str],
    aggs: Sequence[RollingAggregate],
    windows: Sequence[int],
    start_day: int,
    end_day: int,
    anchor_keys: DataFrame | None = None,
    changes_only: bool = True,
    expected_rows: int | None = None,
) -> DataFrame:
    """``rolling_history`` from daily partials; a key and day may have several.

    Partials whose ``d`` is NULL only prove that the key exists. Without
    ``changes_only`` a key has a row on every day on which an event enters or
    leaves a window, whether that changes a value or not. ``expected_rows`` is
    about how many partials there are, if known.
    """
    if end_day < start_day:
        raise ValueError("end_day is before start_day")
    windows = list(windows)
    specs = _partial_specs(aggs)
    names = list(specs)
    data_entry = F.struct(
        (F.col("d") + 1).cast("int").alias("p"),
        F.lit(True).alias("_data"),
        *[F.col(n).alias(n) for n in names],
    )

    def marker(pos: Column) -> Column:
        return F.struct(
            pos.cast("int").alias("p"),
            F.lit(False).alias("_data"),
            *[_null_like(n).alias(n) for n in names],
        )

    anchor = marker(F.lit(start_day))
    expiries = [marker(F.col("d") + (w + 1)) for w in windows]
    rows = partials.select(
        *keys,
        F.when(F.col("d").isNotNull(), F.array(anchor, data_entry, *expiries))
        .otherwise(F.array(anchor))
        .alias("_e"),
    ).select(*keys, F.inline("_e"))
    # Data rows may lie before the run (look-back); markers only inside it.
    rows = rows.where(
        (F.col("p") <= end_day) & (F.col("_data") | (F.col("p") >= start_day))
    ).drop("_data")
    if anchor_keys is not None:
        rows = rows.unionByName(_anchor_rows(anchor_keys, keys, start_day, rows.schema, names))

    entries = len(windows) + 2  # rows made of a partial
    valued = _windowed(rows, keys, aggs, windows, specs, expected_rows and expected_rows * entries)
    in_run = valued.where(F.col("p").between(start_day, end_day))
    out_names = feature_names(aggs, windows)
    kept = keep_changes(in_run, keys, "p", out_names, always=F.col("p") == start_day) if changes_only else in_run
    return kept.select(
        *keys,
        day_start("p").alias("timestamp"),
        *out_names,
        *_calendar_parts("p"),
    )


def _anchor_rows(anchor_keys: DataFrame, keys, start_day: int, schema, names) -> DataFrame:
    """Empty rows at ``start_day`` for externally supplied keys, typed like ``schema``."""
    typed = [F.lit(None).cast(schema[n].dataType).alias(n) for n in names]
    return anchor_keys.select(*keys).select(*keys, F.lit(start_day).cast("int").alias("p"), *typed)


def _calendar_parts(day_col: str) -> list[Column]:
    date = date_of_day(day_col)
    return [
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        F.dayofmonth(date).alias("day"),
    ]


def rolling_values_at(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggs: Sequence[RollingAggregate],
    windows: Sequence[int],
    probes: DataFrame,
    probe_day: str = "probe_day",
    expected_rows: int | None = None,
) -> DataFrame:
    """Rolling values at requested (key, day) points.

    ``probes`` holds distinct (keys, probe_day) pairs; the result has one row
    per probe with the features evaluated at UTC midnight of that day. The
    probes join the same per-key window pass as the events' daily partials, so
    no key x day grid and no pairwise join is built. ``expected_rows`` is about
    how many events and probes there are, if known.
    """
    specs = _partial_specs(aggs)
    names = list(specs)
    partials = daily_partials(events, keys, time_col, aggs)
    data = partials.where(F.col("d").isNotNull()).select(
        *keys, (F.col("d") + 1).cast("int").alias("p"), *names, F.lit(0).alias("_probe")
    )
    typed = [F.lit(None).cast(data.schema[n].dataType).alias(n) for n in names]
    marks = probes.select(
        *keys, F.col(probe_day).cast("int").alias("p"), *typed, F.lit(1).alias("_probe")
    )
    valued = _windowed(data.unionByName(marks), keys, aggs, windows, specs, expected_rows)
    return valued.where(F.col("_probe") == 1).select(
        *keys, F.col("p").alias(probe_day), *feature_names(aggs, windows)
    )
