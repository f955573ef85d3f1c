"""Shared fragments of the DuckDB reference queries that test the Spark jobs.

The reference queries use a different algorithm from the jobs (a dense key x
day grid, range joins, ROW_NUMBER and ASOF joins) so that agreement is
evidence. Times are parsed the same strict way: 'yyyy-MM-dd HH:mm:ss', UTC.
"""

from __future__ import annotations

import datetime as dt

EPOCH = dt.date(1970, 1, 1)

TIME_SHAPE = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
AMOUNT_SHAPE = r"-?[0-9]+(\.[0-9]{1,2})?"


def parse_time(col: str) -> str:
    """Strictly parsed UTC time as a naive TIMESTAMP (NULL when malformed)."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '{TIME_SHAPE}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END)"
    )


def parse_amount(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({col}, '{AMOUNT_SHAPE}') "
        f"THEN TRY_CAST({col} AS DECIMAL(12,2)) END)"
    )


def day_of(ts: str) -> str:
    """UTC day number of a naive UTC timestamp."""
    return f"CAST(floor(epoch({ts}) / 86400) AS INTEGER)"


def day_number(d: dt.date) -> int:
    return (d - EPOCH).days


def utc(ts: str) -> str:
    """Naive UTC timestamp -> TIMESTAMPTZ."""
    return f"({ts} AT TIME ZONE 'UTC')"


def midnight(day: str) -> str:
    """TIMESTAMPTZ of a UTC day number."""
    return f"to_timestamp(CAST({day} AS BIGINT) * 86400)"


def date_of(day: str) -> str:
    return f"(DATE '1970-01-01' + CAST({day} AS INTEGER))"


CURRENT_VERSION_CTE = """current_version AS (
  SELECT order_id, order_timestamp, cpf, chargeback_timestamp, amount, received_at, n_rows
  FROM (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS n_rows,
      row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC,
        (chargeback_timestamp IS NOT NULL) DESC, order_timestamp DESC NULLS LAST, cpf DESC NULLS LAST,
        chargeback_timestamp DESC NULLS LAST, amount DESC NULLS LAST) AS rn
    FROM order_events WHERE order_id IS NOT NULL
  ) WHERE rn = 1
)"""


def resolved_states_cte(name: str, table: str, feature: str) -> str:
    """One row per (cpf, timestamp) of a stored history: larger 30-, 7-, 3-day wins."""
    c3, c7, c30 = (f"{feature}__count_over_{w}_days_rolling_windows" for w in (3, 7, 30))
    return f"""{name} AS (
  SELECT cpf, "timestamp", {c3}, {c7}, {c30}, year, month, day FROM (
    SELECT *, row_number() OVER (PARTITION BY cpf, "timestamp" ORDER BY
      {c30} DESC NULLS LAST, {c7} DESC NULLS LAST, {c3} DESC NULLS LAST,
      year DESC, month DESC, day DESC) AS rn
    FROM {table} WHERE cpf IS NOT NULL AND "timestamp" IS NOT NULL
  ) WHERE rn = 1
)"""


def rolling_history_sql(
    events_sql: str,
    aggregates: list[tuple[str, str, str | None, str]],
    windows: tuple[int, ...],
    start_day: int | str | None,
    end_day: int,
    extra_keys_sql: str | None = None,
    with_partitions: bool = True,
    compact: bool = True,
) -> str:
    """Dense reference for a change-only rolling history.

    ``events_sql`` yields (cpf, t) with t a naive UTC timestamp, plus any input
    columns; ``aggregates`` are (feature, function, column, sql type).
    ``start_day`` is a day number, a SQL expression, or None for the earliest
    event day. With ``compact=False`` every key x day row is returned.
    Builds every key x day of the run, evaluates each window with a range
    join, and keeps the first day and days that differ from the previous day.
    """
    maxw = max(windows)
    values = []
    names = []
    for w in windows:
        for feature, fn, col, typ in aggregates:
            name = f"{feature}__{fn}_over_{w}_days_rolling_windows"
            names.append(name)
            flt = f"FILTER (WHERE e.d >= g.t - {w})"
            if fn == "count":
                expr = f"count(e.d) {flt}"
            elif fn == "sum":
                expr = f"COALESCE(sum(e.{col}) {flt}, 0)"
            elif fn in ("min", "max"):
                expr = f"{fn}(e.{col}) {flt}"
            else:
                expr = (
                    f"CASE WHEN count(e.{col}) {flt} > 0 THEN "
                    f"CAST(sum(e.{col}) {flt} AS DOUBLE) / count(e.{col}) {flt} END"
                )
            values.append(f"CAST({expr} AS {typ}) AS {name}")
    changed = " OR ".join(
        f"{n} IS DISTINCT FROM lag({n}) OVER (PARTITION BY cpf ORDER BY t)" for n in names
    )
    start = "min(d)" if start_day is None else f"COALESCE({start_day}, min(d))"
    keys = "SELECT DISTINCT cpf FROM ev"
    if extra_keys_sql:
        keys = f"{keys} UNION SELECT cpf FROM ({extra_keys_sql})"
    parts = (
        f", year({date_of('t')}) AS year, month({date_of('t')}) AS month, day({date_of('t')}) AS day"
        if with_partitions
        else ""
    )
    return f"""WITH ev AS (
  SELECT *, {day_of('t')} AS d FROM ({events_sql}) WHERE cpf IS NOT NULL AND t IS NOT NULL
),
bounds AS (SELECT {start} AS s, {end_day} AS e FROM ev),
keys AS ({keys}),
grid AS (SELECT k.cpf, unnest(range(b.s, b.e + 1)) AS t FROM keys k CROSS JOIN bounds b WHERE b.s <= b.e),
vals AS (
  SELECT g.cpf, g.t, {', '.join(values)}
  FROM grid g LEFT JOIN ev e ON e.cpf = g.cpf AND e.d >= g.t - {maxw} AND e.d < g.t
  GROUP BY g.cpf, g.t
),
marked AS (SELECT *, ({changed}) AS changed FROM vals)
SELECT cpf, {midnight('t')} AS "timestamp", {', '.join(names)}{parts}
FROM marked CROSS JOIN bounds
WHERE {"t = bounds.s OR changed" if compact else "TRUE"}"""


def order_events_sql(source: str = "order_events") -> str:
    """user_orders events: non-NULL order_id and cpf, parsed order time."""
    return (
        f"SELECT cpf, {parse_time('order_timestamp')} AS t FROM {source} "
        f"WHERE order_id IS NOT NULL AND cpf IS NOT NULL"
    )


def chargeback_events_sql(source: str = "order_events") -> str:
    """user_chargebacks events: non-NULL order_id and cpf, parsed chargeback time."""
    return (
        f"SELECT cpf, {parse_time('chargeback_timestamp')} AS t FROM {source} "
        f"WHERE order_id IS NOT NULL AND cpf IS NOT NULL"
    )


ORDER_COUNT = [("cpf_orders", "count", None, "INTEGER")]
CHARGEBACK_COUNT = [("cpf_chargebacks", "count", None, "INTEGER")]
