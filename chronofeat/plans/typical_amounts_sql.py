"""DuckDB reference query for ``typical_amounts``, without sketches."""

from __future__ import annotations

import datetime as dt

from chronofeat.plans.sql_parts import date_of, day_number, day_of, midnight, parse_amount, parse_time


def _exact_values(days: int) -> str:
    inside = f"FILTER (WHERE e.d >= r.p - {days})"
    amounts = f"list_sort(list(e.amount) FILTER (WHERE e.d >= r.p - {days} AND e.amount IS NOT NULL))"
    names = [f"cpf_amount__{name}_over_{days}_days_rolling_windows" for name in ("p50", "p90")]
    ranks = [f"(len({amounts}) * {tenths} + 9) // 10" for tenths in (5, 9)]
    columns = [f"CAST(count(DISTINCT e.order_id) {inside} AS INTEGER) AS cpf_orders__count_distinct_over_{days}_days_rolling_windows"]
    return ", ".join(columns + [f"{amounts}[{rank}] AS {name}" for name, rank in zip(names, ranks, strict=True)])


#: Sketches agree with this as long as a user's windows hold a thousand orders at most.
EXACT_TYPICAL_AMOUNTS_SQL = f"""WITH placed AS (
  SELECT cpf, order_id, {parse_time('order_timestamp')} AS t, {parse_amount('amount')} AS amount FROM order_events
  WHERE order_id IS NOT NULL AND cpf IS NOT NULL
),
ev AS (SELECT *, {day_of('t')} AS d FROM placed WHERE t IS NOT NULL),
bounds AS (SELECT min(d) AS s, {day_number(dt.date(2025, 1, 31))} AS e FROM ev),
due AS (SELECT cpf, unnest([d + 1, d + 8, d + 31, (SELECT s FROM bounds)]) AS p FROM ev),
r AS (SELECT DISTINCT cpf, p FROM due, bounds WHERE p BETWEEN s AND e)
SELECT r.cpf, {midnight('r.p')} AS "timestamp", {_exact_values(7)}, {_exact_values(30)},
  year({date_of('r.p')}) AS year, month({date_of('r.p')}) AS month, day({date_of('r.p')}) AS day
FROM r LEFT JOIN ev e ON e.cpf = r.cpf AND e.d >= r.p - 30 AND e.d < r.p GROUP BY r.cpf, r.p"""
