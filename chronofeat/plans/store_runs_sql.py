"""DuckDB reference queries for the store-maintenance entry points in ``store_runs``."""

from __future__ import annotations

import datetime as dt

from chronofeat.plans.sql_parts import (
    CHARGEBACK_COUNT,
    ORDER_COUNT,
    chargeback_events_sql,
    date_of,
    day_number,
    day_of,
    midnight,
    order_events_sql,
    rolling_history_sql,
)


def _replay_sql(feature_set: str, events_sql: str, feature: str) -> str:
    """Final store after applying the schedule's runs in submission order.

    Values at (key, day) do not depend on the run; a run writes all keys on its
    start day and changed keys on later days of its range. Each day keeps the
    rows of the last submitted run that writes on it.
    """
    names = [f"{feature}__count_over_{w}_days_rolling_windows" for w in (3, 7, 30)]
    values = ", ".join(
        f"CAST(count(e.d) FILTER (WHERE e.d >= g.t - {w}) AS INTEGER) AS {n}"
        for w, n in zip((3, 7, 30), names)
    )
    changed = " OR ".join(f"{n} IS DISTINCT FROM lag({n}) OVER (PARTITION BY cpf ORDER BY t)" for n in names)
    return f"""WITH ev AS (
  SELECT *, {day_of('t')} AS d FROM ({events_sql}) WHERE cpf IS NOT NULL AND t IS NOT NULL
),
runs AS (
  SELECT row_number() OVER (ORDER BY submitted_at, run_id) AS rk,
    COALESCE(CAST(start_date - DATE '1970-01-01' AS INTEGER), (SELECT min(d) FROM ev)) AS s,
    CAST(end_date - DATE '1970-01-01' AS INTEGER) AS e
  FROM run_schedule WHERE feature_set = '{feature_set}'
),
bounds AS (SELECT min(s) - 1 AS s, max(e) AS e FROM runs),
keys AS (SELECT DISTINCT cpf FROM ev),
grid AS (SELECT k.cpf, unnest(range(b.s, b.e + 1)) AS t FROM keys k CROSS JOIN bounds b),
vals AS (
  SELECT g.cpf, g.t, {values}
  FROM grid g LEFT JOIN ev e ON e.cpf = g.cpf AND e.d >= g.t - 30 AND e.d < g.t GROUP BY g.cpf, g.t
),
marked AS (SELECT *, ({changed}) AS changed FROM vals),
changed_days AS (SELECT DISTINCT t FROM marked WHERE changed),
run_days AS (SELECT rk, s, unnest(range(s, e + 1)) AS t FROM runs WHERE s <= e),
written AS (
  SELECT rk, s, t FROM run_days
  WHERE (t = s AND EXISTS (SELECT 1 FROM keys)) OR t IN (SELECT t FROM changed_days)
),
winner AS (SELECT t, arg_max(s, rk) AS s FROM written GROUP BY t)
SELECT m.cpf, {midnight('m.t')} AS "timestamp", {', '.join('m.' + n for n in names)},
  year({date_of('m.t')}) AS year, month({date_of('m.t')}) AS month, day({date_of('m.t')}) AS day
FROM marked m JOIN winner w ON m.t = w.t
WHERE m.t = w.s OR m.changed"""


FEATURE_HISTORY_REPLAY_SQL = _replay_sql("user_orders", order_events_sql(), "cpf_orders")
CHARGEBACK_HISTORY_REPLAY_SQL = _replay_sql("user_chargebacks", chargeback_events_sql(), "cpf_chargebacks")

RECONCILE_START, RECONCILE_END = dt.date(2024, 3, 1), dt.date(2024, 3, 31)
_COLS = (
    'cpf, "timestamp", cpf_orders__count_over_3_days_rolling_windows, '
    "cpf_orders__count_over_7_days_rolling_windows, cpf_orders__count_over_30_days_rolling_windows, year, month, day"
)

HISTORY_RECONCILIATION_SQL = f"""WITH computed AS ({rolling_history_sql(order_events_sql(), ORDER_COUNT, (3, 7, 30),
    day_number(RECONCILE_START), day_number(RECONCILE_END))}),
stored AS (
  SELECT {_COLS} FROM order_count_history
  WHERE CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '{RECONCILE_START}' AND DATE '{RECONCILE_END}'
),
sd AS (SELECT DISTINCT * FROM stored),
days AS (
  SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day_date FROM computed
  UNION SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) FROM stored
)
SELECT days.day_date,
  (SELECT count(*) FROM stored s WHERE CAST(s."timestamp" AT TIME ZONE 'UTC' AS DATE) = days.day_date) AS stored_rows,
  (SELECT count(*) FROM computed c WHERE CAST(c."timestamp" AT TIME ZONE 'UTC' AS DATE) = days.day_date) AS computed_rows,
  (SELECT count(*) FROM (SELECT * FROM computed EXCEPT SELECT * FROM sd) x
     WHERE CAST(x."timestamp" AT TIME ZONE 'UTC' AS DATE) = days.day_date) AS missing,
  (SELECT count(*) FROM (SELECT * FROM sd EXCEPT SELECT * FROM computed) x
     WHERE CAST(x."timestamp" AT TIME ZONE 'UTC' AS DATE) = days.day_date) AS extra
FROM days"""

LATE_CUTOFF = "2024-06-15 00:00:00+00"
LATE_START, LATE_END = dt.date(2024, 6, 1), dt.date(2024, 6, 30)

LATE_EVENT_REPAIR_SQL = f"""WITH old AS ({rolling_history_sql(
    order_events_sql(f"(SELECT * FROM order_events WHERE received_at <= TIMESTAMPTZ '{LATE_CUTOFF}')"),
    ORDER_COUNT, (3, 7, 30), day_number(LATE_START), day_number(LATE_END))}),
new AS ({rolling_history_sql(order_events_sql(), ORDER_COUNT, (3, 7, 30), day_number(LATE_START), day_number(LATE_END))})
SELECT *, 'added' AS change FROM (SELECT * FROM new EXCEPT SELECT * FROM old)
UNION ALL
SELECT *, 'removed' AS change FROM (SELECT * FROM old EXCEPT SELECT * FROM new)"""

del CHARGEBACK_COUNT
