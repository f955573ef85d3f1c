"""DuckDB reference queries for the training-set entry points in ``training``."""

from __future__ import annotations

from chronofeat.plans.feature_jobs_sql import USER_CHARGEBACKS_HISTORY_SQL, USER_ORDERS_HISTORY_SQL
from chronofeat.plans.sql_parts import (
    CURRENT_VERSION_CTE,
    day_of,
    parse_time,
    resolved_states_cte,
    utc,
)

O3, O7, O30 = (f"cpf_orders__count_over_{w}_days_rolling_windows" for w in (3, 7, 30))
C3, C7, C30 = (f"cpf_chargebacks__count_over_{w}_days_rolling_windows" for w in (3, 7, 30))
COLUMNS = ["order_id", "timestamp", "chargeback_timestamp", "cpf", O3, O7, O30, C3, C7, C30]


def _chained(order_states_cte: str, chargeback_states_cte: str) -> str:
    return f"""WITH {order_states_cte}, {chargeback_states_cte},
m AS (
  SELECT os.cpf, os."timestamp", os.{O3}, os.{O7}, os.{O30}, cs.{C3}, cs.{C7}, cs.{C30}
  FROM os ASOF LEFT JOIN cs ON os.cpf = cs.cpf AND os."timestamp" >= cs."timestamp"
),
ev AS (
  SELECT order_id, cpf, {utc(parse_time('order_timestamp'))} AS order_time,
    {utc(parse_time('chargeback_timestamp'))} AS cb_time, received_at, chargeback_timestamp, amount
  FROM order_events WHERE cpf IS NOT NULL
),
o AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cpf, order_time ORDER BY order_id ASC NULLS LAST,
      received_at DESC, chargeback_timestamp DESC NULLS LAST, amount DESC NULLS LAST) AS rn
    FROM ev WHERE order_time IS NOT NULL
  ) WHERE rn = 1
)
SELECT o.order_id, o.order_time AS "timestamp", o.cb_time AS chargeback_timestamp, o.cpf,
  m.{O3}, m.{O7}, m.{O30},
  CAST(COALESCE(m.{C3}, 0) AS INTEGER) AS {C3}, CAST(COALESCE(m.{C7}, 0) AS INTEGER) AS {C7},
  CAST(COALESCE(m.{C30}, 0) AS INTEGER) AS {C30}
FROM o ASOF JOIN m ON o.cpf = m.cpf AND o.order_time >= m."timestamp\""""


TRAINING_SET_CHAINED_SQL = _chained(
    resolved_states_cte("os", "order_count_history", "cpf_orders"),
    resolved_states_cte("cs", "chargeback_count_history", "cpf_chargebacks"),
)

TRAINING_SET_FULL_REFRESH_SQL = _chained(
    f"os AS ({USER_ORDERS_HISTORY_SQL})", f"cs AS ({USER_CHARGEBACKS_HISTORY_SQL})"
)

_DIRECT_ORDERS = f"""o AS (
  SELECT order_id, {utc(parse_time('order_timestamp'))} AS t, {utc(parse_time('chargeback_timestamp'))} AS cb, cpf
  FROM current_version WHERE cpf IS NOT NULL AND {parse_time('order_timestamp')} IS NOT NULL
)"""

_DIRECT_BODY = f"""WITH {CURRENT_VERSION_CTE}, {resolved_states_cte("os", "order_count_history", "cpf_orders")},
{resolved_states_cte("cs", "chargeback_count_history", "cpf_chargebacks")}, {_DIRECT_ORDERS}
SELECT o.order_id, o.t AS "timestamp", o.cb AS chargeback_timestamp, o.cpf,
  CASE WHEN os.cpf IS NULL THEN 0 ELSE os.{O3} END AS {O3},
  CASE WHEN os.cpf IS NULL THEN 0 ELSE os.{O7} END AS {O7},
  CASE WHEN os.cpf IS NULL THEN 0 ELSE os.{O30} END AS {O30},
  CAST(COALESCE(cs.{C3}, 0) AS INTEGER) AS {C3}, CAST(COALESCE(cs.{C7}, 0) AS INTEGER) AS {C7},
  CAST(COALESCE(cs.{C30}, 0) AS INTEGER) AS {C30},
  os.cpf IS NOT NULL AS has_order_state
FROM o
ASOF LEFT JOIN os ON o.cpf = os.cpf AND o.t >= os."timestamp"
ASOF LEFT JOIN cs ON o.cpf = cs.cpf AND o.t >= cs."timestamp\""""

TRAINING_SET_DIRECT_SQL = f"SELECT {', '.join(chr(34) + c + chr(34) for c in COLUMNS)} FROM ({_DIRECT_BODY})"

_same = " AND ".join(f'd."{c}" IS NOT DISTINCT FROM c."{c}"' for c in COLUMNS)

TRAINING_MODE_AUDIT_SQL = f"""WITH d AS ({_DIRECT_BODY}), c AS ({TRAINING_SET_CHAINED_SQL}),
per AS (
  SELECT d.order_id,
    max(CASE WHEN c.order_id IS NOT NULL AND {_same} THEN 1 ELSE 0 END) AS same,
    max(CASE WHEN c.order_id IS NOT NULL THEN 1 ELSE 0 END) AS in_c,
    max(CASE WHEN d.has_order_state THEN 1 ELSE 0 END) AS st
  FROM d LEFT JOIN c ON d.order_id = c.order_id GROUP BY d.order_id
),
counted AS (
  SELECT CASE WHEN same = 1 THEN 'same' WHEN in_c = 1 THEN 'stale'
    WHEN st = 0 THEN 'dropped_no_state' ELSE 'dropped_other' END AS category, count(*) AS n
  FROM per GROUP BY 1
)
SELECT cat.category, CAST(COALESCE(counted.n, 0) AS BIGINT) AS orders
FROM (VALUES ('same'), ('stale'), ('dropped_no_state'), ('dropped_other')) cat(category)
LEFT JOIN counted ON cat.category = counted.category"""


def _window_counts(alias: str, prefix: str) -> str:
    return ", ".join(
        f"CAST(count({alias}.d) FILTER (WHERE {alias}.d >= o.td - {w}) AS INTEGER) AS {prefix}{w}"
        for w in (3, 7, 30)
    )


TRAINING_SET_FROM_RAW_DIRECT_SQL = f"""WITH {CURRENT_VERSION_CTE}, {_DIRECT_ORDERS},
od AS (SELECT *, {day_of("CAST(t AT TIME ZONE 'UTC' AS TIMESTAMP)")} AS td FROM o),
eo AS (
  SELECT cpf, {day_of(parse_time('order_timestamp'))} AS d FROM order_events
  WHERE order_id IS NOT NULL AND cpf IS NOT NULL AND {parse_time('order_timestamp')} IS NOT NULL
),
ec AS (
  SELECT cpf, {day_of(parse_time('chargeback_timestamp'))} AS d FROM order_events
  WHERE order_id IS NOT NULL AND cpf IS NOT NULL AND {parse_time('chargeback_timestamp')} IS NOT NULL
),
co AS (
  SELECT o.order_id, {_window_counts('e', 'o')}
  FROM od o LEFT JOIN eo e ON e.cpf = o.cpf AND e.d >= o.td - 30 AND e.d < o.td GROUP BY o.order_id
),
cc AS (
  SELECT o.order_id, {_window_counts('e', 'c')}
  FROM od o LEFT JOIN ec e ON e.cpf = o.cpf AND e.d >= o.td - 30 AND e.d < o.td GROUP BY o.order_id
)
SELECT od.order_id, od.t AS "timestamp", od.cb AS chargeback_timestamp, od.cpf,
  co.o3 AS {O3}, co.o7 AS {O7}, co.o30 AS {O30}, cc.c3 AS {C3}, cc.c7 AS {C7}, cc.c30 AS {C30}
FROM od JOIN co ON od.order_id = co.order_id JOIN cc ON od.order_id = cc.order_id"""
