"""DuckDB reference queries for the stored-history entry points in ``states``."""

from __future__ import annotations

from chronofeat.plans.sql_parts import parse_time, resolved_states_cte, utc

O3, O7, O30 = (f"cpf_orders__count_over_{w}_days_rolling_windows" for w in (3, 7, 30))
C3, C7, C30 = (f"cpf_chargebacks__count_over_{w}_days_rolling_windows" for w in (3, 7, 30))
OC = f"{O3}, {O7}, {O30}"
CC = f"{C3}, {C7}, {C30}"

ORDER_STATES = resolved_states_cte("os", "order_count_history", "cpf_orders")
CHARGEBACK_STATES = resolved_states_cte("cs", "chargeback_count_history", "cpf_chargebacks")


def _latest(table: str, cols: str, c3: str, c7: str, c30: str, where: str = "TRUE") -> str:
    return f"""SELECT cpf, "timestamp", {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY cpf ORDER BY "timestamp" DESC,
    {c30} DESC NULLS LAST, {c7} DESC NULLS LAST, {c3} DESC NULLS LAST) AS rn
  FROM {table} WHERE cpf IS NOT NULL AND "timestamp" IS NOT NULL AND {where}
) WHERE rn = 1"""


ONLINE_FEATURE_VIEW_SQL = _latest("order_count_history", OC, O3, O7, O30)
CHARGEBACK_ONLINE_VIEW_SQL = _latest("chargeback_count_history", CC, C3, C7, C30)
FEATURE_STATE_AS_OF_SQL = _latest(
    "order_count_history", OC, O3, O7, O30, "\"timestamp\" <= TIMESTAMPTZ '2024-06-30 12:00:00+00'"
)

COMPACT_FEATURE_HISTORY_SQL = f"""WITH {ORDER_STATES}
SELECT cpf, "timestamp", {OC}, year, month, day FROM (
  SELECT *, lag({O3}) OVER w AS p3, lag({O7}) OVER w AS p7, lag({O30}) OVER w AS p30,
    row_number() OVER w AS rn
  FROM os WINDOW w AS (PARTITION BY cpf ORDER BY "timestamp")
) WHERE rn = 1 OR {O3} IS DISTINCT FROM p3 OR {O7} IS DISTINCT FROM p7 OR {O30} IS DISTINCT FROM p30"""

ZERO_FILLED_HISTORY_SQL = f"""SELECT cpf, "timestamp", COALESCE({C3}, 0) AS {C3}, COALESCE({C7}, 0) AS {C7},
  COALESCE({C30}, 0) AS {C30}, year, month, day FROM chargeback_count_history"""

DECLARED_PROJECTION_SQL = f"""SELECT cpf, "timestamp", {OC} FROM order_count_history"""

HISTORY_RANGE_READ_SQL = """SELECT * FROM order_count_history
WHERE make_date(year, month, day) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'"""

HISTORY_HEAD_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY "timestamp", cpf NULLS FIRST, {O3} NULLS FIRST,
  {O7} NULLS FIRST, {O30} NULLS FIRST, year, month, day) AS INTEGER) AS pos, cpf, "timestamp", {OC}, year, month, day
FROM order_count_history
ORDER BY "timestamp", cpf NULLS FIRST, {O3} NULLS FIRST, {O7} NULLS FIRST, {O30} NULLS FIRST, year, month, day
LIMIT 20"""

MERGED_TIMELINE_SQL = f"""WITH {ORDER_STATES}, {CHARGEBACK_STATES}
SELECT os.cpf, os."timestamp", os.{O3}, os.{O7}, os.{O30},
  cs."timestamp" AS chargeback_state_timestamp, cs.{C3}, cs.{C7}, cs.{C30}
FROM os ASOF LEFT JOIN cs ON os.cpf = cs.cpf AND os."timestamp" >= cs."timestamp\""""

_ALIGNED_BODY = f"""WITH {ORDER_STATES}, {CHARGEBACK_STATES},
pts AS (SELECT cpf, "timestamp" FROM os UNION SELECT cpf, "timestamp" FROM cs)
SELECT pts.cpf, pts."timestamp", os.{O3}, os.{O7}, os.{O30}, cs.{C3}, cs.{C7}, cs.{C30},
  cs."timestamp" IS NOT NULL AS has_cb
FROM pts
ASOF LEFT JOIN os ON pts.cpf = os.cpf AND pts."timestamp" >= os."timestamp"
ASOF LEFT JOIN cs ON pts.cpf = cs.cpf AND pts."timestamp" >= cs."timestamp\""""

ALIGNED_TIMELINE_SQL = f"""SELECT cpf, "timestamp", {OC}, {CC} FROM ({_ALIGNED_BODY})"""

CHARGEBACK_RATIO_SQL = f"""SELECT cpf, "timestamp",
  CASE WHEN {O30} IS NULL OR {O30} = 0 THEN NULL
       WHEN has_cb AND {C30} IS NULL THEN NULL
       ELSE CAST(COALESCE({C30}, 0) AS DOUBLE) / {O30} END AS chargeback_ratio_30d
FROM ({_ALIGNED_BODY})"""

ONLINE_DRIFT_SQL = f"""WITH latest AS ({ONLINE_FEATURE_VIEW_SQL})
SELECT COALESCE(o.cpf, h.cpf) AS cpf,
  CASE WHEN h.cpf IS NULL THEN 'only_online'
       WHEN o.cpf IS NULL THEN 'only_history'
       WHEN o."timestamp" < h."timestamp" THEN 'online_older'
       WHEN o."timestamp" > h."timestamp" THEN 'online_newer'
       ELSE 'values_differ' END AS status,
  o."timestamp" AS online_timestamp, h."timestamp" AS history_timestamp
FROM online_order_counts o FULL OUTER JOIN latest h ON o.cpf = h.cpf
WHERE h.cpf IS NULL OR o.cpf IS NULL OR o."timestamp" <> h."timestamp"
  OR o.{O3} IS DISTINCT FROM h.{O3} OR o.{O7} IS DISTINCT FROM h.{O7} OR o.{O30} IS DISTINCT FROM h.{O30}"""

ONLINE_UPSERT_SQL = f"""WITH latest AS ({ONLINE_FEATURE_VIEW_SQL}),
both_sides AS (
  SELECT cpf, "timestamp", {OC}, 1 AS is_new FROM latest
  UNION ALL SELECT cpf, "timestamp", {OC}, 0 AS is_new FROM online_order_counts
)
SELECT cpf, "timestamp", {OC} FROM (
  SELECT *, row_number() OVER (PARTITION BY cpf ORDER BY "timestamp" DESC, is_new DESC) AS rn FROM both_sides
) WHERE rn = 1"""

SERVING_SNAPSHOT_SQL = f"""WITH o AS ({_latest("order_count_history", OC, O3, O7, O30,
    "\"timestamp\" <= TIMESTAMPTZ '2025-01-15 00:00:00+00'")}),
c AS ({_latest("chargeback_count_history", CC, C3, C7, C30,
    "\"timestamp\" <= TIMESTAMPTZ '2025-01-15 00:00:00+00'")})
SELECT u.user_id, u.cpf, o."timestamp" AS order_state_timestamp,
  CASE WHEN o.cpf IS NULL THEN 0 ELSE o.{O3} END AS {O3},
  CASE WHEN o.cpf IS NULL THEN 0 ELSE o.{O7} END AS {O7},
  CASE WHEN o.cpf IS NULL THEN 0 ELSE o.{O30} END AS {O30},
  c."timestamp" AS chargeback_state_timestamp,
  CASE WHEN c.cpf IS NULL THEN 0 ELSE c.{C3} END AS {C3},
  CASE WHEN c.cpf IS NULL THEN 0 ELSE c.{C7} END AS {C7},
  CASE WHEN c.cpf IS NULL THEN 0 ELSE c.{C30} END AS {C30}
FROM user_registry u LEFT JOIN o ON u.cpf = o.cpf LEFT JOIN c ON u.cpf = c.cpf
WHERE lower(trim(u.status)) = 'active'"""


def _audit(table: str, c3: str, c7: str, c30: str) -> str:
    any_null = f"({c3} IS NULL OR {c7} IS NULL OR {c30} IS NULL)"
    return f"""SELECT '{table}' AS table_name, year, month, day,
  count(*) AS rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table} x
      WHERE x.year = t.year AND x.month = t.month AND x.day = t.day)) AS repeated_rows,
  count(*) FILTER (WHERE {any_null}) AS null_rows,
  (SELECT count(DISTINCT cpf) FROM (
      SELECT cpf, "timestamp" FROM (SELECT DISTINCT * FROM {table} y
        WHERE y.year = t.year AND y.month = t.month AND y.day = t.day)
      GROUP BY cpf, "timestamp" HAVING count(*) > 1)) AS conflicting_keys,
  count(*) FILTER (WHERE NOT {any_null} AND NOT ({c3} <= {c7} AND {c7} <= {c30})) AS disordered_rows,
  count(*) FILTER (WHERE CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) <> make_date(year, month, day)) AS partition_mismatch
FROM {table} t GROUP BY year, month, day"""


QUALITY_AUDIT_SQL = f"""SELECT table_name, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
  CAST(day AS INTEGER) AS day, rows, repeated_rows, null_rows, conflicting_keys, disordered_rows, partition_mismatch
FROM ({_audit("order_count_history", O3, O7, O30)}
      UNION ALL {_audit("chargeback_count_history", C3, C7, C30)})"""

POINT_IN_TIME_LOOKUP_SQL = f"""WITH {ORDER_STATES},
ev AS (SELECT order_id, cpf, {utc(parse_time('order_timestamp'))} AS order_time, received_at FROM order_events)
SELECT ev.order_id, ev.cpf, ev.order_time, ev.received_at, os."timestamp" AS state_timestamp, os.{O3}, os.{O7}, os.{O30}
FROM ev ASOF LEFT JOIN os ON ev.cpf = os.cpf AND ev.order_time >= os."timestamp\""""
