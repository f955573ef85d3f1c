"""DuckDB reference queries for the raw-export entry points in ``orders`` and
``order_features``."""

from __future__ import annotations

from chronofeat.plans.sql_parts import AMOUNT_SHAPE, CURRENT_VERSION_CTE, TIME_SHAPE, parse_amount, parse_time, utc

OT = utc(parse_time("order_timestamp"))
CT = utc(parse_time("chargeback_timestamp"))

CURRENT_VERSION_SQL = f"WITH {CURRENT_VERSION_CTE} SELECT * FROM current_version"

DUPLICATE_REPORT_SQL = """WITH d AS (
  SELECT order_id, order_timestamp, cpf, chargeback_timestamp, amount, received_at, count(*) AS n
  FROM order_events WHERE order_id IS NOT NULL
  GROUP BY order_id, order_timestamp, cpf, chargeback_timestamp, amount, received_at
),
per AS (
  SELECT order_id, sum(n) AS n_rows, count(*) AS n_versions, min(received_at) AS first_received_at,
    max(received_at) AS last_received_at,
    bool_or(chargeback_timestamp IS NOT NULL) AS any_cb
  FROM d GROUP BY order_id
),
first_rows AS (
  SELECT d.order_id, bool_or(d.chargeback_timestamp IS NOT NULL) AS first_has_cb
  FROM d JOIN per ON d.order_id = per.order_id AND d.received_at = per.first_received_at
  GROUP BY d.order_id
)
SELECT per.order_id, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_versions AS BIGINT) AS n_versions,
  first_received_at, last_received_at, any_cb AND NOT first_has_cb AS chargeback_added
FROM per JOIN first_rows ON per.order_id = first_rows.order_id WHERE n_rows > 1"""

INGEST_VALID_ROWS_SQL = f"""SELECT order_id, {OT} AS order_time, cpf,
  CASE WHEN chargeback_timestamp = '' THEN NULL ELSE {CT} END AS chargeback_time,
  {parse_amount('amount')} AS amount, received_at
FROM order_events
WHERE order_id IS NOT NULL AND cpf IS NOT NULL AND {OT} IS NOT NULL
  AND (chargeback_timestamp IS NULL OR chargeback_timestamp = '' OR {CT} IS NOT NULL)
  AND (amount IS NULL OR {parse_amount('amount')} IS NOT NULL)"""

DAILY_VOLUME_SQL = f"""SELECT CAST({OT} AS DATE) AS order_date, count(*) AS rows, count(DISTINCT order_id) AS orders,
  count(DISTINCT cpf) AS users, count(DISTINCT CASE WHEN {CT} IS NOT NULL THEN order_id END) AS charged_back_orders
FROM order_events WHERE {OT} IS NOT NULL GROUP BY 1"""

CHARGEBACK_RATE_SQL = f"""WITH {CURRENT_VERSION_CTE}
SELECT CAST(date_trunc('month', CAST({OT} AS DATE)) AS DATE) AS order_month, count(*) AS orders,
  count({CT}) AS charged_back, CAST(count({CT}) AS DOUBLE) / count(*) AS rate
FROM current_version WHERE {OT} IS NOT NULL GROUP BY 1"""

TOP_USERS_SQL = """SELECT CAST(row_number() OVER (ORDER BY rows DESC, cpf) AS INTEGER) AS rank, cpf, rows,
  CAST(rows AS DOUBLE) / (SELECT count(*) FROM order_events) AS share
FROM (SELECT cpf, count(*) AS rows FROM order_events WHERE cpf IS NOT NULL GROUP BY cpf)
ORDER BY rows DESC, cpf LIMIT 20"""

ORPHAN_KEYS_SQL = """SELECT e.cpf, count(*) AS n_rows, max(e.received_at) AS last_received_at,
  regexp_replace(e.cpf, '[.\\- ]', '', 'g') IN (SELECT cpf FROM user_registry) AS matches_after_cleanup
FROM order_events e
WHERE e.cpf IS NOT NULL AND e.cpf NOT IN (SELECT cpf FROM user_registry)
GROUP BY e.cpf"""

LATE_ARRIVAL_PROFILE_SQL = f"""SELECT CAST(received_at AS DATE) AS arrival_date, count(*) AS rows,
  count({OT}) AS timed_rows,
  count(*) FILTER (WHERE {OT} IS NOT NULL AND received_at > {OT} + INTERVAL 24 HOUR) AS late_rows,
  CAST(max(floor((epoch_us(received_at) - epoch_us({OT})) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM order_events GROUP BY 1"""

CHARGEBACK_ANOMALIES_SQL = f"""SELECT * FROM (
  SELECT order_id, cpf, order_timestamp, chargeback_timestamp, received_at,
    CASE WHEN {CT} IS NULL THEN 'unparseable'
         WHEN {OT} IS NOT NULL AND {CT} < {OT} THEN 'before_order'
         WHEN {CT} > received_at THEN 'after_arrival' END AS reason
  FROM order_events WHERE chargeback_timestamp IS NOT NULL AND chargeback_timestamp <> ''
) WHERE reason IS NOT NULL"""

PRIOR_FIVE_ORDERS_SQL = f"""WITH {CURRENT_VERSION_CTE},
o AS (SELECT order_id, cpf, {OT} AS order_time, {parse_amount('amount')} AS amt
      FROM current_version WHERE cpf IS NOT NULL AND {OT} IS NOT NULL)
SELECT order_id, cpf, order_time,
  CAST(count(*) OVER w AS INTEGER) AS prev_orders,
  CASE WHEN count(amt) OVER w > 0 THEN CAST(sum(amt) OVER w AS DOUBLE) / count(amt) OVER w END AS prev_amount_avg,
  CAST(epoch(order_time) - epoch(lag(order_time) OVER (PARTITION BY cpf ORDER BY order_time, order_id)) AS BIGINT)
    AS seconds_since_prev
FROM o WINDOW w AS (PARTITION BY cpf ORDER BY order_time, order_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)"""

ORDER_VELOCITY_SQL = f"""WITH {CURRENT_VERSION_CTE},
o AS (SELECT order_id, cpf, {OT} AS t, {parse_amount('amount')} AS amt
      FROM current_version WHERE cpf IS NOT NULL AND {OT} IS NOT NULL),
p AS (SELECT a.order_id, a.cpf, a.t AS order_time, b.order_id AS earlier, b.amt, epoch(a.t) - epoch(b.t) AS ago
      FROM o a LEFT JOIN o b ON b.cpf = a.cpf AND b.t BETWEEN a.t - INTERVAL 24 HOUR AND a.t
        AND (b.t < a.t OR b.order_id < a.order_id))
SELECT order_id, cpf, order_time,
  CAST(count(earlier) FILTER (ago <= 600) AS INTEGER) AS orders_10m,
  CAST(coalesce(sum(amt) FILTER (ago <= 600), 0) AS DECIMAL(22,2)) AS amount_10m,
  CAST(count(earlier) FILTER (ago <= 3600) AS INTEGER) AS orders_1h,
  CAST(coalesce(sum(amt) FILTER (ago <= 3600), 0) AS DECIMAL(22,2)) AS amount_1h,
  CAST(count(earlier) AS INTEGER) AS orders_24h,
  CAST(coalesce(sum(amt), 0) AS DECIMAL(22,2)) AS amount_24h
FROM p GROUP BY ALL"""

LOCAL_CALENDAR_SQL = f"""WITH {CURRENT_VERSION_CTE},
o AS (SELECT order_id, timezone('America/Sao_Paulo', {OT}) AS lt FROM current_version WHERE {OT} IS NOT NULL)
SELECT order_id, CAST(lt AS DATE) AS local_date, CAST(hour(lt) AS INTEGER) AS local_hour,
  CAST(isodow(lt) AS INTEGER) AS local_weekday, hour(lt) < 6 AS is_night
FROM o"""

del AMOUNT_SHAPE, TIME_SHAPE

LATE_ROWS_SQL = f"""SELECT order_id, order_timestamp, cpf, chargeback_timestamp, amount, received_at,
  CAST(floor((epoch_us(received_at) - epoch_us({OT})) / 1000000) AS BIGINT) AS delay_seconds
FROM order_events
WHERE {OT} IS NOT NULL AND received_at > {OT} + INTERVAL 72 HOUR"""
