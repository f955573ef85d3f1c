"""DuckDB reference queries for decline rules, erasure and home-state features."""

from __future__ import annotations

from chronofeat.plans.feature_jobs_sql import END_DAY
from chronofeat.plans.sql_parts import CURRENT_VERSION_CTE, date_of, day_of, midnight, parse_amount, parse_time
from chronofeat.plans.training_sql import TRAINING_SET_FROM_RAW_DIRECT_SQL

COUNTS = [f"cpf_{what}__count_over_{w}_days_rolling_windows" for what in ("orders", "chargebacks") for w in (3, 7, 30)]

DECLINE_RULES_SQL = f"""WITH rows AS ({TRAINING_SET_FROM_RAW_DIRECT_SQL}),
long AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, {c} AS v, chargeback_timestamp IS NOT NULL AS bad FROM rows" for c in COUNTS)}),
rules AS (SELECT DISTINCT feature, v AS threshold FROM long WHERE v >= 1)
SELECT feature, threshold, count(*) FILTER (WHERE v >= threshold) AS declined,
  count(*) FILTER (WHERE v >= threshold AND bad) AS declined_chargebacks,
  count(*) FILTER (WHERE v < threshold) / count(*) AS approval_rate,
  CASE WHEN count(*) FILTER (WHERE bad) > 0
    THEN count(*) FILTER (WHERE v >= threshold AND bad) / count(*) FILTER (WHERE bad) END AS avoided_rate
FROM rules JOIN long USING (feature) GROUP BY feature, threshold"""


def _erased(table: str) -> str:
    return f"""SELECT u.user_id, '{table}' AS table_name,
  (SELECT count(*) FROM {table} t WHERE translate(t.cpf, '.- ', '') = translate(u.cpf, '.- ', '')) AS erased_rows
FROM user_registry u WHERE lower(trim(u.status)) = 'closed'"""


ERASED_ROWS_SQL = " UNION ALL ".join(
    map(_erased, ("order_events", "order_count_history", "chargeback_count_history", "online_order_counts"))
)


def _state_window(w: int) -> str:
    over = f"over_{w}_days_rolling_windows"
    return f"""CAST(count(o.d) FILTER (WHERE o.d >= g.t - {w}) AS INTEGER) AS state_orders__count_{over},
  CAST(count(DISTINCT o.cpf) FILTER (WHERE o.d >= g.t - {w}) AS INTEGER) AS state_users__count_distinct_{over},
  CAST(COALESCE(sum(o.amount) FILTER (WHERE o.d >= g.t - {w}), 0) AS DECIMAL(22,2)) AS state_amount__sum_{over},
  (SELECT CAST(count(*) AS INTEGER) FROM orders c WHERE c.home_state = g.home_state AND c.c >= g.t - {w} AND c.c < g.t)
    AS state_chargebacks__count_{over}"""


def _state_names(w: int) -> list[str]:
    over = f"over_{w}_days_rolling_windows"
    return [f"state_{what}_{over}" for what in ("orders__count", "users__count_distinct", "amount__sum", "chargebacks__count")]


def _state_columns(w: int) -> str:
    orders, *_, chargebacks = names = _state_names(w)
    return ", ".join([*names, f"CASE WHEN {orders} > 0 THEN {chargebacks} / {orders} END AS chargeback_share_{w}d"])


CHANGED = " OR ".join(f"{name} IS DISTINCT FROM lag({name}) OVER by_day" for w in (7, 30) for name in _state_names(w))

HOME_STATE_RISK_SQL = f"""WITH {CURRENT_VERSION_CTE},
users AS (
  SELECT cpf, home_state FROM user_registry WHERE cpf IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cpf ORDER BY updated_at DESC, user_id DESC, home_state DESC NULLS LAST) = 1
),
orders AS (
  SELECT COALESCE(u.home_state, 'unknown') AS home_state, v.cpf, {day_of(parse_time('order_timestamp'))} AS d,
    {day_of(parse_time('chargeback_timestamp'))} AS c, {parse_amount('amount')} AS amount
  FROM current_version v LEFT JOIN users u USING (cpf)
  WHERE v.cpf IS NOT NULL AND {parse_time('order_timestamp')} IS NOT NULL
),
grid AS (
  SELECT home_state, unnest(range((SELECT min(d) FROM orders), {END_DAY} + 1)) AS t FROM (SELECT DISTINCT home_state FROM orders)
),
vals AS (
  SELECT g.home_state, g.t, {_state_window(7)}, {_state_window(30)}
  FROM grid g LEFT JOIN orders o ON o.home_state = g.home_state AND o.d >= g.t - 30 AND o.d < g.t
  GROUP BY g.home_state, g.t
)
SELECT home_state, {midnight('t')} AS "timestamp", {_state_columns(7)}, {_state_columns(30)},
  year({date_of('t')}) AS year, month({date_of('t')}) AS month, day({date_of('t')}) AS day
FROM vals
WINDOW by_day AS (PARTITION BY home_state ORDER BY t)
QUALIFY lag(t) OVER by_day IS NULL OR {CHANGED}"""
