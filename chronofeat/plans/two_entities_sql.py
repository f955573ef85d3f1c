"""DuckDB reference query for ``two_entities``."""

from __future__ import annotations

from chronofeat.plans.feature_jobs_sql import USER_ORDER_AMOUNT_STATS_SQL
from chronofeat.plans.risk_sql import HOME_STATE_RISK_SQL
from chronofeat.plans.sql_parts import CURRENT_VERSION_CTE, parse_time, resolved_states_cte, utc

COUNTS = {alias: [f"{feature}__count_over_{days}_days_rolling_windows" for days in (3, 7, 30)] for alias, feature in (("os", "cpf_orders"), ("cs", "cpf_chargebacks"))}


def _recent(alias: str, column: str) -> str:
    return f'CASE WHEN {alias}."timestamp" >= o.t - INTERVAL 720 HOURS THEN {alias}."{column}" END'


def _counts(alias: str) -> str:
    zero = f'{alias}."timestamp" IS NULL OR {alias}."timestamp" < o.t - INTERVAL 720 HOURS'
    if alias == "cs":
        return ", ".join(f"CAST(COALESCE({_recent(alias, c)}, 0) AS INTEGER) AS {c}" for c in COUNTS[alias])
    return ", ".join(f"CASE WHEN {zero} THEN 0 ELSE {alias}.{c} END AS {c}" for c in COUNTS[alias])


TWO_ENTITY_TRAINING_SET_SQL = f"""WITH {CURRENT_VERSION_CTE},
users AS (
  SELECT cpf, home_state FROM user_registry WHERE cpf IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cpf ORDER BY updated_at DESC, user_id DESC, home_state DESC NULLS LAST) = 1
),
o AS (
  SELECT v.order_id, {utc(parse_time('v.order_timestamp'))} AS t, {utc(parse_time('v.chargeback_timestamp'))} AS cb, v.cpf,
    COALESCE(u.home_state, 'unknown') AS home_state
  FROM current_version v LEFT JOIN users u ON u.cpf = v.cpf
  WHERE v.cpf IS NOT NULL AND {parse_time('v.order_timestamp')} IS NOT NULL
),
{resolved_states_cte("os", "order_count_history", "cpf_orders")},
{resolved_states_cte("cs", "chargeback_count_history", "cpf_chargebacks")},
am AS ({USER_ORDER_AMOUNT_STATS_SQL}), hs AS ({HOME_STATE_RISK_SQL})
SELECT o.order_id, o.t AS "timestamp", o.cb AS chargeback_timestamp, o.cpf, o.home_state,
  {_recent('os', 'timestamp')} AS order_state_timestamp, {_counts('os')},
  {_recent('cs', 'timestamp')} AS chargeback_state_timestamp, {_counts('cs')},
  am.cpf_amount__sum_over_30_days_rolling_windows, am.cpf_amount__avg_over_30_days_rolling_windows,
  hs.state_orders__count_over_30_days_rolling_windows, hs.chargeback_share_30d
FROM o
ASOF LEFT JOIN os ON o.cpf = os.cpf AND o.t >= os."timestamp"
ASOF LEFT JOIN cs ON o.cpf = cs.cpf AND o.t >= cs."timestamp"
ASOF LEFT JOIN am ON o.cpf = am.cpf AND o.t >= am."timestamp"
ASOF LEFT JOIN hs ON o.home_state = hs.home_state AND o.t >= hs."timestamp\""""
