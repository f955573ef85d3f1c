"""DuckDB reference queries for ``training_audits`` and ``faded_activity``, by pairing what each row is compared with."""

from __future__ import annotations

from chronofeat.plans.sql_parts import CURRENT_VERSION_CTE, day_of, parse_amount, parse_time, utc
from chronofeat.plans.training_sql import C3, C7, C30, O3, O7, O30, TRAINING_SET_FROM_RAW_DIRECT_SQL

COUNTS = [O3, O7, O30, C3, C7, C30]
MONTH = "CAST(date_trunc('month', \"timestamp\" AT TIME ZONE 'UTC') AS DATE)"

FEATURE_DRIFT_SQL = f"""WITH rows AS ({TRAINING_SET_FROM_RAW_DIRECT_SQL}),
long AS ({" UNION ALL ".join(f"SELECT {MONTH} AS m, '{c}' AS feature, {c} AS v FROM rows" for c in COUNTS)}),
months AS (SELECT DISTINCT m AS order_month, feature FROM long),
counted AS (SELECT m, feature, v, count(*) AS n FROM long GROUP BY ALL),
grid AS (SELECT DISTINCT k.order_month, k.feature, c.v FROM months k JOIN counted c ON c.feature = k.feature AND c.m <= k.order_month),
shares AS (
  SELECT g.order_month, g.feature, g.v, sum(c.n) FILTER (WHERE c.m = g.order_month AND c.v <= g.v) AS own,
    sum(c.n) FILTER (WHERE c.m < g.order_month AND c.v <= g.v) AS earlier
  FROM grid g JOIN counted c ON c.feature = g.feature AND c.m <= g.order_month GROUP BY ALL
),
totals AS (
  SELECT k.order_month, k.feature, sum(n) FILTER (WHERE c.m = k.order_month) AS orders, sum(n) FILTER (WHERE c.m < k.order_month) AS earlier_orders,
    sum(n * v) FILTER (WHERE c.m = k.order_month) AS own, sum(n * v) FILTER (WHERE c.m < k.order_month) AS earlier
  FROM months k JOIN counted c ON c.feature = k.feature AND c.m <= k.order_month GROUP BY ALL
)
SELECT t.order_month, t.feature, CAST(orders AS BIGINT) AS orders, CAST(earlier_orders AS BIGINT) AS earlier_orders,
  max(abs(coalesce(s.own, 0) / orders - coalesce(s.earlier, 0) / earlier_orders)) AS distance,
  t.own / orders - t.earlier / earlier_orders AS mean_change
FROM totals t JOIN shares s ON s.order_month = t.order_month AND s.feature = t.feature WHERE earlier_orders > 0
GROUP BY t.order_month, t.feature, orders, earlier_orders, t.own, t.earlier"""


def _missing(column: str, days: int) -> str:
    d, r = day_of(parse_time(column)), day_of("CAST(received_at AT TIME ZONE 'UTC' AS TIMESTAMP)")
    events = f"SELECT cpf, {d} AS d, {r} AS r FROM order_events WHERE order_id IS NOT NULL AND {parse_time(column)} IS NOT NULL"
    return f"SELECT o.id, count(e.d) AS n FROM o LEFT JOIN ({events}) e ON e.cpf = o.cpf AND e.d < o.p AND e.d >= o.p - {days} AND e.r >= o.p GROUP BY o.id"


_PARTS = " UNION ALL ".join(
    f"SELECT o.m, '{name}' AS feature, x.n FROM o JOIN ({_missing(column, days)}) x USING (id)"
    for names, column in (((O3, O7, O30), "order_timestamp"), ((C3, C7, C30), "chargeback_timestamp"))
    for name, days in zip(names, (3, 7, 30), strict=True)
)
SERVING_SKEW_SQL = f"""WITH {CURRENT_VERSION_CTE},
o AS (
  SELECT order_id AS id, cpf, {day_of(parse_time('order_timestamp'))} AS p, CAST(date_trunc('month', {parse_time('order_timestamp')}) AS DATE) AS m
  FROM current_version WHERE cpf IS NOT NULL AND {parse_time('order_timestamp')} IS NOT NULL
)
SELECT m AS order_month, feature, count(*) AS orders, count(*) FILTER (WHERE n > 0) AS differing, CAST(sum(n) AS BIGINT) AS missing_events
FROM ({_PARTS}) GROUP BY m, feature"""


def _faded(days: int) -> str:
    def weight(time: str) -> str:
        return f"pow(0.5, (epoch(o.t) - epoch({time})) / {days * 86400}.0)"

    return f"""coalesce(sum({weight('e.t')}), 0) AS decayed_orders_{days}d,
  coalesce(sum({weight('e.t')} * CAST(e.amount AS DOUBLE)) FILTER (WHERE e.amount > 0), 0) AS decayed_amount_{days}d,
  coalesce(sum({weight('e.c')}) FILTER (WHERE e.c < o.t), 0) AS decayed_chargebacks_{days}d"""


FADED_ACTIVITY_SQL = f"""WITH {CURRENT_VERSION_CTE},
o AS (
  SELECT order_id, cpf, {parse_time('order_timestamp')} AS t, {parse_time('chargeback_timestamp')} AS c, {parse_amount('amount')} AS amount
  FROM current_version WHERE cpf IS NOT NULL AND {parse_time('order_timestamp')} IS NOT NULL
)
SELECT o.order_id, o.cpf, {utc('o.t')} AS order_time, {_faded(7)}, {_faded(30)}
FROM o LEFT JOIN o e ON e.cpf = o.cpf AND (e.t, e.order_id) < (o.t, o.order_id) GROUP BY o.order_id, o.cpf, o.t"""
