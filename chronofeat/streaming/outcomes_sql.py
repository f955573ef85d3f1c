"""DuckDB reference query for ``outcomes``: the whole feed at once."""

from __future__ import annotations

from chronofeat.plans.sql_parts import parse_time, utc

ORDER_OUTCOMES_SQL = f"""WITH feed AS (
  SELECT order_id, received_at, {utc(parse_time('chargeback_timestamp'))} AS back FROM order_events
),
orders AS (SELECT order_id, min(received_at) AS first_received_at FROM feed WHERE order_id IS NOT NULL GROUP BY order_id),
backs AS (
  SELECT o.order_id, min(struct_pack(at := f.received_at, back := f.back)) AS b FROM orders o JOIN feed f USING (order_id)
  WHERE f.back IS NOT NULL AND f.received_at <= o.first_received_at + INTERVAL 2160 HOURS GROUP BY o.order_id
)
SELECT order_id, first_received_at, b IS NOT NULL AS charged_back, b.back AS chargeback_timestamp,
  coalesce(b.at, first_received_at + INTERVAL 2160 HOURS) AS decided_at
FROM orders LEFT JOIN backs USING (order_id)
WHERE b IS NOT NULL OR first_received_at + INTERVAL 2160 HOURS < (SELECT max(received_at) FROM order_events)"""
