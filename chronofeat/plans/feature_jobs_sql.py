"""DuckDB reference queries for the feature-set entry points in ``feature_jobs``
and the daily runs in ``store_runs`` (default parameters of those functions)."""

from __future__ import annotations

import datetime as dt

from chronofeat.plans.sql_parts import (
    AMOUNT_SHAPE,
    CHARGEBACK_COUNT,
    CURRENT_VERSION_CTE,
    ORDER_COUNT,
    chargeback_events_sql,
    day_number,
    order_events_sql,
    parse_amount,
    parse_time,
    rolling_history_sql,
)

END_DAY = day_number(dt.date(2025, 1, 31))
DAILY_RUN_DAY = day_number(dt.date(2024, 7, 1))
WINDOWS = (3, 7, 30)

USER_ORDERS_HISTORY_SQL = rolling_history_sql(order_events_sql(), ORDER_COUNT, WINDOWS, None, END_DAY)

USER_CHARGEBACKS_HISTORY_SQL = rolling_history_sql(
    chargeback_events_sql(), CHARGEBACK_COUNT, WINDOWS, None, END_DAY
)

USER_ORDER_COUNTS_1_14_90_SQL = rolling_history_sql(
    order_events_sql(), ORDER_COUNT, (1, 14, 90), None, END_DAY, with_partitions=False
)

USER_ORDER_AMOUNT_STATS_SQL = rolling_history_sql(
    f"SELECT cpf, {parse_time('order_timestamp')} AS t, {parse_amount('amount')} AS amount "
    f"FROM order_events WHERE order_id IS NOT NULL AND cpf IS NOT NULL "
    f"AND regexp_full_match(amount, '{AMOUNT_SHAPE}') AND TRY_CAST(amount AS DECIMAL(12,2)) IS NOT NULL",
    [
        ("cpf_amount", "sum", "amount", "DECIMAL(22,2)"),
        ("cpf_amount", "min", "amount", "DECIMAL(12,2)"),
        ("cpf_amount", "max", "amount", "DECIMAL(12,2)"),
        ("cpf_amount", "avg", "amount", "DOUBLE"),
    ],
    WINDOWS,
    None,
    END_DAY,
    with_partitions=False,
)

USER_ORDERS_DEDUPLICATED_SQL = rolling_history_sql(
    f"WITH {CURRENT_VERSION_CTE} {order_events_sql('current_version')}", ORDER_COUNT, WINDOWS, None, END_DAY
)

USER_CHARGEBACKS_DEDUPLICATED_SQL = rolling_history_sql(
    f"WITH {CURRENT_VERSION_CTE} {chargeback_events_sql('current_version')}",
    CHARGEBACK_COUNT,
    WINDOWS,
    None,
    END_DAY,
)

USER_ORDERS_REGISTRY_ANCHORS_SQL = rolling_history_sql(
    order_events_sql(), ORDER_COUNT, WINDOWS, None, END_DAY, extra_keys_sql="SELECT cpf FROM user_registry"
)

USER_ORDERS_DAILY_RUN_SQL = rolling_history_sql(
    order_events_sql(), ORDER_COUNT, WINDOWS, DAILY_RUN_DAY, DAILY_RUN_DAY
)

USER_CHARGEBACKS_DAILY_RUN_SQL = rolling_history_sql(
    chargeback_events_sql(), CHARGEBACK_COUNT, WINDOWS, DAILY_RUN_DAY, DAILY_RUN_DAY
)
