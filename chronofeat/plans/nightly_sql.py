"""DuckDB reference query for ``nightly``."""

from __future__ import annotations

import datetime as dt

from chronofeat.plans.sql_parts import day_number, day_of, midnight, parse_time

RUN_DAY = day_number(dt.date(2024, 7, 1))


def _counts(column: str, day: int) -> list[str]:
    time, received = day_of(parse_time(column)), day_of("CAST(received_at AT TIME ZONE 'UTC' AS TIMESTAMP)")
    return [
        f"CAST(count(*) FILTER (WHERE {received} < {day} AND {time} >= {day - w} AND {time} < {day}) AS INTEGER)" for w in (3, 7, 30)
    ]


NAMES = [f"cpf_{what}__count_over_{w}_days_rolling_windows" for what in ("orders", "chargebacks") for w in (3, 7, 30)]
NOW, BEFORE = (
    _counts("order_timestamp", day) + _counts("chargeback_timestamp", day) for day in (RUN_DAY, RUN_DAY - 1)
)
SERVED_CHANGES_SQL = f"""SELECT cpf, {midnight(str(RUN_DAY))} AS "timestamp", {", ".join(f"{now} AS {name}" for now, name in zip(NOW, NAMES))}
FROM order_events WHERE order_id IS NOT NULL AND cpf IS NOT NULL GROUP BY cpf
HAVING {" OR ".join(f"{now} <> {before}" for now, before in zip(NOW, BEFORE))}"""
