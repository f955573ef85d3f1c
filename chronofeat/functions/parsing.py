"""Strict parsing of the text columns of the raw export, and UTC day arithmetic.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and is evaluated on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted time layout: 'yyyy-MM-dd HH:mm:ss', read as UTC.
TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# A plain amount: optional '-', digits, optional '.' with one or two digits.
AMOUNT_SHAPE = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
AMOUNT_TYPE = "decimal(12,2)"

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_timestamp(c: Column | str) -> Column:
    """Text -> timestamp for 'yyyy-MM-dd HH:mm:ss' in UTC; anything else -> NULL.

    The shape check rejects padded, shortened or fractional variants; the
    strict parser rejects impossible calendar values (month 13, 30 February).
    Requires a UTC session (see ``chronofeat.session.ensure_utc``).
    """
    c = _col(c)
    return F.when(
        c.rlike(TIMESTAMP_SHAPE), F.try_to_timestamp(c, F.lit(TIMESTAMP_PATTERN))
    )


def is_plain_amount(c: Column | str) -> Column:
    """True when the text is a plain decimal amount that fits decimal(12,2)."""
    c = _col(c)
    return c.rlike(AMOUNT_SHAPE) & c.try_cast(AMOUNT_TYPE).isNotNull()


def parse_amount(c: Column | str) -> Column:
    """Text -> decimal(12,2) for plain amounts; anything else -> NULL."""
    c = _col(c)
    return F.when(is_plain_amount(c), c.try_cast(AMOUNT_TYPE))


def day_number(ts: Column | str) -> Column:
    """Whole UTC days since 1970-01-01 of a timestamp (independent of session zone)."""
    return F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int")


def day_start(day: Column | str) -> Column:
    """UTC midnight of a day number, as a timestamp."""
    return F.timestamp_seconds(_col(day).cast("long") * SECONDS_PER_DAY)


def date_of_day(day: Column | str) -> Column:
    """Calendar date of a day number."""
    return F.date_from_unix_date(_col(day))
