"""Column expressions shared by every job."""

from chronofeat.functions.parsing import (
    day_number,
    day_start,
    date_of_day,
    is_plain_amount,
    parse_amount,
    parse_utc_timestamp,
)
from chronofeat.functions.naming import rolling_feature_name

__all__ = [
    "day_number",
    "day_start",
    "date_of_day",
    "is_plain_amount",
    "parse_amount",
    "parse_utc_timestamp",
    "rolling_feature_name",
]
