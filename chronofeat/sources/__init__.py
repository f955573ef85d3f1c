"""Typed readers for the raw order export and the stored feature histories."""

from chronofeat.sources.order_events import (
    ORDER_EVENTS_SCHEMA,
    chargeback_events,
    order_events_typed,
    order_placed_events,
    read_order_events,
)
from chronofeat.sources.history import read_history, read_history_range

__all__ = [
    "ORDER_EVENTS_SCHEMA",
    "chargeback_events",
    "order_events_typed",
    "order_placed_events",
    "read_order_events",
    "read_history",
    "read_history_range",
]
