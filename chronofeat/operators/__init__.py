"""DataFrame -> DataFrame operators."""
from chronofeat.operators.compaction import compact_history, keep_changes
from chronofeat.operators.latest import latest_per_key, resolve_state_ties, state_as_of
from chronofeat.operators.rolling import (
    RollingAggregate,
    daily_partials,
    feature_names,
    rolling_history,
    rolling_values_at,
)

__all__ = [
    "compact_history",
    "keep_changes",
    "latest_per_key",
    "resolve_state_ties",
    "state_as_of",
    "RollingAggregate",
    "daily_partials",
    "feature_names",
    "rolling_history",
    "rolling_values_at",
]
