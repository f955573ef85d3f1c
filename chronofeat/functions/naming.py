"""Generated names of rolling-window features."""

from __future__ import annotations


def rolling_feature_name(feature: str, function: str, days: int) -> str:
    """Name of one rolling aggregate, e.g. ``cpf_orders__count_over_3_days_rolling_windows``."""
    return f"{feature}__{function}_over_{days}_days_rolling_windows"
