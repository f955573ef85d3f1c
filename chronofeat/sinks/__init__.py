"""Writers: day-partitioned histories, online views and tables, dataset exports."""

from chronofeat.sinks.history_writer import write_history, write_history_version
from chronofeat.sinks.online import publish_online_view, ONLINE_VIEW_PREFIX

__all__ = [
    "write_history",
    "write_history_version",
    "publish_online_view",
    "ONLINE_VIEW_PREFIX",
]
