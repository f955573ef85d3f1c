"""States of all users at chosen days, so that a past state need not be searched for in the whole history.

A snapshot holds every user's newest state through the end of a day. It is made
from the snapshot before it and the days since, and a state at any time is read
from the last snapshot before that time and the days after it. Both therefore read
as much as there are users and changes between snapshots, however long the history is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofeat.plans.states import online_view
from chronofeat.sinks.versions import new_version, newest_version, numbers
from chronofeat.sources.history import partition_range_filter


def _number(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def last_snapshot(spark: SparkSession, root: str, before: dt.date) -> tuple[dt.date, str] | None:
    """Day and folder of the newest finished snapshot of a day before ``before``."""
    for number in reversed(numbers(spark, root, "through=")):
        folder = newest_version(spark, f"{root}/through={number}") if number < _number(before) else None
        if folder:
            return dt.date(number // 10000, number // 100 % 100, number % 100), folder
    return None


def _rows_to(history: DataFrame, counts: list[str], root: str, day: dt.date) -> DataFrame:
    """Rows that hold every user's newest state through ``day``: a snapshot and the days after it."""
    columns = ["cpf", "timestamp", *counts]
    found = last_snapshot(history.sparkSession, root, day)
    start = found[0] + dt.timedelta(days=1) if found else dt.date(1, 1, 1)
    since = history.where(partition_range_filter(start, day)).select(*columns)
    return since.unionByName(history.sparkSession.read.parquet(found[1]).select(*columns)) if found else since


def take_snapshot(history: DataFrame, counts: list[str], root: str, day: dt.date) -> None:
    """Store every user's newest state through the end of ``day`` under ``root``.

    ``history`` has the columns ``year``, ``month`` and ``day`` of its timestamps.
    After stored days were run again, take the snapshots from the first of them on
    once more, oldest first; the newer copy of a snapshot is the one that is read.
    """
    online_view(_rows_to(history, counts, root, day), counts).write.parquet(
        new_version(history.sparkSession, f"{root}/through={_number(day)}")
    )


def state_from_snapshots(history: DataFrame, counts: list[str], root: str, as_of: dt.datetime) -> DataFrame:
    """Each user's state in force at ``as_of``: the newest row with a timestamp not after it.

    Of different rows with the same timestamp, the one with larger counts over the
    longest window is taken. Without a snapshot before ``as_of`` the history is read from its start.
    """
    rows = _rows_to(history, counts, root, as_of.date())
    return online_view(rows.where(F.col("timestamp") <= F.lit(as_of)), counts)
