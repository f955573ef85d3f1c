"""Numbered versions of a table or a model, side by side in one folder.

A version is written once and never changed, so readers of an older one are not
disturbed, and a write that was cut off is passed over.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from chronofeat.session import folder_exists


def numbers(spark: SparkSession, root: str, prefix: str = "version=") -> list[int]:
    """Numbers of the folders in ``root`` that are named ``prefix`` and a number, in ascending order."""
    if not folder_exists(spark, root):
        return []
    place = spark._jvm.org.apache.hadoop.fs.Path(root)
    found = place.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(place)
    names = [entry.getPath().getName() for entry in found]
    return sorted(int(name.removeprefix(prefix)) for name in names if name.startswith(prefix))


def new_version(spark: SparkSession, root: str) -> str:
    """Folder for the version after all others, finished or not."""
    return f"{root}/version={max(numbers(spark, root), default=0) + 1}"


def newest_version(spark: SparkSession, root: str, finished: str = "_SUCCESS") -> str | None:
    """Folder of the newest version that holds the file ``finished``, or None."""
    folders = [f"{root}/version={number}" for number in reversed(numbers(spark, root))]
    return next((folder for folder in folders if folder_exists(spark, f"{folder}/{finished}")), None)
