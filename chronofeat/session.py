"""Session settings every job relies on, and where jobs keep their files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

UTC_SETTINGS = {
    # All event times and day boundaries are UTC.
    "spark.sql.session.timeZone": "UTC",
}


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (day boundaries are UTC midnights)."""
    for key, value in UTC_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Jobs
    never fall back to a machine-local folder: the caller sets the folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running jobs that write intermediate tables"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the shared root for one run's output."""
    return f"{shared_root(spark)}/chronofeat/{label}-{uuid.uuid4().hex[:12]}"


def settled(rows: DataFrame, label: str) -> DataFrame:
    """Rows written to shared storage and read back: they stay the same while the tables they came from are rewritten."""
    folder = fresh_folder(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def lasting_folder(spark: SparkSession, name: str) -> str:
    """A folder under the shared root that later runs find again by its name."""
    return f"{shared_root(spark)}/chronofeat/{name}"


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder or file exists in the storage that its address names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)
