"""Load the order export's CSV files into the raw order table, each file once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofeat.session import folder_exists, fresh_folder
from chronofeat.sources.order_events import ORDER_EVENTS_SCHEMA, TEXT_COLUMNS

DAY = "export_date"
#: Fields may hold line breaks and quotes (doubled); outer space counts; a header must name the declared columns.
CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "multiLine": True,
    "lineSep": "\n",
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}
FILE_STATE = ["path", "length", "modificationTime"]


def load_csv_exports(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """Bring the table up to date with the files under ``landing`` and return it.

    Files lie in one folder per day, ``export_date=<day>``. Days with a file
    that is new, or has another size or time than when it was loaded, are read
    anew and replace those days in the table; other days are not read. Loading
    in any order, or again, gives the same table. Empty fields become NULL, all
    other text is kept as it is.

    A file whose header differs from the declared columns fails the load before
    the table changes. Loaded files are noted beside the table, at
    ``<table>-files``, once their rows are in it; a load that was cut off is
    made up for by the next.
    """
    log = f"{table}-files"
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(landing).select(DAY, *FILE_STATE)
    if folder_exists(spark, log):
        newest = spark.read.parquet(log).groupBy("path").agg(F.max(F.struct("modificationTime", "length")).alias("state"))
        files = files.join(newest.select("path", "state.*"), FILE_STATE, "left_anti")
    noted = fresh_folder(spark, "csv-files")
    files.write.parquet(noted)
    files = spark.read.parquet(noted)
    days = [row[0] for row in files.select(DAY).distinct().orderBy(DAY).collect()]  # one row for each day
    if not days:
        return spark.read.parquet(table)

    folders = [f"{landing.rstrip('/')}/{DAY}={day}" for day in days]
    delivered = spark.read.schema(ORDER_EVENTS_SCHEMA).options(basePath=landing, **CSV_OPTIONS).csv(folders)
    staged = fresh_folder(spark, "csv-rows")
    delivered.withColumns({name: F.nullif(name, F.lit("")) for name in TEXT_COLUMNS}).write.parquet(staged)
    rows = spark.read.parquet(staged)
    (
        rows.repartitionByRange(DAY, "received_at")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY)
        .parquet(table)
    )
    filled = {row[0] for row in rows.select(DAY).distinct().collect()}
    nothing = spark.createDataFrame([], rows.drop(DAY).schema)
    for day in days:
        if day not in filled:  # the day's new files hold no rows
            nothing.write.mode("overwrite").parquet(f"{table}/{DAY}={day}")
    files.drop(DAY).write.mode("append").parquet(log)
    return spark.read.parquet(table)
