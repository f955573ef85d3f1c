"""chronofeat: time-aware feature engineering on Spark.

The package turns raw event tables into point-in-time-correct features:

* ``operators``  -- DataFrame -> DataFrame building blocks (sparse rolling
  aggregation, change-only compaction, skew-safe as-of join, latest state per
  key, zero fill, declared projection, approximate sketches).
* ``sources``    -- typed readers for the raw order export and stored histories.
* ``sinks``      -- day-partitioned history writer, online views and tables,
  dataset CSV export.
* ``functions``  -- column expressions (strict time and amount parsing, day
  arithmetic, feature naming, local calendar parts).
* ``plans``      -- end-to-end jobs: feature sets, store maintenance runs,
  training sets, serving snapshots, data-quality reports, model training.
* ``streaming``  -- Structured Streaming versions of the ingest, upsert and
  feature jobs.
"""

__version__ = "0.1.0"
