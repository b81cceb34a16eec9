"""aeroframe: air-quality analytics on Apache Spark.

Loads, cleans and summarises time-stamped PM2.5, PM10 and NO2 readings from
monitoring sites.  Every job is a composition of DataFrame operations, so the
same code runs on a laptop session and on a large cluster.

Sub-packages:

* ``sources``   -- readers and writers: Parquet, raw CSV exports, SQLite files,
  mixed folders, incremental file ingest.
* ``functions`` -- column expressions: week starts, strict text parsing,
  display labels.
* ``operators`` -- DataFrame-to-DataFrame building blocks: selection, weekly
  and overall statistics, thresholds and status bands, rollups, feed handling,
  data-quality reports.
* ``plans``     -- the named jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming jobs over the live reading feed and
  landing folders of raw files.
"""

from aeroframe.schema import POLLUTANTS

__all__ = ["POLLUTANTS"]
