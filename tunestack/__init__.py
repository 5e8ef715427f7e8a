"""tunestack: music-marketplace sales analytics on Spark.

The package ingests nested sales feeds (batch or streaming), enriches them with
tags and titles parsed from product pages, cleans artist, title and genre text,
loads an append-only snowflake warehouse in a replay-safe way, and computes the
daily report and the dashboard's profiles on that warehouse.

Layout:

* ``functions``  -- column expressions (text cleaning, money, formatting, HTML helper)
* ``sources``    -- readers and writers: feed, pages, side tables, the warehouse store
* ``operators``  -- DataFrame -> DataFrame operators (extract, clean, views, report, ...)
* ``streaming``  -- Structured Streaming jobs (ingest, daily metrics, heavy hitters)
* ``plans``      -- end-to-end jobs taking ``(spark, data_dir)``: what a scheduler runs
"""

__version__ = "0.1.0"
