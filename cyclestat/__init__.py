"""cyclestat: hourly bike-demand analytics on Spark.

The library turns raw hourly station feeds into validated readings, profiles
them, derives model features, splits them without leakage, fits and compares
regression models and ensembles, and clusters stations. Every job is a
DataFrame -> DataFrame function or a ``pyspark.ml`` stage, so the work runs on
the executors and scales with the cluster.

Layout:

* ``sources``   -- reading and validating the raw tables, writing results.
* ``functions`` -- Column-level helpers (dates, weather presets, safe maths).
* ``operators`` -- generic table operators (profiles, cohorts, windows, splits,
  scaling, selection, metrics, models, clustering).
* ``plans``     -- named analyses over the bike tables, each a function of
  ``(spark, root)`` where ``root`` is the folder holding the Parquet tables.
* ``streaming`` -- the incremental readings job.
"""

__version__ = "0.1.0"
