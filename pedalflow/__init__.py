"""pedalflow: bike-share analytics on Apache Spark.

Trip archives become typed, upserted trip tables, a star schema and gold summary
tables; station status feeds become a station history through Structured
Streaming; dashboards read their figures from lazy Spark DataFrames.

Layout:

* ``functions``  column expressions shared by every job (durations, calendar
  fields, utilization, colours).
* ``sources``    readers for trip archives, feed documents, status messages and
  stored tables.
* ``operators``  pure ``DataFrame -> DataFrame`` transformations.
* ``sinks``      table writes: replace, register, upsert and the monthly loads.
* ``streaming``  Structured Streaming jobs over the message topic.
* ``plans``      runnable jobs: each reads the raw tables of a data folder and
  returns the result DataFrame of one analysis.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    # Ship this package's functions by value to Python workers, so tasks that run
    # Python (archive unzip, route summaries, model feature prep) never depend on
    # the package being installed on the executors.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
