"""barcast: price-series features and forecasts on daily bar tables, on Spark.

Subpackages:
  sources    explicit-schema readers of the raw tables (batch and stream)
  functions  column expressions (cleaning, logs, metric terms)
  operators  DataFrame -> DataFrame building blocks (bars, features, market, models)
  plans      named jobs over a data folder, table storage and the whole studies
  streaming  Structured Streaming jobs over the bar feed

Functions that run in tasks are sent whole, so that executors need no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
