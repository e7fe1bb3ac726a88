"""eventide: event-stream analytics on Spark.

Every job is a function from Spark DataFrames to a DataFrame, built on Spark SQL,
Structured Streaming and MLlib. The packages are:

- ``sources``: typed table loaders, file readers, stream readers and sinks.
- ``functions``: column-expression helpers (tokenising, binary codecs, JSON, IPv4).
- ``operators``: reusable relational operators (keyed prefix scans, windows,
  interval joins, pattern matching, keyed folds).
- ``plans``: the jobs themselves, one function ``(spark, base) -> DataFrame`` per
  job, where ``base`` is the folder holding the input tables.
- ``streaming``: the streaming forms of the jobs (checkpointed, restartable).
"""

__all__ = ["session"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside Python workers (grouped pandas folds) are shipped by value,
# so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
