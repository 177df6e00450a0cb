"""Consolidate hardware system-test results with Spark.

Collects CSV result attachments from tracker tickets, labels each result
file with its system, firmware version and test kind, merges files whose
columns differ, and writes per-system raw tables, pivot summaries and
audit tables -- all as DataFrame jobs.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# The few functions that run in Python workers (file parsing and landing)
# are shipped by value, so executors need only pyspark and pyarrow, not an
# installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
