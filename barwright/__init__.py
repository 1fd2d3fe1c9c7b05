"""Stock price analytics on Spark: medallion layers, indicators, reports, models and streaming."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few NumPy helpers that run inside tasks are serialised with the task
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
