"""Order-stream processing and analytics for a café chain, on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle the few Arrow functions that run in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
