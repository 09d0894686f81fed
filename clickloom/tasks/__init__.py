"""All executor-side Python code. It operates on Arrow batches that Spark has partitioned.

This code is pickled by value with each task, so executors do not need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
