"""NumPy and Arrow kernels for the corpus operators, run on batches within Spark partitions.

This code is pickled by value with each task, so executors do not need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
