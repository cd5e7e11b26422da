"""NumPy kernels that run inside Spark tasks on already partitioned data.

This package is pickled by value with each task, so executors do not need the library installed.
For that reason it must not import from the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
