"""Executor-side kernels that the corpus operators run on partitioned rows.

This package is pickled by value and shipped with each task, so executors do not need the library
installed. For that reason it must not import from the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
