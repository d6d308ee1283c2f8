"""Batch and streaming analytics for a movie catalogue and its ratings, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Serialize the NumPy kernels by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
