"""Clean, profile, rebalance and evaluate class-imbalanced tables on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value, so executors need NumPy and Arrow but do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
