"""Nearest-neighbour outlier detection for Spark tables and streams."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value, so executors only need NumPy and PyArrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
