"""Explore and predict property sale prices with Spark."""

import sys

from pyspark import cloudpickle

# Serialize the NumPy helpers with their tasks so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
