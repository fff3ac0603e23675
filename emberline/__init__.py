"""Keyed analytics on sensor readings and text feeds, for Spark batch tables and streams."""

import sys

from pyspark import cloudpickle

# Pickle the helpers that run in Python workers by value, so the package does not need to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
