"""Readers that parse raw files and logs into typed DataFrames."""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
