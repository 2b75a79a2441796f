"""Operators that prepare a large text corpus for language-model training.

Nothing else in the library imports this subpackage, so it can be left out of a deployment.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
