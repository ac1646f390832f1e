"""Operators that prepare training data for language models. Nothing else in the library depends on them."""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
