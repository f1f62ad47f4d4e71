"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. Operators preserve the input columns and
append their own; an input column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
