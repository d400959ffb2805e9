"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this package. ``queries`` applies each operator to the
tables in a data folder.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
