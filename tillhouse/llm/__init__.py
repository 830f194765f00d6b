"""Text corpus preparation for language-model training: extraction, filtering, deduplication and packing.

Every operator takes DataFrames and selects only the columns it needs, so extra input columns never collide
with its internal ones. ``queries`` applies the operators to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
