"""Operators for preparing text corpora for language-model training.

Each module holds one operator over a DataFrame of documents, and a query of (spark, tables
folder) that applies it to the whole ``documents`` table. Nothing else in the library imports
this package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value, which then need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
