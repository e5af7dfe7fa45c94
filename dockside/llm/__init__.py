"""Prepare text corpora for language model training.

Operators take DataFrames with `doc_id` and `text` columns. Operators that add columns preserve the
existing ones, overwriting any with the same name as a new column.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
