"""Operators that prepare a text corpus for training a language model.

Most take *documents*: a DataFrame with an integer `doc_id` and a `text` column. Other columns are
not read, so they cannot cause name collisions. Rows with a null `doc_id` cannot be referenced and
are dropped. Each operator documents how it handles null texts, duplicate rows and empty tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
