"""Operators that prepare a text corpus for training a language model.

Document tables have an integer ``doc_id`` column and a ``text`` column, and may have additional columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value to ship its code with each task, so executors only need NumPy, PyArrow and xxhash.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
