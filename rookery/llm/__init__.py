"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with an integer `doc_id` and a string `text`. `README.md` in this
directory describes each one. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
