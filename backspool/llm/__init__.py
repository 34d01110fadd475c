"""Operators that turn a web crawl into training data for language models.

Each operator takes and returns DataFrames; :mod:`backspool.llm.jobs` applies them to a directory of
tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
