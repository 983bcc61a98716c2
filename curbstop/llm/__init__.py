"""Operators that turn a raw text corpus into training data. See README.md in this folder.

A document operator takes a DataFrame with `doc_id` and `text` and adds result columns, preserving all rows and other
columns. An input column with the same name as a result column is overwritten; no other names are reserved.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy, pyarrow and xxhash installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
