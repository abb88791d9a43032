"""Operators that turn a raw text corpus into training data for language models.

Documents are DataFrames with `doc_id` and `text` columns. Each module contains one operator or shared helpers, and
`queries` applies the operators to a folder of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
