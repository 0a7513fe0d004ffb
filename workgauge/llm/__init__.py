"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with an integer `doc_id` and a `text`. Operators select only the columns they need, so extra
columns never cause name collisions. Null text is treated as empty. README.md in this folder describes each operator.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
