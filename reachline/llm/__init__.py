"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. See ``documents`` for how all of its operators
handle nulls, ties, duplicate rows and extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so the library does not need to be
# installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
