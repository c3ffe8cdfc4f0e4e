"""Operators that turn a raw text corpus into training data for language models.

All operators follow the same conventions. Null text is treated as empty. Each input row produces
one output row, so duplicate rows produce duplicate results and empty input produces empty output.
Operators that add columns preserve the input columns, overwriting any with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
