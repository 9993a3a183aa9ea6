"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, each operator reads the `doc_id` and `text` columns, treats null text
as an empty string, returns no rows for empty input, and overwrites input columns that share a name
with its output columns. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
