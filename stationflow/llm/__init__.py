"""Operators that turn a raw text corpus into training data for language models.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Operators that add
columns overwrite any with the same name and preserve the rest. Operators that return a new table
read only the columns they specify. In both cases, empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
