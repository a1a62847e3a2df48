"""Operators that prepare text for training language models. Nothing else in the library depends on them.

Most take a DataFrame of documents with a ``text`` column, and those that compare documents also require
an integer ``doc_id``. Unless an operator documents otherwise:

- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- Text is never truncated, regardless of length.
- Other columns are passed through. An input column with the same name as an output column is overwritten.
- Duplicate rows get the same result, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
