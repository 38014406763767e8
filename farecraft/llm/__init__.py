"""Operators that turn a raw text corpus into training data for language models.

They share these conventions:

* Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD.
* Texts are processed whole. A task needs memory for one batch of rows or for its longest text.
* There is one output row per input row, including duplicate rows and rows with null ids.
* Operators that add columns overwrite existing columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
