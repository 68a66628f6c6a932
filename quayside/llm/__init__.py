"""Operators that prepare a text corpus for training language models.

Texts are always processed in full, so task memory scales with the longest text in the task. Empty
input produces empty output. Each operator documents how it handles nulls, empty texts, ties and
duplicate rows. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors. Models and
# vocabularies are fixed-size and are also serialized with tasks; Spark broadcasts the larger ones.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
