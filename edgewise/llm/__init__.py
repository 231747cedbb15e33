"""Operators that turn raw documents and web pages into training data for language models.

A document table has ``doc_id`` and ``text`` columns. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the per-text helpers by value so that the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
