"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Row-level operators are
column functions, so they work on any table without column name collisions. The other operators
take a corpus and ignore any extra columns, regardless of name; those that filter a corpus pass the
extra columns through unchanged. Empty input produces empty output. A corpus may be read more than
once, so materialize it first if it is expensive to compute or non-deterministic.

The package is pickled by value with each job, so it need not be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
