"""Preprocessing of text corpora for training language models.

The operators take and return DataFrames. Documents have an integer ``doc_id`` and a ``text``.
An operator returns either a narrow result table or its input rows with all their columns; an added
column replaces any existing column of the same name. Invalid UTF-8 bytes are treated as U+FFFD.
``queries`` wires each operator to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle the helpers that run inside tasks by value, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
