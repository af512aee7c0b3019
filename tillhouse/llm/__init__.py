"""Operators that turn a corpus of documents into training data for language models.

Documents are keyed by ``doc_id`` and have a ``text`` column. Each module implements one operator,
and ``queries`` applies them to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
