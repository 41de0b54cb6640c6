"""Operators that prepare text collections for language-model training.

Language identification, URL decisions, HTML text extraction, duplicate
passages, near-duplicate documents, benchmark overlap, personal data,
tokenised output, packing and nearest neighbours. Every operator takes and
returns DataFrames; the `*_table` functions run one over a folder of tables.

Worker functions travel to executors by value, so executors need the
third-party packages but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
