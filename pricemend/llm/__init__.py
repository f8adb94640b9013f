"""Text corpus preparation for language model training: filtering, deduplication, mixing and output.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Null text
is always treated as empty, and words are delimited by ASCII whitespace.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
