"""Text corpus preparation for LLM training: filtering, deduplication, mixing, packing and sharding.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators read only the columns
they reference, so extra columns never cause name collisions. Empty input yields empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
