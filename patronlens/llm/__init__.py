"""Text corpus preparation for language model training: cleaning, deduplication, search, mixing and packing.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Operators read only the columns
they reference, so additional columns may have any name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
