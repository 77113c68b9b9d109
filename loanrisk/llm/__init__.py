"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id``, ``text`` and any additional columns.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
