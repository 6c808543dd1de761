"""Text corpus preprocessing for language model training.

Operators that work across rows identify them by id and follow `corpus.deduplicate_by_id`: rows with
a null id are dropped, and rows that share an id are deduplicated.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
