"""Operators that prepare a text corpus for training a language model.

All operators tolerate invalid UTF-8. Those that decode text treat invalid bytes as U+FFFD.
"""

import sys

from pyspark import cloudpickle

# Pickle the Python task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
