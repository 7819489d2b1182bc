"""Operators that prepare a text corpus for training language models.

Each module implements one operator as a Spark job. ``kernels`` contains the vectorized code that
runs inside their tasks, and ``queries`` applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
