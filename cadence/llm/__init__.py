"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames and the job that applies it to
the tables of a data folder. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Tasks get this package's code with them, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
