"""Operators that prepare text corpora for language-model training.

Functions of this package travel to the executors with the tasks that use
them, so only the driver needs the package on its path.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
