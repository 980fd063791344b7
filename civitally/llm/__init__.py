"""Operators that prepare a text corpus for training language models.

Each operator reads only the specified columns, so other columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
