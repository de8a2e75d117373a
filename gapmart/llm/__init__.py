"""Operators that prepare text corpora for language-model training.

Each module holds one operator; ``queries`` applies them to stored tables.
"""

import sys

from pyspark import cloudpickle

# Code that runs in executor Python workers travels by value, so workers need
# only the third-party libraries, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
