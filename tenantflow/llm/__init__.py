"""Preparation of text and vector corpora for model training.

The functions that run inside tasks travel with them by value, so executors
need numpy, pyarrow and the other libraries, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
