"""Preparing text corpora for language-model training, as Spark jobs.

Task code of this package is sent to the executors by value, so they need no
install of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
