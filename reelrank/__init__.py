"""Two-stage movie recommendation on Spark: two-tower retrieval and boosted-tree reranking."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
