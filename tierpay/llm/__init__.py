"""Prepare text and embeddings for training: filter, deduplicate, mix, shard, tokenize and search.

Spark handles partitioning and shuffles, and NumPy does the numerical work within each task. The
rest of the library doesn't depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
