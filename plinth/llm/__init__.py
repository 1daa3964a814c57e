"""Preparing text for training language models: quality, duplicates, test-set leaks, token
counts, mixing, sharding, chat formatting, language-model scores and fingerprints.

Each module holds one operator on DataFrames and the job that applies it to a folder of
tables.  Functions that run inside tasks are shipped by value, so executors need only the
third-party packages, not this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
