"""Preparing text corpora for language-model training: filtering, deduplication, mixing, encoding and scoring."""

import sys

from pyspark import cloudpickle

# This package's functions travel to the executors with the tasks, so it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
