"""Cleaning, deduplication and mixing of text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Ship this package by value with task code, so Python workers need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
