"""Operators that prepare text corpora for training language models."""

from pyspark import cloudpickle

import bidsift

# Ship this package's code with the task closures, so executors need not have it installed.
cloudpickle.register_pickle_by_value(bidsift)
