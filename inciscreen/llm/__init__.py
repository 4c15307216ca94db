"""Operators that turn raw web text into training data for language models."""

import sys

from pyspark import cloudpickle

# Ship the parsers' code with each task, so that executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
