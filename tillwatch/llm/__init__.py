"""Operators that turn a raw text corpus into training data for language models."""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
