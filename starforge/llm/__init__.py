"""Operators that prepare text corpora for training language models.

Functions that run in Python on executors travel with their code, so that the
executors need no copy of this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
