"""Preparation of text corpora for language-model training, as Spark jobs.

Functions that run inside tasks travel with the job, so executors need
NumPy, pandas and PyArrow but no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
