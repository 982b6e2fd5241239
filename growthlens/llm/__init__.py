"""Operators that prepare text corpora for training language models, each built on Spark DataFrames."""

from pyspark import cloudpickle

import growthlens

# Ship the package's code with its Python functions, so workers need not have it installed.
cloudpickle.register_pickle_by_value(growthlens)
