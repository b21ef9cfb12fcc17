"""Preparing text corpora for training language models.

Each module holds one operator as a function of DataFrames with explicit
parameters, and a job ``(spark, data_dir) -> DataFrame`` that applies it to a
whole ``documents`` table (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``). Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, so that
# clusters run them without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
