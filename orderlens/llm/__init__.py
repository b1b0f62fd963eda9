"""Operators for preparing text corpora: mixing, near-duplicates, scoring, filtering, packing.

Each module holds one operator that takes DataFrames, and one runnable job
``(spark, data_dir)`` that applies it to whole tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with their code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
