"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a general function over DataFrames and a
registered job of ``(spark, table_root)``. Python stages import only packages
installed on every executor; the modules themselves are shipped by value.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
