"""Operators for preparing text corpora: filtering, deduplication, sharding, tokenizing, archives.

Every operator takes and returns Spark DataFrames. `queries` holds one thin report per operator.
Functions of this package that run on executors are sent with the job, so executors need no copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
