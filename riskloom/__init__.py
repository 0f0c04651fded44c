"""Card-transaction risk analytics on Spark: quality gate, features, models,
scoring, explanations, drift and reporting views."""

import sys

from pyspark import cloudpickle

# Functions shipped to Python workers (pandas UDF bodies, tree arrays) are
# pickled by value, so executors need no copy of this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
