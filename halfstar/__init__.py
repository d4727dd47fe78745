"""Star-rating analytics on Spark: ingest, split, profile, fit, tune, score and recommend."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few NumPy helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
