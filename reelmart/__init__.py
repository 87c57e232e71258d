"""Load, enrich and analyse a film catalog and its ratings with PySpark."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
