"""Spark jobs for loading, migrating, auditing and monitoring a lakehouse."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side helpers by value, so this package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
