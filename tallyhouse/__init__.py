"""Apache Spark back-office data jobs for a bank, a shop, a hospital and a warehouse."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Arrow helpers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
