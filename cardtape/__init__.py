"""Price analytics for a game's card market, built on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the Python helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
