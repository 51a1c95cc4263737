"""Point-in-time card-fraud features, models and evaluation on Spark."""

import sys

from pyspark import cloudpickle

from tillwatch.schema import FEATURE_NAMES, SEED

__version__ = "0.1.0"

__all__ = ["FEATURE_NAMES", "SEED", "__version__"]

# Pickle this package's code by value so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
