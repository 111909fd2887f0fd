"""Finance ingestion, market analytics and document research on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side helpers by value, so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
