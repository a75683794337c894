"""Card-transaction risk on Spark: features, profiles, models, decisions and live scoring."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few NumPy helpers that run on executors are serialized with each task.
# Executors then do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
