"""Location-aware price analytics for short-term rentals, on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few NumPy helpers that run inside tasks are serialized with them, and
# executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
