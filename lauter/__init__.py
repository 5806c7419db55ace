"""Bronze, silver and gold jobs on Spark for a brewery directory reloaded from paginated JSON feeds."""

import logging
import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())

# Pickle the helpers that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
