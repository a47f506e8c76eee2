"""Foreign-exchange Value-at-Risk on Apache Spark, from file ingestion to risk reports."""

import logging
import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())

# Pickle by value so executors can run the package's few NumPy routines without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
