"""Spark data pipelines for machine-learning workloads.

``functions`` builds SQL expressions, ``sources`` handles I/O, ``operators`` transforms
DataFrames, ``models`` fits and applies models, and ``plans`` and ``streaming`` compose them
into batch and streaming jobs.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
