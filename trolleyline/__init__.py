"""Grocery price analytics on Spark: turns scraped retailer pages into clean records, alerts and price indexes."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value the few Python functions that run inside tasks, so that executors do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
