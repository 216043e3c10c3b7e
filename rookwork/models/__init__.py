"""Models that are fitted and scored on Spark. Only parameters and aggregates are collected from the executors."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only numpy and pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
