"""Marketing attribution and return on spend for an agency's client businesses, on Apache Spark."""

import sys

from pyspark import cloudpickle

from spendtrace.settings import Corrections, PhonePlan, Settings

__all__ = ["Corrections", "PhonePlan", "Settings"]

# Pickle the NumPy helpers used in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
