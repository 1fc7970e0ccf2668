"""Group travel planning and per-group optimisation on Apache Spark."""

import sys

from pyspark import cloudpickle

from flockplan.settings import Layout, SearchSettings, TripRules

__all__ = ["Layout", "SearchSettings", "TripRules"]

# Pickle by value to ship functions with their tasks, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
