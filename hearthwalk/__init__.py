"""Hearthwalk: holiday-home recommendations from clickstream data, on Spark."""

import sys

from pyspark import cloudpickle

from hearthwalk.config import DateRange, RunConfig
from hearthwalk.sources.tables import Tables

__all__ = ["DateRange", "RunConfig", "Tables"]

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
