"""Tillwise: retail analytics and revenue forecasting on Apache Spark."""

import sys

from pyspark import cloudpickle

from tillwise.series import SeriesSpec
from tillwise.sources.catalog import Catalog

__all__ = ["Catalog", "SeriesSpec"]
__version__ = "0.1.0"

# Pickle task helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
