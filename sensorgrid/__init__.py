"""Spark jobs that turn raw building-sensor readings into gap-free feature tables, reports and forecasts."""

import sys

from pyspark import cloudpickle

from sensorgrid.periods import SEASONS, Period
from sensorgrid.sources.sensor_data import SensorData
from sensorgrid.sources.stored_table import StoredTable

__all__ = ["SEASONS", "Period", "SensorData", "StoredTable"]

# Pickle the NumPy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
