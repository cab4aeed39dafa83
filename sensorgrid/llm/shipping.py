"""Broadcast models to Python workers that do not have this package installed."""

import pickle
from dataclasses import dataclass
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_with_code(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast an object with its class definition. Each worker deserializes it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(model)))


@dataclass(frozen=True)
class _PickledPayload:
    payload: bytes

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.payload,)
