"""Broadcast variables cached per Python worker."""

from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Value = TypeVar("Value")

# Limit the serialized size because every Python worker holds its own copy.
MAX_BROADCAST_BYTES = 2**30


class CachedBroadcast(Generic[Value]):
    """Broadcast wrapper that does not require this package to be installed on executors.

    Each Python worker deserializes the object once and reuses it across tasks, so any state the
    object caches lasts for the whole job.
    """

    def __init__(self, spark: SparkSession, value: Value):
        pickled = cloudpickle.dumps(value)
        if len(pickled) > MAX_BROADCAST_BYTES:
            type_name = type(value).__name__
            raise ValueError(
                f"A {type_name} of {len(pickled)} bytes is too large for every worker"
            )
        self._broadcast = spark.sparkContext.broadcast({"pickled": pickled})

    @property
    def value(self) -> Value:
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache.pop("pickled"))
        return cache["value"]
