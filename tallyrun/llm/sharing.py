"""Broadcast this package's objects to executors that do not have it installed."""

import pickle
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


def broadcast_factory(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for tasks that calls ``factory()`` once per Python worker and caches the result.

    A plain broadcast pickles classes by reference, so workers would have to import them.
    """
    broadcast = spark.sparkContext.broadcast({"make": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        cache = broadcast.value
        if "make" in cache:
            cache["value"] = pickle.loads(cache["make"])()
            del cache["make"]
        return cache["value"]

    return get_or_create
