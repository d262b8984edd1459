"""Memoization of large column expressions."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Cache the expressions returned by ``build`` per SparkContext.

    Building each expression node takes several JVM calls. For the parsers this adds up to seconds,
    which a streaming query would otherwise spend on every micro-batch.
    """

    @lru_cache(maxsize=16)
    def cached_build(_context: SparkContext, *args: Hashable) -> Built:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> Built:
        return cached_build(SparkContext._active_spark_context, *args)

    return wrapper
