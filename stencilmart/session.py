"""Build a Spark session and manage its configuration."""

from __future__ import annotations

import sys
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_OPTIONS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

T = TypeVar("T")

_MAX_CONCURRENT_ACTIONS = 8
_MAX_JIT_METHOD_BYTES = 8000

_option_lock = threading.Lock()
_saved_option_values: dict[tuple[int, str], list[str | None]] = {}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended options. The jobs do not require them."""
    builder = SparkSession.builder.appName("stencilmart")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_OPTIONS, **(options or {})}).getOrCreate()


def target_task_count(spark: SparkSession) -> int:
    """Return the task count for a stage whose workload is far larger than its input size.

    Adaptive query execution (AQE) sizes a stage by its input bytes, so a stage with high row
    fan-out must set its parallelism explicitly.
    """
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    shuffle_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def session_option(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override one session option for the duration of a ``with`` block.

    Blocks in different threads may overlap; the original value is restored when the last exits.
    """
    with _option_lock:
        saved_values = _saved_option_values.setdefault((id(spark), key), [])
        saved_values.append(spark.conf.get(key, None))
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _option_lock:
            if (previous := saved_values.pop()) is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap generated method size at the JVM's JIT compilation limit within a ``with`` block.

    Otherwise, codegen combines many expressions into one huge method that the JVM only interprets.
    """
    return session_option(
        spark, "spark.sql.codegen.hugeMethodLimit", str(_MAX_JIT_METHOD_BYTES)
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently so that none waits on another's straggler tasks.

    All actions finish before this returns their results or raises the first error.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
