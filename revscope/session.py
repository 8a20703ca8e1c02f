"""SparkSession creation and utilities."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce the partitions of small cached results, producing fewer output files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Capturing a Python call site for every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job can exceed the default codegen cache size of 100 classes, causing repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Isolation gives every stream and cached plan its own class loader, forcing its code to be recompiled.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}

# For each overridden setting: the original value, followed by the active overrides in the order applied.
_OVERRIDES: dict[tuple[SparkSession, str], list[str | None]] = {}
_OVERRIDES_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("revscope").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them even if contexts overlap across threads."""
    try:
        with _OVERRIDES_LOCK:
            for name, value in settings.items():
                _OVERRIDES.setdefault(
                    (spark, name), [spark.conf.get(name, None)]
                ).append(value)
            for name, value in settings.items():
                spark.conf.set(name, value)
        yield
    finally:
        with _OVERRIDES_LOCK:
            for name, value in settings.items():
                values = _OVERRIDES[spark, name]
                del values[values.index(value, 1)]
                if values[-1] is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, values[-1])
                if len(values) == 1:
                    del _OVERRIDES[spark, name]


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so one can start while another's final tasks finish."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
