"""Spark session setup and the settings that the jobs depend on."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Dates, hours and the off-hours rule are defined in UTC.
REQUIRED_SETTINGS = {"spark.sql.session.timeZone": "UTC"}

# Performance and memory defaults, applied unless already set on the session.
PREFERRED_SETTINGS = {
    # Split join partitions skewed by hot accounts at run time, even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default encoding, this one has min/max statistics, so time filters skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # By default a stream starts one task for every new file, just to look up its size.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "100",
    # JVM lowercasing also covers all of Unicode, and avoids loading ICU tables on each executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Cap the Arrow batch size to keep Python worker memory low regardless of row width.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000000",
}

# Performance settings that can only be set at session startup.
STARTUP_SETTINGS = {
    # Capturing the Python call site of every expression more than doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams and iterative jobs reuse the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # With a class loader per session, every micro-batch would recompile its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the jobs' settings to a running session. Resource sizing is left to the cluster."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the jobs' configuration and any additional ``settings``."""
    startup_settings = {**STARTUP_SETTINGS, **(settings or {})}
    return configure(
        SparkSession.builder.appName(app_name)
        .config(map=startup_settings)
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently, so small jobs can use cores left idle by large ones."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Like ``overriding``, but apply only the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
