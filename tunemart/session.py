"""Spark session creation and helpers for running concurrent jobs in one session."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SESSION_SETTINGS = {
    # For display only: no result of this library depends on the session time zone.
    "spark.sql.session.timeZone": "UTC",
    # A skewed join key costs more than the extra shuffle that splitting it may require.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing each column expression's Python call site makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single load generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# (session, config key) -> number of active ``default_settings`` contexts using the override.
_conf_override_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_override_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with ``SESSION_SETTINGS``, leaving resource sizing to the cluster config."""
    builder = SparkSession.builder.appName("tunemart")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_SETTINGS | dict(settings or {})).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently so that straggler tasks don't leave the cluster idle.

    Waits for all jobs to finish before raising the first failure, if any.
    """
    jobs = list(jobs)
    if len(jobs) == 1:
        return [jobs[0]()]
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    Overrides are reference-counted, so contexts may overlap across threads. The last one to exit
    restores the session config.
    """
    with _conf_override_lock:
        applied_keys = [
            key
            for key in settings
            if _conf_override_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            spark.conf.set(key, settings[key])
            _conf_override_counts[spark, key] += 1
    try:
        yield
    finally:
        with _conf_override_lock:
            for key in applied_keys:
                _conf_override_counts[spark, key] -= 1
                if not _conf_override_counts[spark, key]:
                    del _conf_override_counts[spark, key]
                    spark.conf.unset(key)
