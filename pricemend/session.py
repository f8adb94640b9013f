"""Spark session configuration and helpers for running independent actions concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Joins rely on adaptive query execution for runtime size statistics and skew handling.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, which would halve the speed of the widest stages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The jobs repeat many small plans; caching their generated code avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site per expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"

_method_limit_lock = threading.Lock()
_limited_sessions: list[SparkSession] = []


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("pricemend")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def limit_codegen_method_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the recommended codegen method size limit if the session has none set.

    Contexts may overlap across threads; the last one to exit restores the original configuration.
    """
    with _method_limit_lock:
        if (
            uses_override := spark in _limited_sessions
            or spark.conf.get(_HUGE_METHOD_LIMIT_KEY, None) is None
        ):
            spark.conf.set(
                _HUGE_METHOD_LIMIT_KEY, RECOMMENDED_SETTINGS[_HUGE_METHOD_LIMIT_KEY]
            )
            _limited_sessions.append(spark)
    try:
        yield
    finally:
        with _method_limit_lock:
            if uses_override:
                _limited_sessions.remove(spark)
                if spark not in _limited_sessions:
                    spark.conf.unset(_HUGE_METHOD_LIMIT_KEY)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        # Each thread gets its own copy of the caller's job properties and context variables.
        targets = [inheritable_thread_target(spark)(action) for action in actions]
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def run_for_each(
    spark: SparkSession, names: Iterable[str], action: Callable[[str], Any]
) -> dict[str, Any]:
    """Run ``action(name)`` concurrently for each name and return the results keyed by name."""
    names = list(names)
    return dict(
        zip(names, run_concurrently(spark, *(partial(action, name) for name in names)))
    )
