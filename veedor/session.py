"""Spark session setup and the configuration that the jobs rely on."""

import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

JOB_SETTINGS = {
    # Split partitions skewed by a dominant buyer or supplier, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state is never evicted, so it must be kept on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Limit broadcasts to a fraction of the smallest heap, with an absolute cap in bytes.
_BROADCAST_HEAP_FRACTION = 1 / 8
_MAX_BROADCAST_BYTES = 512 * 2**20


def apply_job_settings(spark: SparkSession) -> SparkSession:
    """Apply any ``JOB_SETTINGS`` not already set by the cluster or the caller."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("veedor").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return apply_job_settings(builder.getOrCreate())


def _get_heap_bytes(spark: SparkSession, role: str) -> int:
    memory_setting = spark.conf.get(f"spark.{role}.memory", "1g")
    amount, unit = re.match(
        r"(\d+)([bkmgtp]?)", memory_setting.strip().lower()
    ).groups()
    return int(amount) * 1024 ** "bkmgtp".index(unit or "m")


def broadcast_budget(spark: SparkSession) -> float:
    """Return the largest broadcast, in bytes, that the driver and executors can safely hold."""
    min_heap_bytes = min(
        _get_heap_bytes(spark, role) for role in ("driver", "executor")
    )
    return min(min_heap_bytes * _BROADCAST_HEAP_FRACTION, _MAX_BROADCAST_BYTES)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Results are returned in input order. The first failure is raised after all actions finish.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    action: Callable[[DataFrame], Any], dfs: Sequence[DataFrame]
) -> list[Any]:
    """Apply ``action`` to each DataFrame using ``run_concurrently``."""
    return run_concurrently(dfs[0].sparkSession, *(partial(action, df) for df in dfs))
