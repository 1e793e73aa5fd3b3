"""SparkSession utilities. The library works with any session the caller provides."""

import re
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_CONFIG_LOCK = threading.RLock()

# Without this, a cached result keeps every shuffle partition and writes one file for each.
_CACHE_DEFAULTS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@contextmanager
def configured(
    spark: SparkSession, defaults: Mapping[str, str], overrides: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the config overrides, plus the defaults for keys the user has not set."""
    with _CONFIG_LOCK:
        original_conf = {
            key: spark.conf.get(key, None) for key in (*defaults, *overrides)
        }
        try:
            for key, value in original_conf.items():
                spark.conf.set(key, overrides.get(key) or value or defaults[key])
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is preserved, so lost blocks are recomputed."""
    storage_level = rows.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield rows
        return
    with configured(rows.sparkSession, _CACHE_DEFAULTS, {}):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> None:
    """Run a few independent Spark actions concurrently, in the caller's job group.

    Waits for all of them to finish, then raises the first error, if any.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inherit_properties(action)) for action in actions]
    for future in futures:
        future.result()
