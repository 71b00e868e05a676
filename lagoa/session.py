"""Session configuration and helpers for running independent Spark actions concurrently."""

import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

JOB_DEFAULTS = {
    # Report columns compress about 20x, so even 1 MB of Parquet justifies its own task.
    "spark.sql.files.openCostInBytes": "512k",
    # One provider may account for a third of all rows. Split its skewed join partition even if
    # that adds a shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, which codegen exceeds when parsing files
    # with about 20 columns. With this limit, Spark falls back to several smaller methods.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Spark's default 128 MB split holds about 15 million silver rows, enough to spill when aggregating.
SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "16m"}

MAX_CONCURRENT_ACTIONS = 8

# Reference count of open `scoped_defaults` blocks per session and config key.
_holders: Counter[tuple[SparkSession, str]] = Counter()
_holders_lock = threading.Lock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resource sizing come from `settings` or spark-submit."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    apply_defaults(spark, JOB_DEFAULTS)
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply `defaults` to config keys that are unset in the session, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def scoped_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Like `apply_defaults`, but only for the duration of a `with` block.

    If blocks in multiple threads overlap, a setting stays in effect until the last one exits.
    """
    with _holders_lock:
        applied_keys = apply_defaults(spark, defaults)
        scoped_keys = [
            key for key in defaults if key in applied_keys or (spark, key) in _holders
        ]
        _holders.update((spark, key) for key in scoped_keys)
    try:
        yield
    finally:
        with _holders_lock:
            for key in scoped_keys:
                _holders[spark, key] -= 1
                if not _holders[spark, key]:
                    del _holders[spark, key]
                    spark.conf.unset(key)


@contextmanager
def cancelled_after(spark: SparkSession, timeout_seconds: float) -> Iterator[None]:
    """Cancel this thread's jobs and raise `TimeoutError` if the block exceeds `timeout_seconds`."""
    sc = spark.sparkContext
    tag = f"limit-{uuid.uuid4().hex}"
    finished = threading.Event()
    timed_out = threading.Event()

    def cancel_on_timeout() -> None:
        # A query may start further jobs, so cancelling once is not enough.
        while not finished.wait(1 if timed_out.is_set() else timeout_seconds):
            timed_out.set()
            sc.cancelJobsWithTag(tag)

    sc.addJobTag(tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    except Exception as error:
        if timed_out.is_set():
            raise TimeoutError(
                f"cancelled after {timeout_seconds:g} seconds"
            ) from error
        raise
    finally:
        finished.set()
        sc.removeJobTag(tag)


def built_once(builder: Callable[..., T]) -> Callable[..., T]:
    """Memoize the expressions that `builder` returns for the lifetime of the SparkContext.

    Each expression node takes several JVM calls to build, adding up to a large fraction of a second.
    """
    cached = lru_cache(lambda _sc, *args: builder(*args))
    return wraps(builder)(lambda *args: cached(SparkContext.getOrCreate(), *args))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently so that straggler tasks do not leave cores idle.

    Actions inherit the caller's job group and tags. Results are returned in input order; an
    exception is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
