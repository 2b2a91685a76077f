"""SparkSession setup for the CLI, and helpers for running Spark actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

# Performance tuning for this dataset; these settings do not affect results.
DEFAULT_RUNTIME_CONF = {
    # The default of 4 MB would put only 32 small JSON documents in each task.
    "spark.sql.files.openCostInBytes": "256k",
    # Sketches and lists are kept per member or roll call; the default of 128 groups forces a sort.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384",
}
# Tuning for jobs with many short queries. These take effect only if set before Spark starts.
DEFAULT_STARTUP_CONF = {
    # A load generates far more than the default of 100 classes, and a stream repeats its loads.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Isolation gives each session, and so each stream, its own class loader, forcing recompilation.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping | None = None
) -> SparkSession:
    """Get or create a session with tuned defaults, overridden by ``settings`` or cluster config."""
    explicit_conf = {"spark.app.name": "hemicycle", **(settings or {})}
    explicit_conf |= {"spark.master": master} if master else {}
    # The cluster's configuration is only available once the JVM is running.
    SparkContext._ensure_initialized(
        conf=SparkConf().setAll(list(explicit_conf.items()))
    )
    startup_conf = {
        name: SparkConf().get(name, value)
        for name, value in DEFAULT_STARTUP_CONF.items()
    }
    spark = SparkSession.builder.config(map=startup_conf | explicit_conf).getOrCreate()
    # By default, file listing runs one task per directory, which here means one per document.
    listing_parallelism = str(2 * spark.sparkContext.defaultParallelism)
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism
    }
    for name, value in (DEFAULT_RUNTIME_CONF | listing_conf).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results once all finish."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def in_background(
    spark: SparkSession, action: Callable[[], object]
) -> Iterator[Callable]:
    """Run an action in a background thread, yielding a function that waits for its result."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield future.result
        future.result()


@contextmanager
def in_turn(spark: SparkSession) -> Iterator[Callable]:
    """Run concurrent actions that must commit in order, such as parent and child table writes.

    Yields a function that submits an action through :func:`in_background`. Each action receives
    an ``after`` callback, which waits for all earlier actions and raises if any has failed.
    """
    waiters = []

    def submit(action: Callable, *args: object) -> Callable:
        predecessors = list(waiters)
        action = partial(action, *args, after=lambda: [wait() for wait in predecessors])
        waiters.append(stack.enter_context(in_background(spark, action)))
        return waiters[-1]

    with ExitStack() as stack:
        yield submit
