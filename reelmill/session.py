"""Spark session setup, library settings and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# A DataFrame is broadcast only if its input files do not exceed this size.
MAX_BROADCAST_BYTES = "spark.reelmill.maxBroadcastBytes"
# Target bucket size for large keyed tables.
BUCKET_BYTES = "spark.reelmill.bucketBytes"
# A table is compacted into a single snapshot once it has this many change sets.
MAX_CHANGE_SETS = "spark.reelmill.maxChangeSets"
# Maximum number of independent outputs that a job computes concurrently.
CONCURRENT_OUTPUTS = "spark.reelmill.concurrentOutputs"

_DEFAULTS = {
    MAX_BROADCAST_BYTES: 16 * 2**20,
    BUCKET_BYTES: 256 * 2**20,
    MAX_CHANGE_SETS: 32,
    CONCURRENT_OUTPUTS: 8,
}

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Use a shuffled hash join when build-side partitions are this small to avoid sorting wide rows.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The jobs have more distinct stages than fit in the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Result = TypeVar("Result")


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a configured session. Master and resources are left to ``spark-submit``."""
    config = {**_SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("reelmill").config(map=config).getOrCreate()


def get_setting(spark: SparkSession, name: str) -> int:
    """Return a library setting from the session config, or its default if unset."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelmill-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subfolder of the shared folder."""
    app_folder = f"reelmill-{spark.sparkContext.applicationId}"
    return f"{get_shared_folder(spark).rstrip('/')}/{app_folder}/{prefix}-{uuid.uuid4().hex}"


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet folder and return a DataFrame that reads from it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and persist the result as Parquet in the shared folder.

    Unlike a cached DataFrame, the result survives executor loss, provides size statistics for
    downstream joins and supports column pruning on read.
    """
    return store(rows, new_work_folder(rows.sparkSession, "step"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so straggler tasks do not leave executors idle.

    If an action fails, pending actions are cancelled.
    """
    pool = ThreadPoolExecutor(get_setting(spark, CONCURRENT_OUTPUTS))
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        for future in as_completed(futures):
            future.result()
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
