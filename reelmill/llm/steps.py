"""Helpers for checkpointing intermediate results and running package code on executors."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib.resources import files
from itertools import pairwise
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmill.session import new_work_folder
from reelmill.sources.folders import qualify_path, write_bytes

# Return type of an executor-side function: one array or list per column of its output schema.
Columns = Sequence[object]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE = "reelmill-modules.zip"
_archive_lock = Lock()


def keep(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, where it survives executor loss, and read it back.

    Upstream shuffle files are no longer needed after the write, so Spark is configured to clean
    them up immediately. A job then needs disk space for its largest step, not for all its steps.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, "step")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch, list[bytes]], Iterable[Columns]],
    schema: str,
    block_bytes: int = 2**21,
) -> DataFrame:
    """Flat-map ``func(block, texts)`` over blocks of about ``block_bytes`` bytes of text.

    ``texts`` is the block's ``text`` column as UTF-8 bytes, with nulls treated as empty. A text is
    never split across blocks.
    """
    prepare_workers(df.sparkSession)
    output_schema = _arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), block_bytes
            ):
                block = batch[block_slice]
                for columns in func(block, block["text"].to_pylist()):
                    yield pa.record_batch(list(columns), schema=output_schema)
        # The worker is reused by other jobs, and Arrow would otherwise retain its freed memory.
        pa.default_memory_pool().release_unused()

    encoded = coalesce(col("text").cast("string"), lit("")).cast("binary")
    return df.withColumn("text", encoded).mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must keep group sizes bounded."""
    prepare_workers(df.sparkSession)
    output_schema = _arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(list(func(group)), schema=output_schema)

    return df.groupBy(*group_cols).applyInArrow(process_group, schema)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices, each totaling at most ``limit`` plus the size of its last item."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors so they can import it without having it installed.

    Also lowers the Arrow batch size from Spark's 64 MB default, unless the session already sets
    it, because the JVM and the Python worker each hold several off-heap copies of a batch.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "7m")
    sc = spark.sparkContext
    with _archive_lock:
        if any(name.endswith(f"/{_ARCHIVE}") for name in sc.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_module_sources(files("reelmill"), "reelmill"):
                archive.writestr(name, source)
        path = f"{new_work_folder(spark, 'code')}/{_ARCHIVE}"
        write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(qualify_path(spark, path))


def _iter_module_sources(package, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))
