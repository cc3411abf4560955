"""Exact top-k inner product search over a forest of M-trees.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors do not cause
skew. The index is a table with one row per page of each shard's tree. Each query block is run
against every shard, and the per-shard top-k results are merged. As with any metric index, the
amount of pruning depends on how clustered the vectors are, but the result does not.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from reelmill.llm import mtree
from reelmill.llm.hashing import enumerate_lists
from reelmill.llm.steps import Columns, keep, map_groups, prepare_workers

_PAGE_SCHEMA = (
    "shard long, sphere double, page int, is_leaf boolean, targets array<long>,"
    " vectors array<long>, radii array<double>, parent_distances array<double>"
)
# Just under 2^63, so the inner product of any two valid vectors fits in a long.
_MAX_SQUARED_LENGTH = 9.2e18


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize each ``embedding`` with floor(scale * x), returning ``vec_id`` and ``vector``.

    Drops rows with a null id or embedding, a null or non-finite component, or a norm so large that
    a score could overflow 64 bits. Other columns are ignored.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    # A null, infinite or NaN component makes this sum null or greater than any finite number.
    squared_length = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid_rows = embeddings.filter(
        col("vec_id").isNotNull() & (squared_length < _MAX_SQUARED_LENGTH)
    )
    vector = transform(scaled, lambda x: floor(x))
    return valid_rows.select(
        col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )


def build_index(
    vectors: DataFrame, shard_rows: int = 2**15, page_size: int = 64
) -> DataFrame:
    """Build M-trees over the output of ``quantize`` and return their materialized pages.

    Rows are deduplicated by id, keeping the greatest vector. Shorter or empty vectors are
    zero-padded. Empty input gives an empty index.
    """
    if shard_rows < 1 or page_size < 2:
        raise ValueError("shard_rows must be at least 1, and page_size at least 2")
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = max(math.ceil(vectors.count() / shard_rows), parallelism)
    sharded = _deduplicate_by_id(vectors).withColumn("shard", _hash_bucket(num_shards))
    return keep(
        map_groups(sharded, ["shard"], partial(_build_shard, page_size), _PAGE_SCHEMA)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    block_rows: int = 2048,
) -> DataFrame:
    """Find up to ``k`` matches with the highest inner product for each query from ``quantize``.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``; ties go to the smaller id.
    Queries are deduplicated by id in the same way as the index. The result is empty if there are
    no queries or the index is empty.
    """
    if min(k, block_rows) < 1:
        raise ValueError("k and block_rows must be at least 1")
    prepare_workers(index.sparkSession)
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    num_blocks = max(math.ceil(queries.count() / block_rows), 1)
    query_blocks = _deduplicate_by_id(queries).withColumns(
        {"block": _hash_bucket(num_blocks)}
    )
    candidates = (
        index.withColumn("block", _explode_range(num_blocks - 1))
        .groupBy("shard", "block")
        .cogroup(
            query_blocks.withColumn("shard", _explode_range(last_shard)).groupBy(
                "shard", "block"
            )
        )
        .applyInArrow(
            lambda pages, block: _search_shard(pages, block, k, skip_own_id),
            "query_id long, vec_id long, score long",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_buckets))


def _explode_range(last: int) -> Column:
    return explode(sequence(lit(0), lit(last).cast("long")))


def _build_shard(page_size: int, rows: pa.Table) -> Columns:
    rows = rows.sort_by("vec_id")
    pages, sphere = mtree.build_tree(
        rows["vec_id"].to_numpy(), _to_matrix(rows["vector"]), page_size
    )
    shard = rows["shard"][0].as_py()
    flat_pages = (page._replace(vectors=page.vectors.ravel()) for page in pages)
    return list(
        zip(
            *(
                (shard, sphere, page_id, *page)
                for page_id, page in enumerate(flat_pages)
            )
        )
    )


def _search_shard(
    page_table: pa.Table, block: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    names = ["query_id", "vec_id", "score"]
    if not len(page_table) or not len(block):
        return pa.table([np.empty(0, np.int64)] * len(names), names)
    pages = _read_pages(page_table.sort_by("page"))
    query_ids = block["vec_id"].to_numpy()
    queries = _to_matrix(block["vector"], width=pages[0].vectors.shape[1])
    sphere = page_table["sphere"][0].as_py()
    top_k = mtree.search_tree(
        pages, sphere, queries, k, query_ids if skip_own_id else None
    )
    has_score = top_k.scores != mtree.NO_SCORE
    return pa.table(
        [
            np.repeat(query_ids, has_score.sum(axis=1)),
            top_k.ids[has_score],
            top_k.scores[has_score],
        ],
        names,
    )


def _read_pages(page_table: pa.Table) -> list[mtree.Page]:
    pages = []
    for is_leaf, *list_fields in zip(*page_table.select(mtree.Page._fields).columns):
        targets, vectors, *distances = (
            field.values.to_numpy() for field in list_fields
        )
        pages.append(
            mtree.Page(
                is_leaf.as_py(), targets, vectors.reshape(len(targets), -1), *distances
            )
        )
    return pages


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors into a zero-padded matrix, truncated to ``width`` if given.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 1)), np.int64)
    matrix[enumerate_lists(lengths)] = vectors.flatten().to_numpy()
    return matrix[:, :width]
