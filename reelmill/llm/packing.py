"""Pack document pieces into as few training sequences as possible, without splitting any piece.

Spark computes a histogram of piece lengths, which has at most ``capacity`` rows and is used to
build a single plan for the whole corpus (see ``packing_plan``). Spark then assigns row numbers
within each length across all tasks, and looks up each piece's slot by length and row number.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelmill.llm.hashing import start_offsets
from reelmill.llm.packing_plan import Layout, plan_layouts
from reelmill.llm.steps import keep, prepare_workers
from reelmill.operators.ranking import add_row_numbers


def pack_pieces(pieces: DataFrame, capacity: int, num_groups: int = 256) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, leaving no gaps between pieces.

    Input rows need a ``length``, as produced by ``tokens.tokenize_and_split``. Rounding large
    lengths up within ``num_groups`` groups adds about one extra sequence per ``num_groups``.
    Pieces of equal length are ordered by a hash of ``doc_id``, which may be null, and duplicate
    rows each get their own slot. Existing ``sequence_id`` and ``offset`` columns are replaced; all
    other columns are preserved. Empty input gives empty output.

    Raises ``ValueError`` if any length is null or outside the range 1 to ``capacity``.
    """
    if min(capacity, num_groups) < 1:
        raise ValueError("capacity and groups must be at least 1")
    length = col("length").cast("long")
    checkpointed = keep(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            when(length.between(1, capacity), length).alias("length"),
            monotonically_increasing_id().alias("arrival"),
        )
    )
    histogram = dict(checkpointed.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    numbered = add_row_numbers(
        checkpointed, ["length"], [xxhash64("row.doc_id"), "arrival"], "number"
    )
    slot = _assign_slot(
        pieces.sparkSession, plan_layouts(histogram, capacity, num_groups)
    )
    return numbered.select("row", slot.alias("slot")).select("row.*", "slot.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _assign_slot(spark: SparkSession, layouts: list[Layout]) -> Column:
    """Look up each piece's slot from its ``length`` and 1-based ``number`` within that length."""
    # A slot range covers the adjacent slots for one length across all sequences of a layout.
    slot_ranges, first_sequence = [], 0
    for layout in layouts:
        offset = 0
        for length, per_sequence in layout.contents:
            slot_ranges.append(
                (length, first_sequence, layout.count, offset, per_sequence)
            )
            offset += length * per_sequence
        first_sequence += layout.count
    plan = spark.sparkContext.broadcast(
        np.array(sorted(slot_ranges), np.int64).reshape(-1, 5).T
    )
    prepare_workers(spark)

    @arrow_udf("sequence_id long, offset long")
    def lookup_slot(length: pa.Array, row_number: pa.Array) -> pa.Array:
        lengths, first_sequences, counts, offsets, widths = plan.value
        first_slots = start_offsets(counts * widths)
        slots = (
            first_slots[np.searchsorted(lengths, length.to_numpy())]
            + row_number.to_numpy()
            - 1
        )
        range_idx = np.searchsorted(first_slots, slots, side="right") - 1
        position, sequence = np.divmod(
            slots - first_slots[range_idx], counts[range_idx]
        )
        columns = [
            first_sequences[range_idx] + sequence,
            offsets[range_idx] + position * lengths[range_idx],
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    return lookup_slot("length", "number")
