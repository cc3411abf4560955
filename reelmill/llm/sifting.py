"""Pre-filter join input with a Bloom filter to avoid shuffling rows that cannot match."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from reelmill.llm.steps import keep
from reelmill.session import MAX_BROADCAST_BYTES, get_setting

# These values give a false positive rate of about 3%.
_KEYS_PER_CELL, _BITS_PER_KEY = 8, 4
# Size of one cell as a row of a broadcast table.
_CELL_BYTES = 32


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, join_key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``join_key`` may be in ``lookup`` and rows whose key is not.

    ``lookup`` should be materialized, and the join key must have the same type on both sides. Only
    a Bloom filter of ``lookup`` is broadcast, as 64-bit cells. Its size is capped at the library's
    broadcast limit; further keys raise the false positive rate but never cause false negatives.
    """
    max_cells = get_setting(df.sparkSession, MAX_BROADCAST_BYTES) // _CELL_BYTES
    num_cells = max(1, min(lookup.count() // _KEYS_PER_CELL, max_cells))
    key_hash = xxhash64(join_key)
    cell_id = shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_cells
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    one = lit(1).cast("long")
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )

    bloom_filter = keep(
        lookup.groupBy(cell_id.alias("_cell")).agg(bit_or(mask).alias("_bits"))
    )
    probed = df.join(broadcast(bloom_filter), cell_id == col("_cell"), "left")
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    candidates = probed.filter(may_match)
    unmatched = probed.filter(~may_match)
    return candidates.drop(*bloom_filter.columns), unmatched.drop(*bloom_filter.columns)
