"""Many-to-one joins that handle skewed join keys."""

import logging
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from reelmill.operators.sizes import input_bytes, is_small
from reelmill.session import materialize

_log = logging.getLogger(__name__)

_SALT = "_salt"
# Input bytes to sample per join task, equivalent to a few hundred rows.
_SAMPLE_BYTES_PER_TASK = 128 * 2**10
# Minimum sampling fraction, which applies to sources of unknown size.
_MIN_SAMPLE_FRACTION = 1e-4
# Minimum number of sampled rows needed to estimate a key's frequency.
_MIN_SAMPLED_ROWS = 16
# Hot key threshold and target salt bucket size, as fractions of the average rows per task.
_HOT_LOAD, _PIECE_LOAD = 1 / 2, 1 / 8


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    nulls_match: bool = False,
) -> DataFrame:
    """Broadcast join a summary that is likely small, falling back to ``join_skewed`` if it is not.

    By default, Spark only discovers that the summary of a large table is small after it has
    shuffled ``rows``. Materializing the summary first makes its size known at planning time.
    """
    sized_summary = summary if is_small(summary) else materialize(summary)
    if is_small(sized_summary):
        return _join(rows, broadcast(sized_summary), keys, how, nulls_match)
    return join_skewed(
        rows, sized_summary, keys, how, spread_by=spread_by, nulls_match=nulls_match
    )


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    nulls_match: bool = False,
    matches: str | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, distributing hot keys across tasks.

    A small ``lookup`` is broadcast if it is also within the session's auto-broadcast threshold.
    Otherwise hot keys are salted with a hash of ``spread_by``, which is deterministic across task
    retries, and only the ``lookup`` rows for those keys are replicated. Hot key detection affects
    performance only. If the join fans out, ``matches`` names a column with each row's match count.
    """
    if _is_broadcastable(lookup):
        return _join(rows, broadcast(lookup), keys, how, nulls_match)
    total_rows, key_counts = _sample_key_counts(rows, keys, spread_by, matches)
    return _salted_join(
        rows, lookup, keys, how, spread_by, total_rows, key_counts, nulls_match
    )


def join_groups(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    size: str,
) -> DataFrame:
    """Join materialized ``groups`` like ``join_skewed``, finding hot keys from column ``size``."""
    if _is_broadcastable(groups):
        return _join(rows, broadcast(groups), keys, how, False)
    (total_rows,) = groups.agg(zeroifnull(F.sum(size))).first()
    group_sizes = groups.select(xxhash64(*keys), size).orderBy(desc(size))
    key_counts = dict(group_sizes.take(_get_max_hot_keys(rows)))
    return _salted_join(
        rows, groups, keys, how, spread_by, total_rows, key_counts, False
    )


def _is_broadcastable(lookup: DataFrame) -> bool:
    conf = lookup.sparkSession._jsparkSession.sessionState().conf()
    return is_small(lookup) and input_bytes(lookup) <= conf.autoBroadcastJoinThreshold()


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_max_hot_keys(rows: DataFrame) -> int:
    return int(_get_shuffle_partitions(rows) / _HOT_LOAD)


def _sample_key_counts(
    rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str], matches: str | None
) -> tuple[int, dict[int, int]]:
    """Return a sample's total row count and the counts of its most frequent keys, by key hash."""
    sample_bytes = _SAMPLE_BYTES_PER_TASK * _get_shuffle_partitions(rows)
    fraction = max(sample_bytes / (input_bytes(rows) + 1), _MIN_SAMPLE_FRACTION)
    # Unlike ``DataFrame.sample``, a hash filter can be pushed down through explodes and windows.
    sample = rows.filter(xxhash64(*spread_by) <= (fraction - 0.5) * 2**64)
    group_sizes = (
        sample.withColumn("key_hash", xxhash64(*keys))
        .rollup("key_hash")
        .agg(F.sum(matches or lit(1)).alias("count"))
        .filter(col("count") >= _MIN_SAMPLED_ROWS)
    )
    # The rollup's grand total sorts first and has a null hash.
    key_counts = dict(
        group_sizes.orderBy(desc("count")).take(1 + _get_max_hot_keys(rows))
    )
    return key_counts.pop(None, 0), key_counts


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    total_rows: int,
    key_counts: Mapping[int, int],
    nulls_match: bool,
) -> DataFrame:
    rows_per_task = total_rows / _get_shuffle_partitions(rows)
    hot_key_loads = {
        key: size / rows_per_task
        for key, size in key_counts.items()
        if size >= rows_per_task * _HOT_LOAD
    }
    if not hot_key_loads:
        return _join(rows, lookup, keys, how, nulls_match)
    _log.info("Salting %d hot values of %s", len(hot_key_loads), ", ".join(keys))
    num_buckets = _salt_bucket_count(keys, hot_key_loads)
    salted = rows.withColumn(_SALT, pmod(F.hash(*spread_by), num_buckets))
    replicated = lookup.withColumn(_SALT, explode(sequence(lit(0), num_buckets - 1)))
    return _join(salted, replicated, [*keys, _SALT], how, nulls_match).drop(_SALT)


def _salt_bucket_count(
    keys: Sequence[str], hot_key_loads: Mapping[int, float]
) -> Column:
    """Return each key's salt bucket count, rounded up to a power of four to limit set lookups."""
    hashes_by_bucket_count = defaultdict(list)
    for key_hash, load in sorted(hot_key_loads.items()):
        hashes_by_bucket_count[4 ** math.ceil(math.log(load / _PIECE_LOAD, 4))].append(
            f"{key_hash}L"
        )
    cases = (
        f"WHEN xxhash64({', '.join(keys)}) IN ({', '.join(key_hashes)}) THEN {num_buckets}"
        for num_buckets, key_hashes in hashes_by_bucket_count.items()
    )
    return expr(f"CASE {' '.join(cases)} ELSE 1 END")


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    if not nulls_match:
        return left.join(right, list(keys), how)
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
