"""Key-based deduplication and upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc

from reelmill.operators.ranking import get_top_n_per_group


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key. Each task shuffles at most one row, even for a hot key."""
    return get_top_n_per_group(df, keys, order_by, 1, "_position").drop("_position")


def get_latest_updates(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``update_id`` for each key."""
    return deduplicate_by_key(updates, keys, [desc("update_id")])


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    num_buckets: int | None = None,
) -> DataFrame:
    """Merge ``changes`` into ``target``, inserting new rows and fully replacing matching ones.

    ``changes`` must have one row per key. Only its keys are joined, so for a small change set
    Spark broadcasts them and does not shuffle the target. A target bucketed into ``num_buckets``
    is not shuffled regardless of the number of changes, and the result keeps the same bucketing.
    """
    if num_buckets:
        changes = changes.repartition(num_buckets, *keys)
        # Force a sort-merge join: a broadcast join would disable the target's bucketed scan.
        changed_keys = changes.select(*keys).hint("merge")
    else:
        changed_keys = changes.select(*keys)
    unchanged = target.join(changed_keys, list(keys), "left_anti")
    return unchanged.selectExpr(*target.columns).union(
        changes.selectExpr(*target.columns)
    )
