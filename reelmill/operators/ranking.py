"""Top-N selection and ranking within groups, without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    when,
)

from reelmill.operators.joins import join_summary
from reelmill.operators.sizes import is_small
from reelmill.session import materialize

GROUP_SIZE = "group_size"

_PARTITION_ID = "_part"
_LOCAL_ROW_INDEX = "_place"
_ROW_NUMBER = "_number"


def get_top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark also applies the
    limit before the shuffle, so each task shuffles at most ``n`` rows per group regardless of
    group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def get_top_n_by_score(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    id_col: str,
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's top ``n`` rows by descending ``score_col``, then by unique ``id_col``.

    To avoid sorting a large table, an initial scan of just these columns hashes each group into
    ``n`` buckets. At least ``n`` rows reach the lowest of the per-bucket maximum scores, so rows
    below that threshold can be pruned before calling ``get_top_n_per_group``.
    """
    if not is_small(df):
        thresholds = (
            df.groupBy(*group_cols, pmod(F.hash(id_col), lit(n)))
            .agg(F.max(score_col).alias("best"))
            .groupBy(*group_cols)
            .agg(when(count("best") == n, F.min("best")).alias("_floor"))
        )
        df = (
            join_summary(
                df, thresholds, group_cols, spread_by=[id_col], nulls_match=True
            )
            .filter(col("_floor").isNull() | (col(score_col) >= col("_floor")))
            .drop("_floor")
        )
    return get_top_n_per_group(df, group_cols, [desc(score_col), id_col], n, rank_col)


def get_global_top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows overall, numbered from 1 in ``rank_col``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def sample_by_hash(
    df: DataFrame, key: str, n: int, row_count: int | None = None
) -> DataFrame:
    """Return a deterministic sample: the ``n`` rows whose keys have the smallest MD5 digests.

    A plain limit makes every task send ``n`` rows to a single partition. Digests are uniformly
    distributed, so a large table is first filtered to a digest range expected to hold about
    ``2 * n`` rows. Pass an approximate ``row_count`` to save a scan.
    """
    digest = md5(key)
    if not is_small(df) and (row_count := row_count or df.count()) > (
        target_count := 2 * n + 100
    ):
        candidates = materialize(
            df.filter(digest < f"{16**32 * target_count // row_count:032x}")
        )
        if candidates.count() >= n:
            df = candidates
    return df.orderBy(digest, key).limit(n)


def add_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a per-group ``row_number`` and ``group_size``, scaling to groups of any size.

    Rows are sorted globally. A row's number is its position within its partition plus the
    group's row count in earlier partitions. ``order_by`` must not produce ties.
    """
    return (
        _compute_row_numbers(df, group_cols, order_by)
        .withColumnRenamed(_ROW_NUMBER, output_col)
        .drop(_PARTITION_ID)
    )


def rank_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    id_cols: Sequence[str],
    rank_col: str,
) -> DataFrame:
    """Rank rows by descending ``score_col`` per group, scaling to groups and ties of any size.

    A row's rank is the minimum row number among its ties. ``id_cols`` must identify rows
    uniquely, which lets the sort split a large tie across partitions. Such a tie is always the
    last score in the partition where it starts.
    """
    numbered = _compute_row_numbers(df, group_cols, [desc(score_col), *id_cols])
    boundary_ties = (
        numbered.groupBy(*group_cols, _PARTITION_ID)
        .agg(F.min(struct(score_col, _ROW_NUMBER)).alias("last"))
        .groupBy(*group_cols, col("last")[score_col].alias(score_col))
        .agg(F.min(col("last")[_ROW_NUMBER]).alias("_tie_start"))
    )
    joined = join_summary(
        numbered,
        boundary_ties,
        [*group_cols, score_col],
        "left",
        spread_by=[_ROW_NUMBER],
        nulls_match=True,
    )
    local_tie_start = F.min(_ROW_NUMBER).over(
        Window.partitionBy(_PARTITION_ID, *group_cols, score_col)
    )
    return joined.select(
        *df.columns, coalesce("_tie_start", local_tie_start).alias(rank_col)
    )


def _compute_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    # The sort samples its partition boundaries. Materialize it so both readers see the same ones.
    sorted_df = materialize(
        df.orderBy(*group_cols, *order_by).withColumns(
            {
                _PARTITION_ID: spark_partition_id(),
                _LOCAL_ROW_INDEX: monotonically_increasing_id(),
            }
        )
    )
    group_window = Window.partitionBy(*group_cols)
    rows_before = F.sum("_rows").over(group_window.orderBy(_PARTITION_ID)) - col(
        "_rows"
    )
    offsets = (
        sorted_df.groupBy(*group_cols, _PARTITION_ID)
        .agg(count("*").alias("_rows"), F.min(_LOCAL_ROW_INDEX).alias("_first_place"))
        .select(
            *group_cols,
            _PARTITION_ID,
            (rows_before - col("_first_place") + 1).alias("_shift"),
            F.sum("_rows").over(group_window).alias(GROUP_SIZE),
        )
    )
    joined = join_summary(
        sorted_df,
        offsets,
        [*group_cols, _PARTITION_ID],
        spread_by=[_LOCAL_ROW_INDEX],
        nulls_match=True,
    )
    return joined.withColumn(_ROW_NUMBER, col(_LOCAL_ROW_INDEX) + col("_shift")).drop(
        _LOCAL_ROW_INDEX, "_shift"
    )
