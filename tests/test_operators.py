"""Tests comparing distributed joins, rankings, quantiles and components to naive versions."""

import random
from decimal import Decimal
from fractions import Fraction
from hashlib import md5

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, rank, spark_partition_id, when

from reelmill.operators.components import connected_components
from reelmill.operators.joins import join_groups, join_skewed, join_summary
from reelmill.operators.moments import MomentSummary
from reelmill.operators.quantiles import compute_percentiles
from reelmill.operators.ranking import (
    add_row_numbers,
    rank_rows,
    sample_by_hash,
    get_top_n_by_score,
)
from reelmill.operators.sizes import input_bytes, is_small, create_local_dataframe
from reelmill.session import MAX_BROADCAST_BYTES, materialize
from tests.comparing import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    collect_rows,
    session_settings,
    collect_values,
)


@pytest.fixture(params=[{}, LARGE_DATA_SETTINGS], ids=["small", "as_if_large"])
def any_size(spark, request):
    with session_settings(spark, request.param):
        yield


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame dominated by one group and, within it, by one score."""
    rng = random.Random(1)
    groups = ["hot"] * 6 + ["a", "b", None]
    rows = [
        (i, rng.choice(groups), rng.choice([7, 7, rng.randint(-9, 29)]))
        for i in range(900)
    ]
    return create_local_dataframe(spark, rows, "id int, grp string, score bigint")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [join_skewed, join_summary])
def test_joins_match_builtin_join(spark, any_size, lopsided, join, how):
    lookup_df = create_local_dataframe(
        spark, [("hot", 1), ("a", 2), ("z", 3), (None, 4)], "grp string, n int"
    )
    joined_df = join(lopsided, lookup_df, ["grp"], how, spread_by=["id"])
    assert_same_rows(
        collect_rows(joined_df), collect_rows(lopsided.join(lookup_df, "grp", how))
    )


@pytest.mark.parametrize("size", [40_000, 2_000_000], ids=["counted whole", "sampled"])
def test_join_skewed_distributes_hot_key_across_partitions(spark, size):
    join_key = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(size).select("id", join_key)
    lookup_df = spark.range(size).toDF("key")
    with session_settings(spark, LARGE_DATA_SETTINGS):
        joined_df = join_skewed(df, lookup_df, ["key"], spread_by=["id"])
        partition_sizes = collect_values(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == size
    assert max(partition_sizes) < size / 5


def test_join_groups_distributes_group_of_known_size_without_sampling(
    spark_as_if_large,
):
    df = spark_as_if_large.range(8000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    group_counts_df = materialize(df.groupBy("key").count())
    joined_df = join_groups(
        df, group_counts_df, ["key"], spread_by=["id"], size="count"
    )
    partition_sizes = collect_values(
        joined_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) < 8000 / 5


def test_join_skewed_distributes_high_fanout_key_across_partitions(spark_as_if_large):
    df = spark_as_if_large.range(10_000).selectExpr(
        "id", "if(id < 100, 0, id) AS tag", "if(id < 100, 1000, 1) AS partners"
    )
    lookup_df = spark_as_if_large.range(-999, 10_000).selectExpr(
        "greatest(id, 0) AS tag"
    )
    joined_df = join_skewed(
        df, lookup_df, ["tag"], spread_by=["id"], matches="partners"
    )
    partition_sizes = collect_values(
        joined_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 109_900
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_is_small_uses_total_input_size(spark):
    materialized_df = materialize(spark.range(1000))
    with session_settings(spark, {MAX_BROADCAST_BYTES: input_bytes(materialized_df)}):
        assert is_small(materialized_df.filter("id < 5"))
        assert not is_small(materialized_df.union(materialized_df).limit(1))
        assert not is_small(spark.createDataFrame([(1,)], "id int"))


@pytest.mark.parametrize("n", [1, 10, 150])
def test_top_n_matches_window_function(any_size, lopsided, n):
    row_number = F.row_number().over(
        Window.partitionBy("grp").orderBy(desc("score"), "id")
    )
    expected_df = lopsided.withColumn("n", row_number).filter(col("n") <= n)
    result_df = get_top_n_by_score(lopsided, ["grp"], "score", "id", n, "n")
    assert_same_rows(collect_rows(result_df), collect_rows(expected_df))


@pytest.mark.parametrize("least_digest", ["", "8"], ids=["even", "lower half missing"])
def test_sample_by_hash_selects_smallest_digests(spark, any_size, least_digest):
    hashed_keys = sorted(
        (md5(str(i).encode()).hexdigest(), str(i)) for i in range(2000)
    )
    keys = [(key,) for digest, key in hashed_keys if digest >= least_digest]
    df = create_local_dataframe(spark, sorted(keys), "id string")
    assert collect_rows(sample_by_hash(df, "id", 20)) == keys[:20]


def test_row_numbers_match_window_function(any_size, lopsided):
    order_by = [desc("score"), "id"]
    window = Window.partitionBy("grp")
    row_number = F.row_number().over(window.orderBy(*order_by))
    group_size = count("*").over(window)
    expected_df = lopsided.select("id", row_number, group_size)
    numbered_df = add_row_numbers(lopsided, ["grp"], order_by, "n")
    assert_same_rows(
        collect_rows(numbered_df, "id", "n", "group_size"), collect_rows(expected_df)
    )


def test_ranks_match_window_function_when_ties_span_partitions(any_size, lopsided):
    window = Window.partitionBy("grp").orderBy(desc("score"))
    ranked_df = rank_rows(lopsided, ["grp"], "score", ["id"], "n")
    assert_same_rows(
        collect_rows(ranked_df),
        collect_rows(lopsided.withColumn("n", rank().over(window))),
    )


def exact_percentile(values, percent):
    values = sorted(values)
    index, fraction = divmod(Fraction(percent, 100) * (len(values) - 1), 1)
    return (
        values[index] + (values[index + 1] - values[index]) * fraction
        if fraction
        else values[index]
    )


def test_percentiles_are_exact(spark, any_size):
    rng = random.Random(2)
    groups = {
        "one": [5],
        "tied": [3] * 50 + [4],
        "signed": [rng.randrange(-1000, 1000) for _ in range(333)],
        "dense": [2**62 + rng.randrange(500) for _ in range(200)],
        None: [int(rng.lognormvariate(10, 4)) for _ in range(500)],
    }
    pairs = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = create_local_dataframe(
        spark, [*pairs, ("no values", None)], "grp string, x bigint"
    )
    percentiles = {f"p{p}": p for p in (0, 25, 50, 99, 100)}
    actual = {
        name: stats
        for name, *stats in collect_rows(
            compute_percentiles(df, "x", percentiles, ["grp"])
        )
    }
    assert actual == {
        name: [
            len(values),
            *(exact_percentile(values, p) for p in percentiles.values()),
        ]
        for name, values in groups.items()
    }


def test_percentile_weights_act_as_row_counts(spark):
    df = create_local_dataframe(spark, [(1, 3), (2, 1), (9, 4)], "x int, n int")
    assert collect_rows(compute_percentiles(df, "x", {"median": 50}, weight="n")) == [
        (8, Decimal("5.5"))
    ]


def test_connected_components_finds_chain_star_and_pair(spark, any_size):
    edges = (
        [(i, i + 1) for i in range(300)]
        + [(1000, i) for i in range(1001, 1100)]
        + [(-2, -1)]
    )
    random.Random(4).shuffle(edges)
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a int, b int")
    )
    nodes_by_component = {}
    for node, component in collect_rows(components_df):
        nodes_by_component.setdefault(component, []).append(node)
    expected = [[-2, -1], list(range(301)), list(range(1000, 1100))]
    assert sorted(map(sorted, nodes_by_component.values())) == expected


def test_moments_skip_rows_with_nulls_in_selected_columns(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(1e9, 50, (400, 3))
    values[rng.random(values.shape) < 0.2] = np.nan
    rows = [
        [None if np.isnan(value) else value for value in row] for row in values.tolist()
    ]
    df = create_local_dataframe(spark, rows, "a double, b double, c double")
    moments = MomentSummary(df, {name: col(name) for name in "abc"}).of(["c", "a"])
    complete_rows = values[~np.isnan(values[:, [2, 0]]).any(axis=1)][:, [2, 0]]
    assert moments.count == len(complete_rows)
    assert moments.covariance == pytest.approx(
        np.cov(complete_rows.T, bias=True), rel=1e-6
    )


def test_moments_retain_precision_when_first_rows_are_unrepresentative(spark):
    rows = [(0.0, None)] * 200 + [(1e12 + i, float(i % 3)) for i in range(9)]
    df = create_local_dataframe(spark, rows, "a double, b double")
    moments = MomentSummary(df, {name: col(name) for name in "ab"}).of(["a", "b"])
    assert moments.covariance == pytest.approx(
        np.cov(np.array(rows[200:]).T, bias=True), rel=1e-12
    )
