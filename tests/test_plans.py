"""Tests for scans, shuffles and broadcasts in the physical plans used for large tables."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, count, count_if, lit

from reelmill.operators import ingest, items
from reelmill.operators.joins import join_skewed, join_summary
from reelmill.operators.sizes import input_bytes
from reelmill.queries import get_all_queries
from reelmill.reports import categories, videos
from reelmill.session import BUCKET_BYTES, MAX_BROADCAST_BYTES
from reelmill.sources import warehouse as warehouse_module
from reelmill.sources.tables import read_fact, read_table
from tests.building import make_df, video
from tests.comparing import (
    LARGE_DATA_SETTINGS,
    run_checks_concurrently,
    get_sample_folder,
    session_settings,
    make_session,
)

QUERIES = get_all_queries()
# Keep broadcast joins enabled, but with a threshold too low for Spark to pick one automatically.
NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": 1}
# Make Spark record each plan once, as a single untruncated tree.
READABLE_PLAN_SETTINGS = {
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.maxMetadataStringLength": 10_000,
    "spark.sql.adaptive.enabled": False,
}

# Maximum number of times each job may scan its main input table.
EXPECTED_SCANS = {
    "collect_videos": ("response_log", 2),
    "end_to_end_refresh": ("response_log", 3),
    "dashboard_refresh": ("videos_cleaned", 7),
    "sql_report_suite": ("videos_cleaned", 8),
    "exploratory_analysis": ("videos_cleaned", 11),
}


def get_executed_plan(df):
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def get_recent_executions(spark):
    """Return the most recent SQL executions from Spark's status store, oldest first."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(400)
    )
    return [executions.apply(index) for index in range(executions.size())]


def collect_query_plans(spark, name, folder):
    """Return the physical plans of a query's intermediate executions and its final result."""
    job_description = f"{name} on {folder}"
    spark.sparkContext.setJobDescription(job_description)
    final_plan = get_executed_plan(QUERIES[name](spark, folder))
    spark.sparkContext.setJobDescription(None)
    executions = (
        e for e in get_recent_executions(spark) if e.description() == job_description
    )
    return [*(e.physicalPlanDescription() for e in executions), final_plan]


def find_single_partition_inputs(plan):
    """Return the plan fragment between each single-partition shuffle and its first source."""
    return re.findall(r"Exchange SinglePartition.*?(?:Scan|Range)", plan, re.DOTALL)


def assert_no_single_partition_bottleneck(plan):
    assert not re.search("Broadcast|CartesianProduct|BatchEvalPython|Coalesce ", plan)
    assert all(
        re.search("Aggregate|Limit", fragment)
        for fragment in find_single_partition_inputs(plan)
    )


@pytest.fixture(scope="module")
def large_plans(request, spark_as_if_large):
    def collect_plans(name):
        return collect_query_plans(
            spark_as_if_large, name, get_sample_folder("sf0.001")
        )

    with session_settings(spark_as_if_large, READABLE_PLAN_SETTINGS):
        yield from run_checks_concurrently(request, collect_plans)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not name.startswith("stream_")]
)
def test_batch_query_has_no_single_partition_bottleneck(request, large_plans, name):
    for plan in large_plans[request.node].result():
        assert_no_single_partition_bottleneck(plan)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("stream_")]
)
def test_streaming_query_has_no_single_partition_bottleneck(spark, name):
    # Streaming queries set their own job descriptions, so filter by execution ID instead.
    last_execution_id = max(
        (e.executionId() for e in get_recent_executions(spark)), default=-1
    )
    QUERIES[name](
        make_session(spark, LARGE_DATA_SETTINGS | READABLE_PLAN_SETTINGS),
        get_sample_folder("sf0.001"),
    )
    executions = (
        e for e in get_recent_executions(spark) if e.executionId() > last_execution_id
    )
    plans = [e.physicalPlanDescription() for e in executions]
    assert any("ExistingRDD" in plan for plan in plans)
    for plan in plans:
        assert_no_single_partition_bottleneck(plan)


def test_engagement_cap_shuffles_no_text_columns_except_join_key(spark):
    session = make_session(spark, LARGE_DATA_SETTINGS | READABLE_PLAN_SETTINGS)
    plans = "\n".join(
        collect_query_plans(session, "cleaning_report", get_sample_folder("sf0.01"))
    )
    projections = re.findall(r"Project \[(.*)\]\n.*Join \[channel_id", plans)
    assert projections and not re.search(
        r"\b(tags|title|channel_name)#", " ".join(projections)
    )


@pytest.mark.parametrize("name", EXPECTED_SCANS)
def test_job_stays_within_scan_limit(spark, name):
    # Summaries can be broadcast, but the input tables exceed the threshold.
    session = make_session(
        spark,
        READABLE_PLAN_SETTINGS | NO_AUTOMATIC_BROADCAST | {MAX_BROADCAST_BYTES: 50_000},
    )
    (table, max_scans), plans = EXPECTED_SCANS[name], "\n".join(
        collect_query_plans(session, name, get_sample_folder("sf0.01"))
    )
    assert 0 < len(re.findall(rf"FileScan .*/{table}\.parquet", plans)) <= max_scans


@pytest.fixture(scope="module")
def sample(spark):
    return read_fact(spark, get_sample_folder("sf0.01"))


def test_report_prunes_unused_columns(sample):
    plan = get_executed_plan(categories.category_view_share(sample))
    assert "ReadSchema: struct<category:string,view_count:bigint>" in plan


def test_explore_videos_pushes_down_filters(sample):
    filters = videos.VideoFilter(categories=["Gaming", "Tech"], min_views=5)
    pushed_filters = re.search(
        r"PushedFilters: .*", get_executed_plan(videos.explore_videos(sample, filters))
    )[0]
    assert (
        "GreaterThanOrEqual(view_count,5)" in pushed_filters
        and "In(category" in pushed_filters
    )


def test_response_log_scan_prunes_nested_fields(spark):
    log_df = read_table(spark, get_sample_folder("sf0.001"), "response_log")
    assert "response:struct<items:array<struct<id:string>>>" in get_executed_plan(
        items.search_hits(log_df)
    )
    assert not re.search(
        "ReadSchema.*(tags|statistics)",
        get_executed_plan(ingest.build_ingest_report(log_df)),
    )


def test_videos_are_partially_deduplicated_before_shuffle(spark):
    log_df = read_table(spark, get_sample_folder("sf0.001"), "response_log")
    plan = get_executed_plan(
        ingest.deduplicate_per_run(items.video_items(log_df), "video_id")
    )
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_lookup_is_broadcast_only_within_both_thresholds(spark, sample):
    channels_df = read_table(spark, get_sample_folder("sf0.01"), "channels")
    size = Path(get_sample_folder("sf0.01"), "channels.parquet").stat().st_size
    for app_limit, spark_limit in [(size, size), (size - 1, size), (size, size - 1)]:
        limits = {
            MAX_BROADCAST_BYTES: app_limit,
            "spark.sql.autoBroadcastJoinThreshold": spark_limit,
        }
        with session_settings(spark, limits):
            joined_df = join_skewed(
                sample, channels_df, ["channel_id"], spread_by=["video_id"]
            )
        with session_settings(spark, NO_AUTOMATIC_BROADCAST):
            assert ("Broadcast" in get_executed_plan(joined_df)) == (
                app_limit == spark_limit
            )


def test_join_summary_broadcasts_summary_without_shuffling_large_table(spark, sample):
    with session_settings(
        spark, NO_AUTOMATIC_BROADCAST | {MAX_BROADCAST_BYTES: 50_000}
    ):
        counts_df = sample.groupBy("category").count()
        plan = get_executed_plan(
            join_summary(sample, counts_df, ["category"], spread_by=["video_id"])
        )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_upsert_shuffles_updates_but_not_target_table(spark, warehouse, monkeypatch):
    existing_df = read_table(spark, get_sample_folder("sf0.1"), "videos")
    table = warehouse.table("videos")
    original_write = warehouse_module.write_bucketed
    plans = []

    def capture_plan_and_write(df, path, key, buckets):
        plans.append(get_executed_plan(df.repartition(buckets, *key)))
        original_write(df, path, key, buckets)

    def shuffles_table(plan):
        return "Exchange" in plan[: plan.index("Bucketed: true")]

    def count_total_and_matching(title):
        return tuple(
            table.read().agg(count("*"), count_if(col("title") == title)).first()
        )

    monkeypatch.setattr(warehouse_module, "bucket_count", lambda df, current=None: 4)
    monkeypatch.setattr(warehouse_module, "write_bucketed", capture_plan_and_write)
    table.ensure(existing_df)

    for video_id in ("new", existing_df.first().video_id):
        table.upsert(make_df(spark, "videos", [video(video_id, title="few")]))
    assert len(plans) == 1 and count_total_and_matching("few") == (
        existing_df.count() + 1,
        2,
    )
    with session_settings(spark, LARGE_DATA_SETTINGS):
        assert not shuffles_table(get_executed_plan(table.read()))

    table.upsert(existing_df.withColumn("title", lit("many")))
    assert len(plans) == 2 and count_total_and_matching("many") == (
        existing_df.count() + 1,
        existing_df.count(),
    )
    assert not shuffles_table(plans[-1]) and len(table.read().inputFiles()) == 4
    single_key_df = make_df(spark, "videos", [video("new")])
    with session_settings(spark, LARGE_DATA_SETTINGS):
        assert "SelectedBucketsCount: 1 out of 4" in get_executed_plan(
            table.read(keys=single_key_df)
        )
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]


def test_table_is_bucketed_only_when_buckets_would_use_all_cores(spark, sample):
    size = Path(get_sample_folder("sf0.01"), "videos_cleaned.parquet").stat().st_size
    assert warehouse_module.bucket_count(sample) is None
    for bucket_bytes, buckets in [(size // 1000, 1024), (1, 65_536)]:
        with session_settings(spark, {BUCKET_BYTES: bucket_bytes}):
            assert warehouse_module.bucket_count(sample) == buckets


@pytest.mark.parametrize("current, buckets", [(4096, 4096), (256, 256), (128, 1024)])
def test_bucket_count_is_stable_until_buckets_far_exceed_target_size(
    spark, sample, current, buckets
):
    with session_settings(spark, {BUCKET_BYTES: input_bytes(sample) // 1000}):
        assert warehouse_module.bucket_count(sample, current) == buckets
