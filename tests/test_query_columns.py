"""Tests for the output schemas of built-in queries that have no reference SQL."""

import pytest
from pyspark.sql.types import StructType

from reelmill.queries import get_all_queries, load_sql
from reelmill.schemas import FACT

EXPECTED_SCHEMAS = {
    "approx_distinct_reach": (
        "category string, video_count bigint, channels_estimate bigint, tags_estimate bigint"
    ),
    "approx_frequent_tags": "tag string, videos_estimate bigint",
    "approx_view_quantiles": "category string, pct int, video_count bigint, views_estimate bigint",
    "import_fact_csv": ", ".join(
        [
            "record_no bigint",
            *(f"{field.name} {field.dataType.simpleString()}" for field in FACT),
        ]
    ),
    "view_drivers_model": "term string, coefficient double, r_squared double, video_count bigint",
    "views_violin": (
        "performance_tier string, point_no int, grid_value double, density double, "
        "q1 double, q2 double, q3 double"
    ),
    "viral_video_scores": "video_id string, viral_score double, is_viral boolean",
}


@pytest.mark.parametrize(
    "name", [name for name in get_all_queries() if not load_sql(name)]
)
def test_query_returns_expected_schema(spark, awkward_folder, name):
    actual_schema = get_all_queries()[name](spark, awkward_folder).schema
    assert (
        actual_schema.simpleString()
        == StructType.fromDDL(EXPECTED_SCHEMAS[name]).simpleString()
    )
