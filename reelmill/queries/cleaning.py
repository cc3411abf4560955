"""Queries that clean the stored videos and run the jobs that refresh the fact table."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators import cleaning, ingest, integrity
from reelmill.plans.cleaning import refresh_fact, repair_fact
from reelmill.plans.exports import read_bundle
from reelmill.plans.refresh import get_bundle_folder, refresh_all
from reelmill.reports.categories import category_scorecard
from reelmill.session import materialize, new_work_folder
from reelmill.sources.csv_files import export_csv
from reelmill.sources.tables import FACT_TABLE, read_fact, read_table
from reelmill.sources.warehouse import create_warehouse


def videos_with_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos whose channel exists in the channels table."""
    return ingest.videos_with_channel(*_read_videos_and_channels(spark, data_dir))


def enrich_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich raw videos with their channel's name, statistics and country."""
    return cleaning.enrich_videos(*_read_videos_and_channels(spark, data_dir))


def clean_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich the stored videos into fact rows, and export them as CSV."""
    cleaned_videos = materialize(_run_cleaning(spark, data_dir).rows)
    export_csv(cleaned_videos, new_work_folder(spark, "cleaned_videos"))
    return cleaned_videos


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dry-run cleaning report: rows dropped, nulls filled, the cap and rows capped."""
    return _run_cleaning(spark, data_dir).report


def fresh_category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category scorecard directly from the raw tables, cleaning them on the fly."""
    return category_scorecard(_run_cleaning(spark, data_dir).rows)


def stale_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows that remain stale because their video no longer passes cleaning."""
    videos, channels = _read_videos_and_channels(spark, data_dir)
    return cleaning.stale_fact_rows(read_fact(spark, data_dir), videos, channels)


def table_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the three stored tables that violate each key or derived-column constraint."""
    videos, channels = _read_videos_and_channels(spark, data_dir)
    return integrity.table_integrity(channels, videos, read_fact(spark, data_dir))


def refresh_videos_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return the main columns of the updated fact table."""
    warehouse = create_warehouse(spark, start_from=data_dir)
    refresh_fact(warehouse)
    return warehouse.read(FACT_TABLE).select(
        "video_id",
        "channel_id",
        "channel_name",
        "category",
        "view_count",
        "tags",
        "engagement_rate",
        "performance_tier",
        "duration_category",
        "collected_at",
    )


def repair_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair derived columns and channel details in the fact table, and flag the changed rows."""
    warehouse = create_warehouse(spark, start_from=data_dir)
    changed = repair_fact(warehouse).selectExpr("video_id", "true AS was_changed")
    repaired = warehouse.read(FACT_TABLE).select(
        "video_id",
        "channel_id",
        "channel_name",
        "upload_hour",
        "upload_day",
        "title_length",
        "title_word_count",
        "engagement_rate",
        "like_to_view_ratio",
        "comment_to_view_ratio",
        "subscriber_count",
        "total_video_count",
        "total_channel_views",
        "country",
        "performance_tier",
        "duration_category",
    )
    return repaired.join(changed, "video_id", "left").fillna({"was_changed": False})


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, clean and export in one run, and return the exported category summary."""
    warehouse = create_warehouse(spark, start_from=data_dir)
    refresh_all(read_table(spark, data_dir, "response_log"), warehouse)
    return read_bundle(spark, get_bundle_folder(warehouse))["category_summary"]


def _run_cleaning(spark: SparkSession, data_dir: str) -> cleaning.CleaningResult:
    return cleaning.clean_videos(*_read_videos_and_channels(spark, data_dir))


def _read_videos_and_channels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "videos"), read_table(
        spark, data_dir, "channels"
    )
