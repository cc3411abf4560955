"""Queries for the BI model's summaries and measures, and for CSV import and export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelmill.plans.exports import summarize_bundle, export_bundle, refresh_model
from reelmill.plans.imports import load_fact_records
from reelmill.reports import bi_model, categories, timing
from reelmill.reports.videos import VideoFilter
from reelmill.schemas import FACT
from reelmill.session import new_work_folder
from reelmill.sources.csv_files import export_csv, read_export
from reelmill.sources.tables import read_fact, read_table


def channels_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and means per channel."""
    return bi_model.channels_summary(read_fact(spark, data_dir))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs and view share per category."""
    return bi_model.category_summary(read_fact(spark, data_dir))


def timing_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return video count, mean engagement and mean views per weekday and hour."""
    return bi_model.timing_analysis(read_fact(spark, data_dir))


def performance_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each performance tier's share within each category."""
    return bi_model.performance_tiers(read_fact(spark, data_dir))


def star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every video joined with its channel, category, upload slot and tier metrics."""
    return bi_model.star_view(read_fact(spark, data_dir))


def slice_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean engagement and viral percentage for every slicer combination."""
    return bi_model.compute_slice_measures(read_fact(spark, data_dir))


def month_over_month(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ("category",)
) -> DataFrame:
    """Compare the latest publish month's views with the prior month's, overall and per category."""
    return timing.month_over_month(read_fact(spark, data_dir), by)


def slice_view_growth(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] | None = None,
    filters: VideoFilter = VideoFilter(),
) -> DataFrame:
    """Return the latest month's view growth for every slicer combination."""
    slicers = bi_model.SLICERS if by is None else {column: column for column in by}
    return bi_model.compute_slice_view_growth(
        read_fact(spark, data_dir), slicers, filters
    )


def top_category_by_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most viewed category."""
    return categories.get_top_category_by_views(read_fact(spark, data_dir))


def export_bi_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact table and its four summaries as CSV, and return counts from the files."""
    folder = new_work_folder(spark, "bi")
    export_bundle(read_fact(spark, data_dir), folder)
    return summarize_bundle(spark, folder)


def bi_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five exports, load them, and check the BI model's four relationships."""
    return refresh_model(read_fact(spark, data_dir), new_work_folder(spark, "bi"))


def export_fact_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact table as CSV and return the rows read back from the files."""
    folder = new_work_folder(spark, "fact_csv")
    export_csv(read_fact(spark, data_dir), folder)
    return read_export(spark, folder, FACT)


def import_fact_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a hand-edited fact export, quarantine malformed records, and return the valid rows."""
    records = read_table(spark, data_dir, "csv_records")
    return load_fact_records(records, new_work_folder(spark, "fact_import"))
