"""Job that exports the fact table and its four summaries as CSV datasets for a BI tool."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from reelmill.operators.sizes import create_local_dataframe
from reelmill.operators.totals import slice_totals
from reelmill.reports import bi_model
from reelmill.schemas import SCHEMAS
from reelmill.session import run_concurrently
from reelmill.sources.csv_files import read_csv, write_csv, write_manifest
from reelmill.sources.folders import VersionedFolder
from reelmill.sources.tables import FACT_TABLE, conform_to_schema

# Video count column of each summary.
_VIDEO_COUNT_COLUMNS = {
    "channels_summary": "videos_count",
    "category_summary": "total_videos",
    "timing_analysis": "videos_count",
    "performance_tiers": "videos_count",
}


def export_bundle(fact: DataFrame, folder: str) -> str:
    """Write all five exports as one new version that supersedes the last, and return its path."""
    slices = slice_totals(fact)
    exports = {
        FACT_TABLE: fact,
        "channels_summary": bi_model.channels_summary(fact),
        "category_summary": bi_model.category_summary(slices),
        "timing_analysis": bi_model.timing_analysis(slices),
        "performance_tiers": bi_model.performance_tiers(slices),
    }
    with VersionedFolder(fact.sparkSession, folder).new_version() as path:

        def write_dataset(name: str) -> None:
            write_csv(conform_to_schema(exports[name], name), f"{path}/{name}")

        run_concurrently(
            fact.sparkSession, [partial(write_dataset, name) for name in exports]
        )
    write_manifest(
        fact.sparkSession, path, {name: f"{path}/{name}" for name in exports}
    )
    return path


def refresh_model(fact: DataFrame, folder: str) -> DataFrame:
    """Export the bundle, load it as a BI tool would, and report on the model's relationships."""
    export_bundle(fact, folder)
    exports = read_bundle(fact.sparkSession, folder)
    return bi_model.check_relationships(exports[FACT_TABLE], exports)


def read_bundle(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the five current exports with their declared schemas, keyed by name."""
    path = VersionedFolder(spark, folder).current()

    def read_dataset(name: str) -> DataFrame:
        return read_csv(spark, f"{path}/{name}", SCHEMAS[name])

    # Summaries have no null keys, so their empty CSV fields represent empty strings.
    return {FACT_TABLE: read_dataset(FACT_TABLE)} | {
        name: read_dataset(name).fillna("") for name in _VIDEO_COUNT_COLUMNS
    }


def summarize_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Read each export back and return its row count and the number of videos it covers."""
    exports = read_bundle(spark, folder)
    count_dfs = [
        df.select(lit(name), lit(1), _VIDEO_COUNT_COLUMNS.get(name, lit(1)))
        for name, df in exports.items()
    ]
    zero_counts = create_local_dataframe(
        spark,
        [(name, 0, 0) for name in exports],
        "export_name string, records int, videos bigint",
    )
    return (
        reduce(DataFrame.union, count_dfs, zero_counts)
        .groupBy("export_name")
        .agg(
            F.sum("records").alias("row_count"), F.sum("videos").alias("videos_covered")
        )
    )
