"""Jobs that write the fact table by cleaning stored videos or repairing existing rows."""

from pyspark.sql import DataFrame

from reelmill.operators.cleaning import clean_videos
from reelmill.operators.repair import get_repaired_rows
from reelmill.session import run_concurrently
from reelmill.sources.csv_files import export_csv
from reelmill.sources.results import write_report
from reelmill.sources.tables import FACT_TABLE
from reelmill.sources.warehouse import Warehouse


def refresh_fact(warehouse: Warehouse) -> DataFrame:
    """Clean all stored videos, upsert them into the fact table, and return the cleaning report.

    Fact rows are never deleted, even if their video no longer passes validation. The newly cleaned
    rows are exported to ``exports/cleaned_videos`` and the report is saved to ``results/cleaning``.
    """
    fact = warehouse.table(FACT_TABLE)
    result = clean_videos(warehouse.read("videos"), warehouse.read("channels"))
    staged = fact.stage(result.rows, bulk=True)
    *_, report = run_concurrently(
        warehouse.spark,
        [
            lambda: fact.merge(staged),
            lambda: export_csv(
                staged.rows, warehouse.path("exports", "cleaned_videos")
            ),
            lambda: write_report(result.report, warehouse.path("results", "cleaning")),
        ],
    )
    return report


def repair_fact(warehouse: Warehouse) -> DataFrame:
    """Repair derived columns and channel details in the fact table and return the changed rows.

    Only changed rows are upserted, so a small repair does not rewrite a large table.
    """
    fact = warehouse.table(FACT_TABLE)
    staged = fact.stage(get_repaired_rows(fact.read(), warehouse.read("channels")))
    fact.merge(staged)
    return staged.rows
