"""End-to-end pipeline: ingest, clean and export in one run."""

from pyspark.sql import DataFrame

from reelmill.plans.cleaning import refresh_fact
from reelmill.plans.collection import collect_and_report
from reelmill.plans.exports import export_bundle
from reelmill.sources.tables import FACT_TABLE
from reelmill.sources.warehouse import Warehouse


def get_bundle_folder(warehouse: Warehouse) -> str:
    """Return the path of the warehouse's BI export folder."""
    return warehouse.path("exports", "bi")


def refresh_all(log: DataFrame, warehouse: Warehouse) -> str:
    """Run the pipeline from landed API responses to BI exports, and return the export path.

    Stages exchange data only through warehouse tables, so each can also run independently.
    Rerunning after a failure at any point produces the same outputs.
    """
    collect_and_report(log, warehouse)
    refresh_fact(warehouse)
    return export_bundle(warehouse.read(FACT_TABLE), get_bundle_folder(warehouse))
