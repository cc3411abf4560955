"""Jobs that import external data. Malformed records are quarantined instead of failing the job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from reelmill.operators.joins import join_summary
from reelmill.operators.keyed import deduplicate_by_key
from reelmill.sources.backup import broken_lines, parse_backup_lines
from reelmill.sources.csv_files import parse_fact_records
from reelmill.sources.results import new_results
from reelmill.sources.warehouse import Warehouse


def load_backup(lines: DataFrame, folder: str) -> DataFrame:
    """Parse backup lines, write the ``calls`` and ``broken_lines`` results, and return the calls."""
    with new_results(lines.sparkSession, folder) as write_result:
        calls = write_result("calls", parse_backup_lines(lines))
        write_result("broken_lines", broken_lines(calls))
    return calls


def load_fact_records(records: DataFrame, folder: str) -> DataFrame:
    """Parse CSV records, write the ``rows`` and ``broken_records`` results, and return valid rows.

    Parsing a record costs far more than shuffling its record number, so only records that produced
    no row are parsed again to determine the error.
    """
    join_keys = ["record_no"]
    with new_results(records.sparkSession, folder) as write_result:
        valid_rows = write_result("rows", parse_fact_records(records).rows)
        rejected_keys = (
            records.select(join_keys).exceptAll(valid_rows.select(join_keys)).distinct()
        )
        records_to_reparse = join_summary(
            records,
            rejected_keys,
            join_keys,
            "left_semi",
            spread_by=["csv_text"],
            nulls_match=True,
        )
        write_result("broken_records", parse_fact_records(records_to_reparse).broken)
    return valid_rows


def load_table(df: DataFrame, warehouse: Warehouse, table_name: str) -> None:
    """Drop rows with null keys, deduplicate by key on the latest ``collected_at``, and upsert."""
    table = warehouse.table(table_name)
    latest_first = [desc("collected_at"), *table.schema.names]
    table.upsert(
        deduplicate_by_key(df.dropna(subset=table.key), table.key, latest_first)
    )
