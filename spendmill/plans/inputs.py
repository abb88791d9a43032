"""Inputs shared across job modules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendmill.operators.loading import fact_table
from spendmill.operators.periods import ComparisonWindows, anchored_windows
from spendmill.sources.datasets import read_facts, table_path
from spendmill.sources.scratch import resolve_work_folder
from spendmill.sources.stored_table import StoredTable

# Snapshot date of the input tables. Reports use it as "today" so that they are reproducible.
REPORT_DATE = date(2025, 8, 30)


def read_facts_and_windows(
    spark: SparkSession, data_dir: str, today: date
) -> tuple[DataFrame, ComparisonWindows]:
    facts = read_facts(spark, data_dir)
    return facts, anchored_windows(facts, today)


def open_warehouse(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> StoredTable:
    """Open the target fact table for loads. It is initialized from the input table without copying any data."""
    return fact_table(
        spark,
        f"{resolve_work_folder(spark, work_dir)}/ads_spend",
        adopt=table_path(data_dir, "ads_spend"),
    )
