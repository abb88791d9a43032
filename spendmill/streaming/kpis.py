"""Incrementally maintain KPI tables from a stream of fact rows.

Rows can arrive weeks late and must still be counted, so none of these jobs uses a watermark. Low-cardinality aggregates
live in Spark's state store. Aggregates whose keys grow with the number of accounts live in a stored table, where each
batch updates only the affected months.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmill.functions.dates import month_of
from spendmill.functions.measures import kpi_columns
from spendmill.operators import periods
from spendmill.operators.kpis import comparison_rows
from spendmill.operators.merging import KeyedTable
from spendmill.operators.restatements import LATEST_RECORD_ORDER, get_latest_records
from spendmill.operators.upkeep import (
    merge_daily_sums,
    compute_daily_delta,
    aggregate_daily_sums,
    daily_table,
)
from spendmill.schema import COMPARISON_SCHEMA, FACT_KEY, FACT_SCHEMA
from spendmill.sources.stored_table import StoredTable
from spendmill.streaming.runner import (
    process_available_batches,
    get_markers_if_uncommitted,
)

_CURRENT_VERSION_MARKER = "version of the current rows"


def maintain_daily_kpis(
    facts: DataFrame, state_dir: str, by: Sequence[str]
) -> DataFrame:
    """Upsert each batch's updated daily sums into `<state_dir>/daily`, and return the KPIs per date and group."""
    table = daily_table(facts.sparkSession, f"{state_dir}/daily", by)

    def upsert_daily_sums(updates_df: DataFrame, _: int) -> None:
        # Spark does not rebalance within a stateful stream, so every task would write a file for every month.
        table.upsert(updates_df.repartition(month_of("date")))

    process_available_batches(
        aggregate_daily_sums(facts, by),
        upsert_daily_sums,
        f"{state_dir}/checkpoint",
        "update",
    )
    return table.read().select("date", *by, "row_count", *kpi_columns())


def maintain_comparison(
    facts: DataFrame, state_dir: str, by: Sequence[str], today: date | None = None
) -> DataFrame:
    """After each batch, publish every group's 30-day comparison with its anchor_date to `<state_dir>/comparison`.

    A new date shifts the windows of all groups, so state is stored as daily sums, from which any window can be derived.
    """
    spark = facts.sparkSession
    checkpoint_dir = f"{state_dir}/checkpoint"
    daily = daily_table(spark, f"{state_dir}/daily", by)

    def build_comparison(anchor: date) -> DataFrame:
        sums = periods.window_totals(
            daily.stored.scan(), periods.ComparisonWindows(anchor), by
        )
        return comparison_rows(sums, [F.lit(anchor).alias("anchor_date"), *by])

    dimensions_ddl = "".join(f"{name} string, " for name in by)
    schema = f"anchor_date date, {dimensions_ddl}{COMPARISON_SCHEMA}"
    published = StoredTable.open_or_create(spark, f"{state_dir}/comparison", schema)

    def merge_and_publish(batch_df: DataFrame, batch_id: int) -> None:
        if markers := get_markers_if_uncommitted(
            daily.stored, checkpoint_dir, batch_id
        ):
            merge_daily_sums(daily, aggregate_daily_sums(batch_df, by), markers)
        published.write(
            build_comparison(periods.anchor_date(daily.stored.scan(), today)),
            replacing=published.parts,
        )

    process_available_batches(
        facts.select("date", *by, "spend", "conversions"),
        merge_and_publish,
        checkpoint_dir,
    )
    return published.read()


def maintain_restated_kpis(
    facts: DataFrame, state_dir: str, by: Sequence[str]
) -> DataFrame:
    """Maintain the latest record per key in `<state_dir>/current`, and their monthly sums in `<state_dir>/monthly`.

    The sums are adjusted by the rows added and removed since the last merged version, so replaying a batch is
    idempotent. Returns the KPIs per month and group.
    """
    current = KeyedTable(
        facts.sparkSession, f"{state_dir}/current", FACT_SCHEMA, FACT_KEY
    )
    monthly = daily_table(facts.sparkSession, f"{state_dir}/monthly", by)

    def apply_restatements(batch_df: DataFrame, _: int) -> None:
        current.upsert(
            get_latest_records(batch_df),
            newest_by=LATEST_RECORD_ORDER,
            in_date_ranges=True,
        )
        added, removed = current.stored.changes_since(
            monthly.stored.marks.get(_CURRENT_VERSION_MARKER, 0)
        )
        changes = added.union(removed.withColumn("sign", -F.col("sign"))).withColumn(
            "date", month_of("date")
        )
        delta = compute_daily_delta(
            changes.filter("sign > 0"), changes.filter("sign < 0"), by
        )
        merge_daily_sums(
            monthly, delta, {_CURRENT_VERSION_MARKER: current.stored.version}
        )

    process_available_batches(facts, apply_restatements, f"{state_dir}/checkpoint")
    sums = monthly.read().withColumnsRenamed(
        {"date": "month", "row_count": "key_count"}
    )
    return sums.select(*by, "month", "key_count", *kpi_columns())
