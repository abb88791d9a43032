"""Table maintenance: refresh daily aggregates, deduplicate the fact table and compact small files."""

from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmill.functions.measures import ADDITIVE_MEASURES, SUMS_SCHEMA
from spendmill.operators import periods
from spendmill.operators.merging import KeyedTable
from spendmill.operators.skew import aggregate_by_key_range
from spendmill.schema import FIELDS, FILE_NAME
from spendmill.sources.stored_table import StoredTable, period_of, save_table

# Daily tables store a row count and a non-null count per measure, to detect when deletes leave a sum with no values.
_COUNTS = ("row_count", *(f"{name}_count" for name in ADDITIVE_MEASURES))
_TOTALS = (*_COUNTS, *ADDITIVE_MEASURES)

_MERGED_UNTIL = "merged_until_micros"
_MERGED_ROWS = "merged_rows"
_MERGED_VERSION = "merged_version"


def daily_table(spark: SparkSession, path: str, by: Sequence[str]) -> KeyedTable:
    """Open a table of counts and exact sums per date and group. Ratios are not stored because they are non-additive."""
    columns = [
        "date date",
        *(f"{name} string" for name in by),
        *(f"{name} bigint" for name in _COUNTS),
        SUMS_SCHEMA,
    ]
    return KeyedTable(spark, path, ", ".join(columns), ["date", *by])


def aggregate_daily_sums(facts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate batch or streaming fact rows to the `daily_table` schema."""
    counts = [
        F.count(column).alias(name)
        for column, name in zip(("*", *ADDITIVE_MEASURES), _COUNTS)
    ]
    return periods.aggregate_totals(
        periods.drop_null_dates(facts), ["date", *by], *counts
    )


def merge_daily_sums(
    table: KeyedTable, sums: DataFrame, progress_markers: Mapping[str, int]
) -> None:
    """Add sums, which may be negative, to a `daily_table`. Groups whose row count drops to zero are deleted."""

    def finalize_totals(totals: DataFrame) -> DataFrame:
        nullable_sums = {
            name: F.when(F.col(f"{name}_count") > 0, F.col(name))
            for name in ADDITIVE_MEASURES
        }
        return totals.filter("row_count > 0").withColumns(nullable_sums)

    table.accumulate(sums, progress_markers, finalize_totals)


def compute_daily_delta(
    added: DataFrame, removed: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the daily sums of added fact rows minus those of removed rows, for groups that gained or lost rows.

    A row that was only moved has the same source file and load time on both sides, so it cancels out.
    """
    load_keys = [*by, FILE_NAME, "load_date"]
    return _combine_daily_sums(
        _subtract_daily_sums(
            aggregate_daily_sums(added, load_keys),
            aggregate_daily_sums(removed, load_keys),
            load_keys,
        ),
        by,
    )


def refresh_daily(
    facts: StoredTable | DataFrame,
    path: str,
    by: Sequence[str],
    loaded_before: datetime | None = None,
) -> KeyedTable:
    """Incrementally refresh the daily table at `path` so that it matches a full rebuild from the facts.

    Progress markers are committed with the sums, so repeated or restarted refreshes are idempotent. For a StoredTable,
    only parts changed since the last refresh are read. For a DataFrame, rows loaded since then (and before
    `loaded_before`) are added; if the count of previously merged rows has changed, the sums are recomputed in full.
    """
    if isinstance(facts, DataFrame):
        return _refresh_by_load_time(
            facts, daily_table(facts.sparkSession, path, by), by, loaded_before
        )
    if loaded_before:
        raise ValueError(
            "A stored table is merged by its versions, not up to a load time"
        )
    table = daily_table(facts.spark, path, by)
    progress_markers = {_MERGED_VERSION: facts.version}
    if (merged_version := _get_progress_marker(table, _MERGED_VERSION)) is None:
        merge_daily_sums(
            table, aggregate_daily_sums(facts.read(), by), progress_markers
        )
    elif merged_version < facts.version:
        merge_daily_sums(
            table,
            compute_daily_delta(*facts.changes_since(merged_version), by),
            progress_markers,
        )
    return table


def _get_progress_marker(table: KeyedTable, marker_name: str) -> int | None:
    if table.stored.version and marker_name not in table.stored.marks:
        raise ValueError(
            f"The table at {table.stored.path} follows another kind of source"
        )
    return table.stored.marks.get(marker_name)


def _refresh_by_load_time(
    facts: DataFrame,
    table: KeyedTable,
    by: Sequence[str],
    loaded_before: datetime | None,
) -> KeyedTable:
    load_date = F.col("load_date")
    high_watermark = _get_progress_marker(table, _MERGED_UNTIL)
    is_merged = (
        F.lit(False)
        if high_watermark is None
        else load_date <= F.timestamp_micros(F.lit(high_watermark))
    )
    facts = (
        facts.filter(is_merged | (load_date < loaded_before))
        if loaded_before
        else facts
    )
    load_stats = facts.agg(
        F.count("*"), F.count_if(is_merged), F.unix_micros(F.max(load_date))
    )
    row_count, merged_count, latest_load_micros = load_stats.first()
    progress_markers = {_MERGED_UNTIL: latest_load_micros or 0, _MERGED_ROWS: row_count}
    if merged_count != table.stored.marks.get(_MERGED_ROWS, 0):
        merge_daily_sums(
            table,
            _subtract_daily_sums(aggregate_daily_sums(facts, by), table.read(), by),
            progress_markers,
        )
    elif row_count > merged_count:
        merge_daily_sums(
            table, aggregate_daily_sums(facts.filter(~is_merged), by), progress_markers
        )
    return table


def _combine_daily_sums(sums: DataFrame, by: Sequence[str]) -> DataFrame:
    return sums.groupBy("date", *by).agg(*[F.sum(name).alias(name) for name in _TOTALS])


def _subtract_daily_sums(
    left: DataFrame, right: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Subtract the daily sums in `right` from `left`, keeping only the groups that differ."""
    delta = _combine_daily_sums(
        left.unionByName(right.withColumns({name: -F.col(name) for name in _TOTALS})),
        by,
    )
    return delta.filter(" OR ".join(f"{name} != 0" for name in _TOTALS))


def compact(facts: DataFrame, path: str) -> DataFrame:
    """Deduplicate the facts on all ten fields and write them to `path`, partitioned by month.

    The earliest loaded row of each group is kept, with the group's row count in `copies`. The source is not modified,
    and the new table is published atomically.
    """
    first_load = F.min(F.struct("load_date", "source_file_name"))
    deduplicated = aggregate_by_key_range(
        facts, FIELDS, first_load.alias("first"), F.count("*").alias("copies")
    )
    return save_table(
        deduplicated.select(*FIELDS, "first.*", "copies"),
        path,
        split_by="date",
        in_date_ranges=True,
    )


def compact_fragmented_partitions(table: StoredTable, max_parts: int = 16) -> None:
    """Rewrite partitions that appends have fragmented into more than `max_parts` parts, to keep reads fast."""
    part_counts = Counter(map(period_of, table.parts))
    if fragmented_parts := [
        part for part in table.parts if part_counts[period_of(part)] > max_parts
    ]:
        table.write(table.read(fragmented_parts), replacing=fragmented_parts)
