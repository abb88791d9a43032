"""Build reports from a fact table location, which may hold a stored table or plain Parquet written by another tool."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendmill.operators import periods, reports
from spendmill.operators.kpis import GroupBy, KpiReport, parse_date_arg
from spendmill.sources.folders import Folder, publish
from spendmill.sources.stored_table import StoredTable

FORMATS = ("table", "json", "csv")

# External Parquet may use other types for these columns, such as timestamps, decimals or narrower integers.
_REPORTED_TYPES = {"date": "date", "spend": "double", "conversions": "bigint"}


def open_facts(
    spark: SparkSession,
    location: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Read the facts at `location` in place. For a stored table, prune partitions older than the report range.

    The range begins at `start`. By default it covers two windows ending at the earlier of `end` (or today) and the
    latest date with data.
    """
    folder = Folder(spark, location)
    if not folder.has(""):
        raise FileNotFoundError(f"There is no table at {location}")
    if not folder.has("versions"):
        facts = spark.read.parquet(folder.path)
        if missing_columns := sorted(_REPORTED_TYPES.keys() - set(facts.columns)):
            raise ValueError(
                f"The table at {location} lacks {', '.join(missing_columns)}"
            )
        return facts.withColumns(
            {
                name: facts[name].cast(data_type)
                for name, data_type in _REPORTED_TYPES.items()
            }
        )
    table = StoredTable(spark, location)
    earliest_anchor = min(end or periods.utc_today(), table.latest_period or date.max)
    return table.scan(
        table.parts_since(
            min(
                start or periods.ComparisonWindows(earliest_anchor).previous_start,
                earliest_anchor,
            )
        )
    )


def build_warehouse_report(
    spark: SparkSession,
    location: str,
    mode: str = "compare",
    start: date | str | None = None,
    end: date | str | None = None,
    group_by: GroupBy = None,
    today: date | None = None,
    file_format: str = "table",
    output_dir: str | None = None,
) -> KpiReport:
    """Build a report from the warehouse at `location` without modifying it. `meta` records the location as the source.

    The table format returns one row per numbered line of text. If `output_dir` is set (required for json and csv),
    the report is written to `<output_dir>/current`.
    Raises ValueError for an unknown mode, format or dimension, an invalid date, or a start after the end.
    """
    if file_format not in FORMATS:
        raise ValueError(
            f"The format is one of {', '.join(FORMATS)}, not {file_format!r}"
        )
    if file_format != "table" and not output_dir:
        raise ValueError(f"The format {file_format} needs an output folder")
    start = parse_date_arg(start)
    end = parse_date_arg(end)
    if start and end and start > end:
        raise ValueError(f"The start, {start}, is after the end, {end}")
    if mode != "single":
        start = end = None
    facts = open_facts(spark, location, start, end or today)
    if file_format == "table":
        report = reports.text_report(facts, mode, start, end, group_by, today)
        if output_dir:
            publish(
                spark,
                output_dir,
                report.rows.orderBy("line_no").select("line").write.text,
            )
    else:
        report = reports.export_report(
            facts, output_dir, file_format, mode, start, end, group_by, today
        )
    return KpiReport(report.rows, report.meta | {"source": location})
