"""Format KPI comparisons as human-readable text and export reports for downstream tools."""

import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmill.functions.formatting import (
    display_number,
    fixed,
    format_markdown_table,
    signed_percent,
)
from spendmill.functions.literals import array_literal
from spendmill.functions.measures import (
    METRICS,
    round_to_cents,
    compute_kpis,
    relative_change,
)
from spendmill.operators import periods
from spendmill.operators.kpis import GroupBy, KpiReport, comparison_rows, kpi_report
from spendmill.operators.periods import ComparisonWindows
from spendmill.operators.running import with_running_totals
from spendmill.sources import exports
from spendmill.sources.scratch import materialize

_FORMATS = {
    "json": (exports.write_json, exports.read_json),
    "csv": (exports.write_csv, exports.read_csv),
}


def format_report_values(df: DataFrame) -> DataFrame:
    """Format a report's double columns as strings. Nulls become empty strings."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    formatted_cols = {
        name: (signed_percent if name == "pct_change" else display_number)(F.col(name))
        for name in double_cols
    }
    return df.withColumns(
        {name: F.coalesce(text, F.lit("")) for name, text in formatted_cols.items()}
    )


def format_comparison(
    facts_df: DataFrame, windows: ComparisonWindows, by: Sequence[str]
) -> DataFrame:
    """Return the comparison with its values formatted as current_text, previous_text and change_text."""
    comparison_df = comparison_rows(
        _round_spend_to_cents(periods.window_totals(facts_df, windows, by)), by
    )
    return format_report_values(comparison_df).toDF(
        *by, "metric", "current_text", "previous_text", "change_text"
    )


def text_report(
    facts_df: DataFrame,
    mode: str = "compare",
    start: date | str | None = None,
    end: date | str | None = None,
    group_by: GroupBy = None,
    today: date | None = None,
) -> KpiReport:
    """Render a report as an aligned text table of `line_no` and `line`. Lines 1 and 2 are the header and separator."""
    report = kpi_report(
        facts_df,
        mode,
        start,
        end,
        group_by,
        today,
        arrange=lambda df, _: _round_spend_to_cents(df),
    )
    formatted_df = materialize(format_report_values(report.rows))
    headers = report.rows.columns
    widths = formatted_df.agg(
        *[F.greatest(F.max(F.length(name)), F.lit(len(name))) for name in headers]
    ).first()
    header_lines = [
        " | ".join(map(str.ljust, headers, widths)),
        "-+-".join("-" * width for width in widths),
    ]
    header_df = facts_df.sparkSession.range(1, 3, numPartitions=1).toDF("line_no")
    header_df = header_df.withColumn(
        "line", F.elt(F.col("line_no").cast("int"), *map(F.lit, header_lines))
    )

    metric_order = F.array_position(array_literal(METRICS), F.col("metric"))
    numbered_df = with_running_totals(
        formatted_df,
        [*map(F.asc_nulls_last, report.meta["group_by"]), metric_order],
        {"row": F.lit(1)},
    )
    padded_cols = [
        F.rpad(F.coalesce(name, F.lit("")), width, " ")
        for name, width in zip(headers, widths)
    ]
    return KpiReport(
        header_df.union(
            numbered_df.select(F.col("row") + 2, F.concat_ws(" | ", *padded_cols))
        ),
        report.meta,
    )


def markdown_reports(
    facts_df: DataFrame, windows: ComparisonWindows, by: Sequence[str]
) -> DataFrame:
    """Render each group's comparison as a Markdown table."""
    return with_markdown(periods.window_totals(facts_df, windows, by)).select(
        *by, "report"
    )


def with_markdown(totals_df: DataFrame) -> DataFrame:
    """Add a `report` column with a Markdown comparison table built from each row's current and previous totals."""
    kpis_df = _round_spend_to_cents(totals_df).withColumns(
        {
            "_current": F.array(*compute_kpis().values()),
            "_previous": F.array(*compute_kpis("previous_").values()),
        }
    )
    table_rows = []
    for index, metric in enumerate(METRICS):
        current = F.get("_current", index)
        previous = F.get("_previous", index)
        table_rows.append(
            [
                F.lit(metric),
                fixed(current, 2),
                fixed(previous, 2),
                signed_percent(relative_change(current, previous)),
            ]
        )
    report = format_markdown_table(
        ["metric", "current_value", "previous_value", "pct_change"], table_rows
    )
    return kpis_df.withColumn("report", report).drop("_current", "_previous")


def build_json_payloads(report: KpiReport) -> DataFrame:
    """Build a JSON `payload` per group, containing the report's `meta` and the group's five metric records as `data`."""
    metric_order = F.array_position(array_literal(METRICS), F.col("metric"))
    records = F.sort_array(
        F.collect_list(
            F.struct(metric_order, F.struct(*report.rows.columns).alias("record"))
        )
    )["record"]
    meta = F.lit(json.dumps(report.meta, default=str))
    data = F.to_json(records, exports.KEEP_NULLS)
    payload = F.format_string('{"meta": %s, "data": %s}', meta, data)
    return report.rows.groupBy(*report.meta["group_by"]).agg(payload.alias("payload"))


def export_report(
    facts_df: DataFrame,
    path: str,
    file_format: str,
    mode: str = "compare",
    start: date | str | None = None,
    end: date | str | None = None,
    group_by: GroupBy = None,
    today: date | None = None,
) -> KpiReport:
    """Write a report as JSON or CSV, overwriting any export at `path`, and return it with the rows read back.

    Groups are left unordered to avoid a sort.
    """
    if file_format not in _FORMATS:
        raise ValueError(
            f"The format is one of {sorted(_FORMATS)}, not {file_format!r}"
        )
    write, read = _FORMATS[file_format]
    report = kpi_report(
        facts_df, mode, start, end, group_by, today, arrange=lambda df, _: df
    )
    write(report.rows, path)
    return KpiReport(read(facts_df.sparkSession, path, report.rows.schema), report.meta)


def _round_spend_to_cents(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: round_to_cents(name)
            for name in ("spend", "previous_spend")
            if name in df.columns
        }
    )
