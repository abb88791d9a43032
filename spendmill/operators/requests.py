"""Validate and answer a table of KPI requests (request_id, requested_at, mode, start_date, end_date, group_by)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmill.functions.dates import ISO_FORMAT, parse_date, utc_day
from spendmill.functions.literals import array_literal
from spendmill.functions.text import strip
from spendmill.operators.batch_reports import (
    REPORT_KEY,
    build_grouping_mask,
    report_totals,
)
from spendmill.operators.kpis import comparison_rows
from spendmill.operators.periods import WINDOW_DAYS, DateSpan, date_span
from spendmill.operators.skew import Lookup, get_shuffle_partitions
from spendmill.schema import DIMENSIONS

REJECTION_REASONS = {
    "bad_date": "start_date and end_date must be real dates of the form yyyy-M-d",
    "bad_range": "the start is after the end",
    "bad_group_by": f"group_by may only name {', '.join(sorted(DIMENSIONS))}",
}


def resolve_requests(
    requests_df: DataFrame, facts_df: DataFrame, span: DateSpan | None = None
) -> DataFrame:
    """Resolve each request's mode and status (ok or a `REJECTION_REASONS` key), plus its dates and dimensions if valid.

    Any mode other than single is treated as compare, which ignores the other arguments. Missing dates default to the
    30 days ending on the anchor date: the earlier of the request date and the latest date with data. Pass the facts'
    `date_span` to avoid a scan.
    """
    is_single = F.col("is_single")
    start = F.col("start")
    end = F.col("end")
    dimensions = F.col("names")
    anchor = F.least(utc_day("requested_at"), F.lit((span or date_span(facts_df))[1]))

    def resolve_date(column: str, default: Column) -> Column:
        text = F.col(column)
        return F.when(
            is_single & (text != ""), parse_date(text, [ISO_FORMAT], years=(1, 9999))
        ).otherwise(default)

    raw_dimensions = F.split(
        F.coalesce(F.when(is_single, F.col("group_by")), F.lit("")), ","
    )
    status = (
        F.when(start.isNull() | end.isNull(), "bad_date")
        .when(start > end, "bad_range")
        .when(
            F.size(F.array_except(dimensions, array_literal(DIMENSIONS))) > 0,
            "bad_group_by",
        )
        .otherwise("ok")
    )
    resolved_cols = {
        "start_date": start,
        "end_date": end,
        "group_by": F.array_join(dimensions, ","),
    }
    return (
        requests_df.withColumn("is_single", F.col("mode").rlike(r"(?i)\Asingle\z"))
        .withColumn("end", resolve_date("end_date", anchor))
        .withColumn(
            "start", resolve_date("start_date", F.date_sub(end, WINDOW_DAYS - 1))
        )
        .withColumn(
            "names",
            F.array_distinct(F.array_remove(F.transform(raw_dimensions, strip), "")),
        )
        .withColumn("status", status)
        .select(
            "request_id",
            F.when(is_single, "single").otherwise("compare").alias("mode"),
            "status",
            *[
                F.when(F.col("status") == "ok", value).alias(name)
                for name, value in resolved_cols.items()
            ],
        )
    )


def get_rejected_requests(resolved_df: DataFrame) -> DataFrame:
    """Return the resolved requests that failed validation, with a human-readable reason."""
    reasons = F.create_map(
        *[F.lit(text) for entry in REJECTION_REASONS.items() for text in entry]
    )
    return resolved_df.filter("status != 'ok'").select(
        "request_id", "status", reasons[F.col("status")].alias("reason")
    )


def answer(
    resolved_df: DataFrame, facts_df: DataFrame, span: DateSpan | None = None
) -> DataFrame:
    """Return five metric rows per group for each valid request. Requests with identical arguments are computed once."""
    valid_df = resolved_df.filter("status = 'ok'").select(
        "request_id",
        build_grouping_mask(F.split("group_by", ",")).alias("grouping"),
        "start_date",
        "end_date",
        F.when(F.col("mode") == "compare", F.date_sub("start_date", WINDOW_DAYS)).alias(
            "previous_start"
        ),
    )
    totals_lookup = Lookup(
        report_totals(facts_df, valid_df, span or date_span(facts_df)), REPORT_KEY
    )
    # The join fans each request out into many rows, so repartition even when there are few requests.
    totals_df = totals_lookup.join(
        valid_df.repartition(get_shuffle_partitions(facts_df), "request_id")
    )
    return comparison_rows(totals_df, ["request_id", *DIMENSIONS]).withColumnRenamed(
        "current_value", "value"
    )
