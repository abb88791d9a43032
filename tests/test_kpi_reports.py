"""Test the comparison and single-range KPI reports against known results."""

import json
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from spendmill import compare_report, kpi_report, single_report
from spendmill.operators import reports
from spendmill.operators.periods import ComparisonWindows
from spendmill.plans import reporting, reporting_sql
from spendmill.sources.datasets import read_facts
from tests.support import (
    assert_same_rows,
    fact,
    make_facts_df,
    fetch_sql_rows,
    collect_tuples,
)

TODAY = date(2025, 8, 30)


@pytest.fixture
def facts(spark):
    """Return one row on each boundary of both windows, one just outside them and one with a null date."""
    rows = [
        fact("2025-06-30", 145942.84, 4708, platform="Search"),
        fact("2025-06-01", 139093.31, 4854, platform="Social"),
        fact("2025-05-31", 135411.33, 4196, platform="Search"),
        fact("2025-05-02", 135411.33, 4196, platform="Social"),
        fact("2025-05-01", 999.0, 9),
        fact(None, 5.0, 5),
    ]
    return make_facts_df(spark, rows)


def collect_rounded_rows(report) -> list[tuple]:
    return [
        tuple(round(value, 10) if type(value) is float else value for value in row)
        for row in collect_tuples(report.rows)
    ]


def values(report) -> list:
    return [row[-1] for row in collect_rounded_rows(report)]


def test_compare_report(facts):
    report = compare_report(facts, TODAY)
    assert report.meta == {
        "mode": "compare",
        "anchor_date": date(2025, 6, 30),
        "days": 30,
        "group_by": [],
    }
    assert collect_rounded_rows(report) == [
        ("spend", 285036.15, 270822.66, 0.0524826468),
        ("conversions", 9562, 8392, 0.1394184938),
        ("revenue", 956200, 839200, 0.1394184938),
        ("CAC", 29.8092606149, 32.2715276454, -0.0762984343),
        ("ROAS", 3.3546622069, 3.098706733, 0.0826007415),
    ]


def test_single_range_by_platform(facts):
    report = single_report(facts, "2025-6-1", date(2025, 6, 30), " platform,,platform ")
    june_range = {"start": date(2025, 6, 1), "end": date(2025, 6, 30)}
    assert report.meta == {"mode": "single", **june_range, "group_by": ["platform"]}
    assert values(report)[:5] == [145942.84, 4708, 470800, 30.9989039932, 3.2259205042]
    assert values(report)[5:] == [139093.31, 4854, 485400, 28.6553996704, 3.4897436836]


def test_markdown_table(facts):
    [(table,)] = collect_tuples(
        reports.markdown_reports(facts, ComparisonWindows(date(2025, 6, 30)), [])
    )
    assert table.split("\n") == [
        "| metric | current_value | previous_value | pct_change |",
        "| --- | --- | --- | --- |",
        "| spend | 285,036.15 | 270,822.66 | +5.25% |",
        "| conversions | 9,562.00 | 8,392.00 | +13.94% |",
        "| revenue | 956,200.00 | 839,200.00 | +13.94% |",
        "| CAC | 29.81 | 32.27 | -7.63% |",
        "| ROAS | 3.35 | 3.10 | +8.26% |",
    ]


def test_payload_includes_arguments_and_preserves_nulls(facts):
    [(payload,)] = collect_tuples(
        reports.build_json_payloads(single_report(facts, "2020-01-01", "2020-01-02"))
    )
    assert json.loads(payload) == {
        "meta": {
            "mode": "single",
            "start": "2020-01-01",
            "end": "2020-01-02",
            "group_by": [],
        },
        "data": [
            {"metric": metric, "value": None}
            for metric in ("spend", "conversions", "revenue", "CAC", "ROAS")
        ],
    }


def test_deserialized_payloads_match_compare_report(spark, odd_dir):
    records = []
    for account, payload in collect_tuples(
        reporting.kpi_records_json(spark, odd_dir).orderBy(F.asc_nulls_last("account"))
    ):
        data = json.loads(payload)["data"]
        assert [record["account"] for record in data] == [account] * 5
        records += [tuple(record.values()) for record in data]
    assert_same_rows(
        records,
        fetch_sql_rows(odd_dir, reporting_sql.KPI_COMPARE_BY_ACCOUNT),
        ordered=True,
    )


def test_compare_report_matches_single_reports_regardless_of_row_order(spark, odd_dir):
    facts_df = read_facts(spark, odd_dir)
    shuffled_df = facts_df.repartition(7).sortWithinPartitions(F.rand(1))
    _, current, previous, _ = zip(
        *collect_tuples(compare_report(shuffled_df, date(2025, 7, 20), days=10).rows)
    )
    for actual, date_range in (
        (current, ("2025-07-11", "2025-07-20")),
        (previous, ("2025-07-01", "2025-07-10")),
    ):
        assert list(actual) == [
            value
            for _, value in collect_tuples(single_report(facts_df, *date_range).rows)
        ]


def test_group_totals_sum_to_grand_total(spark, odd_dir):
    report_args = (read_facts(spark, odd_dir), "2025-07-01", "2025-07-31")
    group_values = values(single_report(*report_args, group_by="account,device"))
    totals = [
        sum(filter(None, group_values[metric_index::5])) for metric_index in range(3)
    ]
    assert totals == pytest.approx(values(single_report(*report_args))[:3], rel=1e-12)


def test_future_rows_are_excluded_from_both_windows(facts):
    report = compare_report(facts, date(2025, 6, 1), days=1, revenue_per_conversion=2)
    assert report.meta["anchor_date"] == date(2025, 6, 1)
    assert collect_rounded_rows(report)[2][:3] == ("revenue", 2 * 4854, 2 * 4196)


@pytest.mark.parametrize(
    ("start", "end", "resolved"),
    [
        (None, "", (date(2025, 6, 1), date(2025, 6, 30))),
        ("2025-01-01", None, (date(2025, 1, 1), date(2025, 6, 30))),
        (None, "2030-01-30", (date(2030, 1, 1), date(2030, 1, 30))),
    ],
)
def test_default_dates(facts, start, end, resolved):
    meta = single_report(facts, start, end, today=TODAY).meta
    assert (meta["start"], meta["end"]) == resolved


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (("single", "2025-02-30", None), "not a date"),
        (("single", None, "06/30/2025"), "not a date"),
        (("single", "2025-07-01", "2025-06-30"), "after the end"),
        (
            ("single", None, None, "platform,Region"),
            "Region.*account.*campaign.*country.*device.*platform",
        ),
        (("trend",), "compare or single"),
    ],
)
def test_invalid_arguments_are_rejected(facts, arguments, complaint):
    with pytest.raises(ValueError, match=complaint):
        kpi_report(facts, *arguments)


@pytest.mark.parametrize(
    ("figures", "expected"),
    [
        ([(10.0, 0)], [10, 0, 0, None, 0]),
        ([(10.0, -1)], [10, -1, -100, None, -10]),
        ([(-10.0, 2)], [-10, 2, 200, -5, None]),
        ([(0.1, 1), (0.2, None), (-0.3, None)], [0, 1, 100, 0, None]),
        ([(None, 2)], [None, 2, 200, None, None]),
        ([(None, 2**62)] * 4, [None, 2**64, 100 * 2**64, None, None]),
    ],
)
def test_ratios_require_positive_denominator(spark, figures, expected):
    facts_df = make_facts_df(
        spark, [fact("2025-06-01", *measures) for measures in figures]
    )
    assert values(single_report(facts_df, today=TODAY)) == expected


def test_anchor_date_defaults_to_current_date_for_empty_table(spark):
    test_start_date = datetime.now(UTC).date()
    report = compare_report(make_facts_df(spark, []))
    assert (
        report.meta["anchor_date"] >= test_start_date and values(report) == [None] * 5
    )
