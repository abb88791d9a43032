"""Test jobs against hand-computed results, using small inputs that cover both sides of every boundary and tie."""

from datetime import date, timedelta

import pytest

from spendmill.operators import batch_reports
from spendmill.plans import modelling, reporting, upkeep
from tests.support import (
    assert_same_rows,
    fact,
    make_facts_df,
    make_df,
    collect_tuples,
    utc,
)

ANCHOR = date(2025, 6, 30)
MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)


def make_fact_days_ago(days: int, *measures, **overrides) -> dict:
    return fact(ANCHOR - timedelta(days), *measures, **overrides)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, rows):
        make_facts_df(spark, rows).write.parquet(
            f"{tmp_path}/{job.__name__}/ads_spend.parquet"
        )
        return job(spark, f"{tmp_path}/{job.__name__}")

    return run_job


def test_backfill_windows_count_calendar_days(run):
    rows = [
        make_fact_days_ago(0, 1.0),
        make_fact_days_ago(29, 2.0),
        make_fact_days_ago(30, 4.0),
        make_fact_days_ago(59, 8.0),
        make_fact_days_ago(60, 16.0),
        make_fact_days_ago(0, None, account=None),
    ]
    result = run(reporting.kpi_compare_backfill, [*rows, fact("2025-08-31")])
    assert result.count() == 6
    assert_same_rows(
        collect_tuples(result.filter(result.anchor_date == ANCHOR).drop("anchor_date")),
        [
            ("Shop", 3.0, 2, 1.5, 200 / 3, 12.0, 2, 6.0, 200 / 12, -0.75, 3.0),
            (None, None, 1, *[None] * 8),
        ],
    )


def test_spend_outlier_does_not_affect_later_windows(run):
    rows = [
        fact("2025-01-15", 1e17),
        *(make_fact_days_ago(days, 7.25, 2) for days in range(70)),
    ]
    backfill_df = run(reporting.kpi_compare_backfill, rows)
    assert collect_tuples(
        backfill_df.filter(backfill_df.anchor_date == ANCHOR)["spend", "previous_spend"]
    ) == [(217.5, 217.5)]
    assert collect_tuples(run(reporting.cac_anomaly_days, rows)) == []


def test_anomaly_requires_cac_above_three_times_valid_baseline(run):
    cases = {
        "flagged": [(30, 300.0, 30), (31, 9999.0, 1), (0, 30.01, 0)],
        "just three times": [(30, 300.0, 30), (0, 60.0, 2)],
        "too few": [(30, 290.0, 29), (0, 999.0, 1)],
        "too old": [(31, 300.0, 30), (0, 999.0, 1)],
        "unreported": [(30, 300.0, 30), (0, 999.0, None)],
    }
    result = run(
        reporting.cac_anomaly_days,
        [
            make_fact_days_ago(*row, campaign=name)
            for name, rows in cases.items()
            for row in rows
        ],
    )
    assert_same_rows(
        collect_tuples(result),
        [("Search", "Shop", "flagged", ANCHOR, 30.01, 0, 10.0, 3.001)],
    )


def test_cube_distinguishes_null_dimension_from_total(run):
    result = run(
        reporting.kpi_cube,
        [
            make_fact_days_ago(0, 1.0),
            make_fact_days_ago(29, 2.0, 0, platform=None),
            make_fact_days_ago(30, 4.0),
        ],
    )
    assert result.count() == 16 + 2 * 16
    assert_same_rows(
        collect_tuples(
            result.filter("group_by IN ('', 'platform', 'device')")[
                "group_by", "platform", "spend", "cac"
            ]
        ),
        [
            ("", None, 3.0, 3.0),
            ("device", None, 3.0, 3.0),
            ("platform", "Search", 1.0, 1.0),
            ("platform", None, 2.0, None),
        ],
    )


def test_monday_snapshot_excludes_load_at_midnight_cutoff(run):
    rows = [
        fact("2025-06-27", 10.0, load_date=utc("2025-06-29 23:59:59.999999")),
        fact("2025-05-29", 5.0, load_date=utc("2025-06-30")),
        fact("2025-05-28", 100.0, load_date=utc("2025-06-01")),
        fact("2025-06-29", 1000.0, load_date=utc("2025-06-30")),
    ]
    result = run(reporting.kpi_as_known_at, rows)
    assert result.count() == 34 * 5
    monday_rows = collect_tuples(
        result.filter("report_date = '2025-06-30' AND metric = 'spend'")
    )
    assert monday_rows == [(ANCHOR, date(2025, 6, 27), "spend", 10.0, 15.0, 0.5)]


def test_monthly_change_is_null_when_previous_month_is_missing(run):
    rows = [
        fact(day, spend, country=None)
        for day, spend in (("2025-03-31", 5.0), ("2025-05-31", 10.0), (JUNE, 25.0))
    ]
    result = run(reporting.kpi_monthly_change, [*rows, fact(None)])
    assert_same_rows(
        collect_tuples(result["month", "previous_spend", "cac_change", "roas_change"]),
        [
            (date(2025, 3, 1), None, None, None),
            (MAY, None, None, None),
            (JUNE, 10.0, 1.5, -0.6),
        ],
    )


def test_bounds_and_platforms_are_computed_per_window_length(run):
    rows = [
        make_fact_days_ago(0, 1.0),
        make_fact_days_ago(6, 2.0),
        make_fact_days_ago(7, 4.0),
        make_fact_days_ago(13, 8.0),
        make_fact_days_ago(14, 16.0),
        make_fact_days_ago(180, 64.0),
    ]
    result = run(
        reporting.kpi_compare_window_lengths,
        [*rows, make_fact_days_ago(179, 32.0, platform=None)],
    )
    assert_same_rows(
        collect_tuples(result.filter("metric = 'spend'").drop("metric")),
        [
            (7, "Search", 3.0, 12.0, -0.75),
            (14, "Search", 15.0, 16.0, -0.0625),
            *[(days, "Search", 31.0, None, None) for days in (30, 90)],
            (90, None, None, 32.0, None),
        ],
    )


RESTATED_FACTS = [
    make_fact_days_ago(
        0, 900.0, 9, source_file_name="z.csv", load_date=utc("2025-06-30")
    ),
    make_fact_days_ago(0, 90.0, 3, source_file_name="a.csv"),
    *[
        make_fact_days_ago(0, spend, 2, source_file_name="b.csv")
        for spend in (None, 5.0, 5.0)
    ],
    make_fact_days_ago(30, 4.0, 0, account=None),
    fact(None),
]


def test_net_comparison_deduplicates_by_latest_load_then_file_name_then_spend(run):
    assert collect_tuples(run(reporting.kpi_compare_net, RESTATED_FACTS))[:2] == [
        ("spend", 5, 4, 0.25),
        ("conversions", 2, 0, None),
    ]


def test_double_count_audit_compares_raw_and_deduplicated_totals(run):
    assert_same_rows(
        collect_tuples(run(upkeep.double_count_audit, RESTATED_FACTS)),
        [
            ("Shop", JUNE, 5, 4, 1000.0, 5.0, 18, 2, 1000 / 18, 2.5, 200.0),
            (None, MAY, 1, 0, 4.0, 4.0, 0, 0, None, None, 1.0),
        ],
    )


def test_empty_window_pivots_to_nulls(run):
    rows = [
        make_fact_days_ago(0, 30.0, 1),
        make_fact_days_ago(29, 20.0, 1),
        make_fact_days_ago(30, 8.0, 0, account=None),
        make_fact_days_ago(60, account="Gone"),
    ]
    assert_same_rows(
        collect_tuples(run(reporting.window_pivot_by_account, rows)),
        [
            ("Shop", 50.0, None, 2, None, 200.0, None, 25.0, None, 4.0, None),
            (None, None, 8.0, None, 0, None, 0.0, None, None, None, 0.0),
        ],
    )


def test_roas_ranking_breaks_ties_by_higher_spend_then_name_with_nulls_last(run):
    campaign_measures = {
        None: (500.0, 5),
        "a": (500.0, 5),
        "Z": (500.0, 5),
        "big": (1000.0, 10),
        "zero": (500.0, 0),
    }
    campaign_measures |= {"small": (499.99, 50), "unreported": (900.0, None)}
    result = run(
        reporting.top_campaigns_by_roas,
        [
            make_fact_days_ago(0, *measures, campaign=name)
            for name, measures in campaign_measures.items()
        ],
    )
    ranked_campaigns = [
        name
        for (name,) in collect_tuples(
            result.orderBy("side", "position").select("campaign")
        )
    ]
    assert ranked_campaigns == [
        "big",
        "Z",
        "a",
        None,
        "zero",
        "zero",
        "big",
        "Z",
        "a",
        None,
    ]


def test_contributions_sum_to_cac_change(run):
    rows = [
        make_fact_days_ago(30, 60.0, 4),
        make_fact_days_ago(59, 40.0, 6, campaign="stopped"),
    ]
    rows += [
        make_fact_days_ago(29, 80.0, 4),
        make_fact_days_ago(0, 20.0, 1, campaign=None),
    ]
    assert_same_rows(
        collect_tuples(
            run(reporting.cac_change_drivers, rows).drop("platform", "account")
        ),
        [("Brand", 20.0, 0, 4.0), ("stopped", -40.0, -6, 4.0), (None, 20.0, 1, 2.0)],
    )


def test_funnel_excludes_rows_with_null_measures(run):
    rows = [
        fact(None, 30.0, 3),
        make_fact_days_ago(0, -10.0, 1),
        make_fact_days_ago(0, 99.0, clicks=None),
        make_fact_days_ago(0, 5.0, 0, clicks=0, device=None),
    ]
    assert_same_rows(
        collect_tuples(
            run(reporting.funnel_rates, rows).drop("platform", "account", "campaign")
        ),
        [
            ("mobile", 20.0, 20, 200, 4, 100.0, 0.1, 1.0, 0.2, 5.0),
            (None, 5.0, 0, 100, 0, 50.0, 0.0, None, None, None),
        ],
    )


def test_concentration_breaks_ties_by_name_with_nulls_last(run):
    campaign_measures = {
        None: (25.0, 3),
        "b": (25.0, 5),
        "top": (50.0, None),
        "dust": (0.004, 1),
        "refund": (-1.0, 1),
    }
    result = run(
        reporting.spend_concentration,
        [
            fact(None, *measures, campaign=name)
            for name, measures in campaign_measures.items()
        ],
    )
    assert_same_rows(
        collect_tuples(result.drop("platform", "account")),
        [
            ("top", 1, 50.0, 0, 0.5, None),
            ("b", 2, 25.0, 5, 0.75, 15.0),
            (None, 3, 25.0, 3, 1.0, 12.5),
        ],
    )


def test_seven_day_lag_is_not_late_arrival(run):
    load_times = [
        "2025-05-31 23:59:59",
        "2025-06-01",
        "2025-06-08 23:59:59",
        "2025-06-09",
    ]
    rows = [
        *(fact(JUNE, load_date=utc(load_time)) for load_time in load_times),
        fact(MAY, None, platform=None),
        fact(None),
    ]
    assert_same_rows(
        collect_tuples(run(upkeep.late_arrival_profile, rows)),
        [
            ("Search", JUNE, 4, 1, 1, 10.0, 0, 8, 8),
            (None, MAY, 1, 0, 1, 0.0, 61, 61, 61),
        ],
    )


def test_response_curves_require_fourteen_days_and_two_distinct_spend_values(run):
    days = range(1, 15)
    rows = [
        make_fact_days_ago(n, float(n * n), 3 * n, campaign="root") for n in days
    ] + [make_fact_days_ago(20, 5.0, 0, campaign="root")]
    rows += [make_fact_days_ago(n, float(n), 7, campaign=None) for n in days] + [
        make_fact_days_ago(n, 9.0, n, campaign="one amount") for n in days
    ]
    rows += [make_fact_days_ago(n, float(n), n, campaign="short") for n in days[1:]]
    assert_same_rows(
        collect_tuples(
            run(modelling.spend_response_curves, rows).drop("platform", "account")
        ),
        [("root", 14, 0.5, 3.0, 1.0), (None, 14, 0.0, 7.0, None)],
    )


def test_text_table_columns_are_padded_to_longest_cell(run):
    result = run(
        reporting.report_existing_warehouse,
        [fact("2025-03-31", 1000.004, 3), fact("2025-03-01", 800.0, 0)],
    )
    assert [
        line
        for (line,) in collect_tuples(result.orderBy("mode", "line_no").select("line"))
    ] == [
        "metric      | current_value | previous_value | pct_change",
        "------------+---------------+----------------+-----------",
        "spend       | 1,000.00      | 800.0000       | +25.00%   ",
        "conversions | 3.0000        | 0.0000         |           ",
        "revenue     | 300.0000      | 0.0000         |           ",
        "CAC         | 333.3333      |                |           ",
        "ROAS        | 0.3000        | 0.0000         |           ",
        "platform | country | metric | value",
        "---------+---------+--------+------",
    ]
    assert sorted(
        line_no for (line_no,) in collect_tuples(result.select("line_no"))
    ) == [1, 1, 2, 2, 3, 4, 5, 6, 7]


def test_open_ended_request_explodes_only_periods_within_data_range(spark):
    schema = "grouping int, start_date date, end_date date, previous_start date"
    reports_df = make_df(
        spark, schema, [(0, date(1900, 1, 1), date(9999, 12, 31), None)]
    )
    assert collect_tuples(
        batch_reports._explode_report_periods(
            reports_df, (date(2025, 5, 20), ANCHOR)
        ).select("period")
    ) == [(MAY,), (JUNE,)]
