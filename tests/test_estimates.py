"""Test approximate aggregations against exact results."""

import math
from datetime import date

import numpy as np
import pytest

from spendmill.operators import estimates
from spendmill.operators.periods import ComparisonWindows
from spendmill.plans import modelling
from spendmill.plans.shared_sql import CAMPAIGN, MONTH, window_sums
from spendmill.sources.stored_table import StoredTable
from tests.support import fact, make_facts_df, fetch_sql_rows, collect_tuples


def test_approx_active_counts_are_within_tolerance(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        """WITH active AS (
            SELECT DISTINCT platform, date, account, campaign FROM ads_spend
            WHERE spend > 0 AND date IS NOT NULL AND account IS NOT NULL AND campaign IS NOT NULL)
        SELECT days.platform, days.date, count(DISTINCT account), count(DISTINCT (account, campaign))
        FROM (SELECT DISTINCT platform, date FROM active) days
        JOIN active ON active.platform IS NOT DISTINCT FROM days.platform
            AND active.date BETWEEN days.date - 29 AND days.date
        GROUP BY ALL""",
    )
    estimated = {
        row[:2]: row[2:]
        for row in collect_tuples(modelling.approx_active_campaigns(spark, data_dir))
    }
    assert estimated.keys() == {row[:2] for row in exact}
    expected = np.array([row[2:] for row in exact])
    actual = np.array([estimated[row[:2]] for row in exact])
    assert actual.min() >= 1
    assert (abs(actual - expected) <= np.maximum(0.05 * expected, 2)).mean(
        axis=0
    ).min() >= 0.95
    assert (abs(actual - expected) <= np.maximum(0.15 * expected, 3)).all()


def test_cac_quantile_rank_error_is_within_half_percent(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        f"""SELECT platform, {MONTH}, list(spend / conversions ORDER BY spend / conversions) FROM ads_spend
        WHERE date IS NOT NULL AND spend IS NOT NULL AND conversions > 0 GROUP BY ALL""",
    )
    estimated = {
        row[:2]: row[2:]
        for row in collect_tuples(modelling.approx_cac_quantiles(spark, data_dir))
    }
    assert len(estimated) == len(exact)
    for platform, month, values in exact:
        count, *quantiles = estimated[platform, month]
        assert count == len(values) and quantiles == sorted(quantiles)
        for level, quantile in zip((0.1, 0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((level - 0.005) * count)
            max_rank = math.ceil((level + 0.005) * count) + 1
            assert (
                values[max(min_rank, 1) - 1]
                <= quantile
                <= values[min(max_rank, count) - 1]
            )


def test_preview_is_within_sampling_error(spark, data_dir, tmp_path):
    preview = {
        row[0]: row[1:]
        for row in collect_tuples(
            modelling.approx_kpi_preview(spark, data_dir, str(tmp_path))
        )
    }
    assert StoredTable(spark, f"{tmp_path}/ads_spend_sample").read().count() == sum(
        row[0] for row in preview.values()
    )
    exact = fetch_sql_rows(
        data_dir,
        """SELECT platform, count(*), sum(spend), sqrt(sum(spend ** 2)), sum(conversions)::DOUBLE,
            sqrt(sum(conversions ** 2))
        FROM ads_spend GROUP BY ALL HAVING count(*) >= 200""",
    )
    for (
        platform,
        count,
        exact_spend,
        spend_scale,
        exact_conversions,
        conversion_scale,
    ) in exact:
        sample_size, spend, conversions, cac, roas = preview[platform]
        assert abs(sample_size - count / 10) <= 1.5 * math.sqrt(count)
        assert abs(spend - exact_spend) <= 15 * spend_scale
        assert abs(conversions - exact_conversions) <= 15 * conversion_scale
        assert (cac, roas) == pytest.approx(
            (spend / conversions, 100 * conversions / spend)
        )


def test_roas_interval_matches_reference_bootstrap(spark, data_dir):
    def compute_roas_change(sums):
        spend, conversions, previous_spend, previous_conversions = sums[
            (sums[:, 0] > 0) & (sums[:, 2] > 0)
        ].T
        return 100 * (conversions / spend - previous_conversions / previous_spend)

    exact = fetch_sql_rows(
        data_dir,
        f"""SELECT platform, list([coalesce(x, 0) FOR x IN [spend, conversions, previous_spend, previous_conversions]])
        FROM {window_sums(CAMPAIGN)} GROUP BY platform""",
    )
    intervals = {
        row[0]: row[1:]
        for row in collect_tuples(
            modelling.approx_roas_change_interval(spark, data_dir)
        )
    }
    assert len(intervals) == len(exact)
    for platform, sums in exact:
        sums = np.array(sums)
        num_campaigns, change, low, high = intervals[platform]
        assert num_campaigns == len(sums)
        assert [change] == pytest.approx(
            compute_roas_change(sums.sum(axis=0, keepdims=True)).tolist() or [None]
        )
        if change is None or (sums[:, [0, 2]] > 0).sum(axis=0).min() < 20:
            assert low is None and high is None
        else:
            weights = np.random.default_rng(0).multinomial(
                num_campaigns, np.full(num_campaigns, 1 / num_campaigns), 10_000
            )
            bounds = np.percentile(
                compute_roas_change(weights @ sums), [0.5, 6, 94, 99.5]
            )
            assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]


def test_identical_campaign_changes_give_zero_width_interval(spark):
    rows = [
        fact(day, 100.0, conversions, campaign=str(campaign), platform=None)
        for campaign in range(20)
        for day, conversions in (("2025-06-30", 3), ("2025-05-31", 2))
    ]
    result_df = estimates.roas_change_interval(
        make_facts_df(spark, rows), ComparisonWindows(date(2025, 6, 30))
    )
    assert collect_tuples(result_df) == [(None, 20, 1.0, 1.0, 1.0)]
