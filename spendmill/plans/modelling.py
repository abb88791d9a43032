"""Approximate aggregations and fitted models over the fact table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendmill.models import conversions, effects, forecast, response
from spendmill.operators import estimates
from spendmill.plans.inputs import REPORT_DATE, read_facts_and_windows
from spendmill.sources.datasets import read_facts
from spendmill.sources.scratch import resolve_work_folder
from spendmill.sources.stored_table import save_table

PREVIEW_ONE_IN = 10


def approx_active_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 30-day distinct counts of accounts and campaigns with spend, per platform and day."""
    return estimates.approx_active_counts(read_facts(spark, data_dir))


def approx_cac_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate row-level CAC percentiles per platform and month to show the distribution behind the overall CAC."""
    return estimates.cac_quantiles(read_facts(spark, data_dir))


def approx_kpi_preview(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Keep a 10% sample of the facts in `<work_dir>/ads_spend_sample` for quick exploration.

    Returns each platform's all-time KPIs as estimated from it.
    """
    sample_df = read_facts(spark, data_dir).sample(1 / PREVIEW_ONE_IN, seed=seed)
    sample_df = save_table(
        sample_df, f"{resolve_work_folder(spark, work_dir)}/ads_spend_sample"
    )
    return estimates.estimate_kpis_from_sample(sample_df, PREVIEW_ONE_IN, ["platform"])


def approx_roas_change_interval(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Estimate ROAS change per platform with a 95% bootstrap interval. If it spans zero, the change may be noise."""
    return estimates.roas_change_interval(
        *read_facts_and_windows(spark, data_dir, today)
    )


def fit_dimension_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit platform, country and device main effects to show which combinations outperform their predictions."""
    return effects.dimension_effects(read_facts(spark, data_dir))


def reallocate_budget(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Allocate each account's 30-day spend across its campaigns to maximize predicted conversions."""
    return response.optimize_budgets(*read_facts_and_windows(spark, data_dir, today))


def spend_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each campaign's conversions against daily spend. Low elasticity means extra spend adds few conversions."""
    return response.fit_response_curves(read_facts(spark, data_dir))


def predict_conversions(
    spark: SparkSession, data_dir: str, held_out_from: date = date(2025, 7, 12)
) -> DataFrame:
    """Compare each campaign's holdout conversions with predictions from a click-based model trained on earlier data."""
    return conversions.evaluate_on_holdout(read_facts(spark, data_dir), held_out_from)


def forecast_daily_kpis(
    spark: SparkSession, data_dir: str, learn_until: date = date(2025, 7, 27)
) -> DataFrame:
    """Backtest a two-week forecast of each platform's daily spend, conversions and CAC against actuals."""
    return forecast.backtest(read_facts(spark, data_dir), learn_until)
