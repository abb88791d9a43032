"""Estimates from sketches, samples and bootstrapping, for when exact results are too expensive or unavailable."""

from collections.abc import Sequence
from itertools import accumulate
from math import exp, factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmill.functions.dates import month_of
from spendmill.functions.measures import kpi_columns, compute_kpis, ratio
from spendmill.operators import periods
from spendmill.operators.periods import WINDOW_DAYS, ComparisonWindows
from spendmill.operators.skew import null_safe_join, get_shuffle_partitions
from spendmill.schema import CAMPAIGN
from spendmill.sources.scratch import materialize

# 2**13 registers give a standard error of about 1.2%.
_SKETCH_BITS = 13
# Limits the quantile rank error to 0.05% of the row count.
_QUANTILE_ACCURACY = 2000
_WINDOW_SUMS = ("spend", "conversions", "previous_spend", "previous_conversions")


def approx_active_counts(facts: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Estimate distinct accounts and campaigns with spend in the trailing `days` days, per platform and date.

    The facts are scanned once into daily HyperLogLog sketches, and the window merges sketches instead of raw names.
    """
    active = facts.filter(
        "spend > 0 AND date IS NOT NULL AND account IS NOT NULL AND campaign IS NOT NULL"
    )
    # Hash the keys because sketches ignore empty strings, which are valid names here.
    key_hashes = {
        "active_accounts": F.xxhash64("account"),
        "active_campaigns": F.xxhash64("account", "campaign"),
    }
    daily_sketches = active.groupBy("platform", "date").agg(
        *[
            F.hll_sketch_agg(key_hash, _SKETCH_BITS).alias(name)
            for name, key_hash in key_hashes.items()
        ]
    )
    trailing_window = (
        Window.partitionBy("platform")
        .orderBy(F.unix_date("date"))
        .rangeBetween(1 - days, 0)
    )
    return daily_sketches.withColumns(
        {
            name: F.hll_sketch_estimate(F.hll_union_agg(name).over(trailing_window))
            for name in key_hashes
        }
    )


def cac_quantiles(
    facts: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of row-level CAC per platform and month."""
    rows = facts.filter("date IS NOT NULL AND spend IS NOT NULL AND conversions > 0")
    cac = ratio(F.col("spend"), F.col("conversions"))
    quantiles = F.percentile_approx(
        cac, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        rows.groupBy("platform", month_of("date").alias("month"))
        .agg(F.count("*").alias("row_count"), quantiles.alias("quantiles"))
        .withColumns(
            {
                f"p{percentile}": F.get("quantiles", index)
                for index, percentile in enumerate(percentiles)
            }
        )
        .drop("quantiles")
    )


def estimate_kpis_from_sample(
    sample: DataFrame, sample_weight: int, group_by: Sequence[str]
) -> DataFrame:
    """Estimate each group's KPIs from rows sampled with probability 1 / `sample_weight`."""
    sums = periods.aggregate_totals(sample, group_by, F.count("*").alias("sample_rows"))
    scaled = sums.withColumns(
        {name: F.zeroifnull(name) * sample_weight for name in ("spend", "conversions")}
    )
    return scaled.select(*group_by, "sample_rows", *kpi_columns()).drop("revenue")


def roas_change_interval(
    facts: DataFrame,
    windows: ComparisonWindows,
    num_resamples: int = 1000,
    min_campaigns: int = 20,
) -> DataFrame:
    """Compute each platform's change in ROAS, with a 95% confidence interval from bootstrapping its campaigns.

    The interval is null if fewer than `min_campaigns` had spend in either window, as it would be unreliable.
    """
    sums = periods.window_totals(facts, windows, CAMPAIGN)
    # Repartition even small inputs, because each campaign is about to be exploded into one row per resample.
    campaigns = materialize(sums.repartition(get_shuffle_partitions(sums), *CAMPAIGN))
    campaigns = campaigns.withColumns(
        {name: F.zeroifnull(name) for name in _WINDOW_SUMS}
    )
    difference = compute_kpis()["ROAS"] - compute_kpis("previous_")["ROAS"]

    active_count = F.least(
        F.count_if(F.col("spend") > 0), F.count_if(F.col("previous_spend") > 0)
    )
    observed = campaigns.groupBy("platform").agg(
        F.count("*").alias("campaigns"),
        active_count.alias("spenders"),
        *[F.sum(name).alias(name) for name in _WINDOW_SUMS],
    )
    percentiles = F.percentile(difference, [0.025, 0.975]).alias("bounds")
    bounds = (
        _bootstrap_sums(campaigns, num_resamples).groupBy("platform").agg(percentiles)
    )
    is_reliable = difference.isNotNull() & (F.col("spenders") >= min_campaigns)
    return null_safe_join(observed, bounds, ["platform"]).select(
        "platform",
        "campaigns",
        difference.alias("roas_difference"),
        F.when(is_reliable, F.get("bounds", 0)).alias("low"),
        F.when(is_reliable, F.get("bounds", 1)).alias("high"),
    )


def _bootstrap_sums(campaigns: DataFrame, num_resamples: int) -> DataFrame:
    """Compute both windows' sums for each platform and resample.

    Uses the Poisson bootstrap: each campaign gets an independent Poisson(1) weight in each resample. Resamples are
    then ordinary weighted sums, so a platform's campaigns never need to be shuffled to a single task.
    """
    measures = [F.col(name).cast("double") for name in _WINDOW_SUMS]
    return (
        campaigns.select("platform", F.xxhash64(*CAMPAIGN).alias("seed"), *measures)
        .withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(num_resamples))))
        .withColumn("chance", F.pmod(F.xxhash64("seed", "draw"), F.lit(2**32)) / 2**32)
        .withColumn("times", _poisson_quantile(F.col("chance")))
        .groupBy("platform", "draw")
        .agg(
            *[F.sum(F.col(name) * F.col("times")).alias(name) for name in _WINDOW_SUMS]
        )
    )


def _poisson_quantile(probability: Column) -> Column:
    """Map a uniform value to a Poisson(1) count by inverse CDF, capped at ten (exceeded with probability 1e-8)."""
    cdf = accumulate(exp(-1) / factorial(count) for count in range(10))
    return sum((probability >= threshold).cast("int") for threshold in cdf)
