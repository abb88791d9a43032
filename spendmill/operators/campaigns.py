"""Campaign analytics: ROAS rankings, CAC contributions, funnel metrics, spend concentration and anomalies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmill.functions.measures import (
    ADDITIVE_MEASURES,
    difference,
    exact_sums,
    round_to_cents,
    compute_kpis,
    ratio,
    reported,
)
from spendmill.operators import periods
from spendmill.operators.periods import WINDOW_DAYS, ComparisonWindows
from spendmill.operators.running import with_running_totals
from spendmill.operators.trends import trailing_sums
from spendmill.schema import CAMPAIGN, MEASURES
from spendmill.sources.scratch import materialize


def rank_campaigns_by_roas(
    facts: DataFrame, windows: ComparisonWindows, top_n: int = 10, min_spend: int = 500
) -> DataFrame:
    """Return each platform's best and worst campaigns by current-window ROAS, excluding those below `min_spend`."""
    totals = periods.current_totals(facts, windows, CAMPAIGN).withColumn(
        "spend", round_to_cents("spend")
    )
    eligible = totals.filter(
        (F.col("spend") >= min_spend) & F.col("conversions").isNotNull()
    )
    exploded = eligible.withColumn("roas", compute_kpis()["ROAS"]).withColumn(
        "side", F.explode(F.lit(["best", "worst"]))
    )
    # Round so that ratios differing only by floating-point noise are treated as ties.
    sort_key = F.round("roas", 9) * F.when(F.col("side") == "best", -1).otherwise(1)
    rank_window = Window.partitionBy("platform", "side").orderBy(
        sort_key,
        F.desc("spend"),
        F.asc_nulls_last("account"),
        F.asc_nulls_last("campaign"),
    )
    # Spark applies this limit in each task before the shuffle, so no partition receives all of a large platform's rows.
    ranked = exploded.withColumn("position", F.row_number().over(rank_window)).filter(
        F.col("position") <= top_n
    )
    return ranked.select(
        "platform",
        "side",
        "position",
        "account",
        "campaign",
        reported("spend"),
        reported("conversions"),
        "roas",
    )


def cac_contributions(facts: DataFrame, windows: ComparisonWindows) -> DataFrame:
    """Decompose the change in overall CAC into per-campaign contributions.

    A campaign's contribution is (spend change - previous overall CAC * conversions change) / total current conversions.
    The contributions sum to the overall change.
    """
    totals = materialize(periods.window_totals(facts, windows, CAMPAIGN))
    total_conversions, previous_cac = totals.agg(
        F.sum("conversions").cast("double"),
        ratio(F.sum("previous_spend"), F.sum("previous_conversions")),
    ).first()
    changes = totals.withColumns(
        {
            f"{name}_change": difference(name, f"previous_{name}")
            for name in ADDITIVE_MEASURES
        }
    )
    changes = changes.select(
        *CAMPAIGN, reported("spend_change"), reported("conversions_change")
    )
    excess_spend = F.col("spend_change") - F.lit(previous_cac) * F.col(
        "conversions_change"
    )
    return changes.withColumn(
        "contribution", ratio(excess_spend, F.lit(total_conversions))
    )


def funnel_metrics(facts: DataFrame) -> DataFrame:
    """Compute funnel metrics per campaign and device. Rows with a null measure are excluded so rates share one base."""
    keys = [*CAMPAIGN, "device"]
    complete = facts.filter(
        " AND ".join(f"{measure} IS NOT NULL" for measure in MEASURES)
    )
    spend, clicks, impressions, conversions = (
        F.col(measure).cast("double") for measure in MEASURES
    )
    return (
        complete.groupBy(*keys)
        .agg(*exact_sums(facts, MEASURES))
        .select(
            *keys,
            *map(reported, MEASURES),
            ratio(1000 * spend, impressions).alias("cpm"),
            ratio(clicks, impressions).alias("ctr"),
            ratio(spend, clicks).alias("cpc"),
            ratio(conversions, clicks).alias("conversion_rate"),
            ratio(spend, conversions).alias("cac"),
        )
    )


def concentration(facts: DataFrame) -> DataFrame:
    """Rank campaigns with positive spend by descending spend, with cumulative spend share and cumulative CAC."""
    totals = periods.aggregate_totals(facts, CAMPAIGN).withColumns(
        {"spend": round_to_cents("spend"), "conversions": F.zeroifnull("conversions")}
    )
    campaigns_with_spend = materialize(totals.filter(F.col("spend") > 0))
    total_spend = campaigns_with_spend.agg(F.sum("spend").cast("double")).first()[0]
    ranked = with_running_totals(
        campaigns_with_spend,
        order=[F.desc("spend"), *map(F.asc_nulls_last, CAMPAIGN)],
        totals={
            "position": F.lit(1),
            "spend_so_far": F.col("spend"),
            "conversions_so_far": F.col("conversions"),
        },
    )
    return ranked.select(
        *CAMPAIGN,
        "position",
        reported("spend"),
        reported("conversions"),
        ratio(F.col("spend_so_far"), F.lit(total_spend)).alias("cumulative_share"),
        ratio(F.col("spend_so_far"), F.col("conversions_so_far")).alias(
            "cumulative_cac"
        ),
    )


def detect_cac_anomalies(
    facts: DataFrame,
    baseline_days: int = WINDOW_DAYS,
    min_conversions: int = 30,
    threshold: float = 3.0,
) -> DataFrame:
    """Return the days when a campaign's CAC exceeds `threshold` times its CAC over the preceding `baseline_days`.

    A day with zero conversions is treated as having one. Baselines with few conversions are too noisy and are skipped.
    """
    daily = periods.aggregate_totals(
        periods.drop_null_dates(facts), [*CAMPAIGN, "date"]
    )
    baseline = trailing_sums(daily, CAMPAIGN, baseline_days, lag=1, prefix="baseline_")
    with_baseline = daily.select(
        *CAMPAIGN, "date", *map(reported, ADDITIVE_MEASURES), *baseline
    )
    has_valid_baseline = (F.col("baseline_conversions") >= min_conversions) & (
        F.col("baseline_spend") > 0
    )
    candidates = with_baseline.filter(
        has_valid_baseline & F.col("conversions").isNotNull()
    ).select(
        *CAMPAIGN,
        "date",
        *ADDITIVE_MEASURES,
        compute_kpis("baseline_")["CAC"].alias("baseline_cac"),
    )
    cac_ratio = ratio(F.col("spend"), F.col("baseline_cac")) / F.greatest(
        "conversions", F.lit(1)
    )
    return candidates.withColumn("ratio", cac_ratio).filter(
        F.round("ratio", 9) > threshold
    )
