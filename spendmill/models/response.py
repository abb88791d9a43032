"""Fit spend response curves and optimize budgets under diminishing returns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmill.functions.measures import round_to_cents, reported
from spendmill.operators import periods
from spendmill.operators.periods import ComparisonWindows
from spendmill.operators.running import with_running_totals
from spendmill.operators.skew import Lookup
from spendmill.schema import CAMPAIGN
from spendmill.sources.scratch import materialize


def filter_positive_totals(totals: DataFrame) -> DataFrame:
    """Round spend to cents and keep the groups with positive spend and conversions."""
    return totals.withColumn("spend", round_to_cents("spend")).filter(
        "spend > 0 AND conversions > 0"
    )


def fit_response_curves(facts: DataFrame, min_days: int = 14) -> DataFrame:
    """Fit conversions = scale * spend ** elasticity to each campaign's daily totals by log-log least squares."""
    daily = filter_positive_totals(
        periods.aggregate_totals(periods.drop_null_dates(facts), [*CAMPAIGN, "date"])
    )
    moments = (
        daily.select(
            *CAMPAIGN, F.log("spend").alias("x"), F.log("conversions").alias("y")
        )
        .groupBy(*CAMPAIGN)
        .agg(
            F.count("*").alias("day_count"),
            (F.min("x") < F.max("x")).alias("spend_varies"),
            (F.min("y") < F.max("y")).alias("conversions_vary"),
            F.avg("x").alias("mean_x"),
            F.avg("y").alias("mean_y"),
            F.regr_slope("y", "x").alias("slope"),
            F.try_divide(
                F.pow(F.covar_pop("x", "y"), 2), F.var_pop("x") * F.var_pop("y")
            ).alias("explained"),
        )
    )
    # Special-case constant conversions, where floating-point error would give a slope that is not exactly zero.
    elasticity = F.when(F.col("conversions_vary"), F.col("slope")).otherwise(0.0)
    return moments.filter(
        (F.col("day_count") >= min_days) & F.col("spend_varies")
    ).select(
        *CAMPAIGN,
        "day_count",
        elasticity.alias("elasticity"),
        F.exp(F.col("mean_y") - elasticity * F.col("mean_x")).alias("scale"),
        F.when(F.col("conversions_vary"), F.col("explained")).alias("r_squared"),
    )


def optimize_budgets(
    facts: DataFrame,
    windows: ComparisonWindows,
    floor: float = 0.5,
    ceiling: float = 2.0,
) -> DataFrame:
    """Reallocate each account's current-window spend across its campaigns to maximize conversions.

    Conversions are assumed to grow with the square root of spend, and each campaign stays between `floor` and `ceiling`
    times its current spend. At the optimum all campaigns inside those bounds have the same marginal return, so each is
    allocated level * conversions ** 2 / spend, with one level per account.
    """
    if not 0 < floor < 1 < ceiling:
        raise ValueError(
            f"The limits must lie on both sides of the present spend, not at {floor} and {ceiling}"
        )
    totals = filter_positive_totals(periods.current_totals(facts, windows, CAMPAIGN))
    spend = F.col("spend")
    conversions = F.col("conversions")
    campaigns = totals.select(*CAMPAIGN, reported("spend"), reported("conversions"))
    campaigns = materialize(
        campaigns.withColumn("appetite", F.pow(conversions, 2) / spend)
    )

    target = F.col("level") * F.col("appetite")
    new_spend = F.when(F.col("is_alone"), spend).otherwise(
        F.least(F.greatest(target, floor * spend), ceiling * spend)
    )
    return (
        Lookup(_solve_spend_levels(campaigns, floor, ceiling), ["account"])
        .join(campaigns)
        .select(*CAMPAIGN, spend, conversions, new_spend.alias("new_spend"))
        .withColumn(
            "expected_conversions", conversions * F.sqrt(F.col("new_spend") / spend)
        )
    )


def _solve_spend_levels(
    campaigns: DataFrame, floor: float, ceiling: float
) -> DataFrame:
    """Find the level for each account that leaves its total spend unchanged.

    Overspend is piecewise linear in the level, with a knot wherever a campaign leaves its floor or reaches its ceiling.
    Running totals over the sorted knots give each segment's slope and offset, and so the exact root, without iterating.
    """
    spend = F.col("spend")
    allocation_weight = F.col("appetite")

    def knot(limit: float, sign: int, offset: Column) -> Column:
        # Use decimals so a campaign's slope cancels exactly once it reaches its ceiling.
        slope = (sign * allocation_weight).cast("decimal(38,18)")
        offset = offset.cast("decimal(38,6)")
        return F.struct(
            (limit * spend / allocation_weight).alias("at"),
            slope.alias("slope"),
            offset.alias("offset"),
        )

    knots = F.array(
        knot(0, 0, (floor - 1) * spend),
        knot(floor, 1, -floor * spend),
        knot(ceiling, -1, ceiling * spend),
    )
    segments = with_running_totals(
        campaigns.select("account", F.inline(knots)),
        by=["account"],
        order=["at", "slope", "offset"],
        totals={
            "piece": F.lit(1),
            "line_slope": F.col("slope"),
            "line_offset": F.col("offset"),
        },
    )
    slope = F.col("line_slope").cast("double")
    offset = F.col("line_offset").cast("double")
    root = F.when(slope > 0, -offset / slope).otherwise(F.col("at"))
    within_budget = F.when(offset + slope * F.col("at") <= 0, F.col("piece"))
    # Each campaign has three knots, so a count of three means a single-campaign account with nothing to reallocate.
    is_single = F.count("*") == 3
    return segments.groupBy("account").agg(
        F.max_by(root, within_budget).alias("level"), is_single.alias("is_alone")
    )
