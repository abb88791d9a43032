"""Forecast each platform's daily spend and conversions from its recent trend and weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmill.functions.measures import ADDITIVE_MEASURES, ratio, reported
from spendmill.operators import periods

# Daily totals are capped at this multiple of the rolling median to limit spikes, such as those from a runaway bid.
_OUTLIER_FACTOR = 3
_OUTLIER_WINDOW_DAYS = 28


def forecast(
    facts: DataFrame,
    cutoff_date: date,
    days: int = 14,
    trend_decay: float = 0.45,
    seasonal_decay: float = 0.9,
) -> DataFrame:
    """Return daily forecast_spend, forecast_conversions and forecast_cac per platform, `days` days past the cutoff.

    Weekly totals are extrapolated from a linear trend over the platform's full history, with each week weighted
    `trend_decay` times the following week. They are split into days by historical weekday share, with weeks weighted
    in the same way by `seasonal_decay`. Missing days count as zero.
    """
    age = F.col("age")
    horizon = F.col("ahead")
    week = F.floor(F.col("age") / 7)
    training = facts.filter(
        F.col("platform").isNotNull() & (F.col("date") <= cutoff_date)
    )
    daily = periods.aggregate_totals(
        training, ["platform", F.datediff(F.lit(cutoff_date), "date").alias("age")]
    )
    daily = daily.withColumns(
        {measure: _clip_outliers(measure) for measure in ADDITIVE_MEASURES}
    )
    daily = daily.withColumn(
        "weeks", F.max(week).over(Window.partitionBy("platform")) + 1
    )

    level, slope = _linear_trend_weights(week, F.col("weeks"), trend_decay)
    # Damp the trend by half, since growth rarely persists.
    weight = level + 0.5 * slope * F.ceil(horizon / 7)

    def forecast_measure(measure: str) -> Column:
        decayed = F.col(measure) * F.pow(F.lit(seasonal_decay), week)
        weekday_share = ratio(
            F.sum(F.when((age + horizon) % 7 == 0, decayed)), F.sum(decayed)
        )
        return F.greatest(
            F.sum(F.col(measure) * weight) * weekday_share, F.lit(0.0)
        ).alias(f"forecast_{measure}")

    return (
        daily.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(days))))
        .groupBy("platform", F.date_add(F.lit(cutoff_date), horizon).alias("date"))
        .agg(*map(forecast_measure, ADDITIVE_MEASURES))
        .withColumn(
            "forecast_cac",
            ratio(F.col("forecast_spend"), F.col("forecast_conversions")),
        )
    )


def backtest(facts: DataFrame, cutoff_date: date, days: int = 14) -> DataFrame:
    """Return the forecast as of `cutoff_date`, joined to actual_spend and actual_conversions for the same days."""
    keys = ["platform", "date"]
    holdout = periods.filter_date_range(
        facts, cutoff_date + timedelta(1), cutoff_date + timedelta(days)
    )
    actual_columns = [
        F.zeroifnull(reported(measure)).alias(f"actual_{measure}")
        for measure in ADDITIVE_MEASURES
    ]
    joined = forecast(facts, cutoff_date, days).join(
        periods.aggregate_totals(holdout, keys), keys, "left"
    )
    return joined.select(
        *keys, *actual_columns, "forecast_spend", "forecast_conversions", "forecast_cac"
    )


def _clip_outliers(measure: str) -> Column:
    """Clip a daily total between zero and the outlier limit. A day with no other positive day nearby becomes 0."""
    value = F.when(F.col(measure) > 0, F.col(measure).cast("double"))
    window = (
        Window.partitionBy("platform")
        .orderBy("age")
        .rangeBetween(-_OUTLIER_WINDOW_DAYS, _OUTLIER_WINDOW_DAYS)
    )
    limit = F.when(
        F.count(value).over(window) > 1,
        _OUTLIER_FACTOR * F.percentile(value, 0.5).over(window),
    )
    return F.least(F.zeroifnull(value), F.zeroifnull(limit))


def _linear_trend_weights(
    weeks_ago: Column, week_count: Column, decay: float
) -> tuple[Column, Column]:
    """Return the weights of a week's total in the trend's current level and weekly slope. The latest week is 0.

    Weighted least squares is linear in the totals, so all platforms can be fitted with weighted sums alone. The weights
    form a geometric series with closed-form mean and variance over `week_count` weeks. A single week gives zero slope.
    """
    total_decay = F.pow(F.lit(decay), week_count)
    weight = F.pow(F.lit(decay), weeks_ago) * (1 - decay) / (1 - total_decay)
    mean = decay / (1 - decay) - week_count * total_decay / (1 - total_decay)
    variance = (
        decay / (1 - decay) ** 2 - week_count**2 * total_decay / (1 - total_decay) ** 2
    )
    slope = F.when(week_count > 1, weight * (mean - weeks_ago) / variance).otherwise(
        0.0
    )
    return weight + mean * slope, slope
