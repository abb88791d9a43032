"""Predict expected conversions from clicks."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmill.functions.measures import exact_sums, reported
from spendmill.operators.skew import Lookup
from spendmill.schema import CAMPAIGN, DIMENSIONS
from spendmill.sources.scratch import materialize

# Grouping keys and prior strength for each factor, from coarse to fine. The prior strength is the number of expected
# conversions at which a group's own data has the same weight as the prior factor of 1.
_LEVELS = ((("device",), 50), (("country",), 50), (("platform",), 50), (CAMPAIGN, 5))

# Cap on a row's weight, in expected conversions, so one very large campaign cannot dominate its country's factor.
_MAX_EVIDENCE = 300


@dataclass(frozen=True)
class ConversionModel:
    """Conversion rate model: an overall rate times one factor each for device, country, platform and campaign.

    Each factor is the group's ratio of actual to expected conversions, shrunk towards 1 when data is sparse. Fitting
    needs only sums, regardless of the number of campaigns.

    An unseen campaign is predicted from its device, country and platform alone. Those factors describe typical
    campaigns, so larger unseen campaigns are shrunk further towards the overall rate, which large campaigns dominate.
    """

    rate: float
    factors: tuple[Lookup, ...] = ()

    @classmethod
    def fit(cls, training: DataFrame) -> Self:
        """Fit the model on raw or pre-aggregated rows with the dimensions, clicks and conversions."""
        conversions = F.col("conversions").cast("double")
        predicted = F.col("predicted")
        model = cls(
            training.agg(F.try_divide(F.sum(conversions), F.sum("clicks"))).first()[0]
            or 0.0
        )
        weight = _MAX_EVIDENCE / (_MAX_EVIDENCE + predicted)
        for keys, prior in _LEVELS:
            factor = (F.sum(weight * conversions) + prior) / (
                F.sum(weight * predicted) + prior
            )
            factors = Lookup(
                model._with_factors(training)
                .groupBy(*keys)
                .agg(factor.alias("factor")),
                keys,
            )
            model = cls(model.rate, (*model.factors, factors))
        return model

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `predicted` column with the expected conversions."""
        predicted = F.col("predicted")
        baseline = F.col("clicks") * self.rate
        weight = F.when(F.col("is_known"), 1.0).otherwise(
            _MAX_EVIDENCE / (_MAX_EVIDENCE + baseline)
        )
        blended = weight * predicted + (1 - weight) * baseline
        return self._with_factors(df).withColumn("predicted", blended).drop("is_known")

    def _with_factors(self, df: DataFrame) -> DataFrame:
        """Add the unblended `predicted` column and `is_known`, which is true if the finest-grained factor matched."""
        df = df.withColumn("predicted", F.col("clicks") * self.rate)
        for factors in self.factors:
            adjusted = F.col("predicted") * F.coalesce("factor", F.lit(1.0))
            updates = {"predicted": adjusted, "is_known": F.col("factor").isNotNull()}
            df = factors.join(df, "left").withColumns(updates).drop("factor")
        return df


def evaluate_on_holdout(facts: DataFrame, holdout_start: date) -> DataFrame:
    """Train on rows before `holdout_start` and return actual and predicted holdout conversions per campaign."""
    # The prediction is linear in clicks, so rows can be pre-aggregated per combination of dimensions.
    totals = (
        facts.filter("date IS NOT NULL AND clicks > 0 AND conversions >= 0")
        .groupBy(*DIMENSIONS, (F.col("date") >= holdout_start).alias("held_out"))
        .agg(
            F.count("*").alias("row_count"),
            F.sum(F.col("clicks").cast("double")).alias("clicks"),
            *exact_sums(facts, ["conversions"]),
        )
    )
    totals = materialize(totals)
    predictions = ConversionModel.fit(totals.filter("NOT held_out")).predict(
        totals.filter("held_out")
    )
    campaign_totals = predictions.groupBy(*CAMPAIGN).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("conversions").alias("actual_conversions"),
        F.sum("predicted").alias("predicted_conversions"),
    )
    return campaign_totals.withColumn(
        "actual_conversions", reported("actual_conversions")
    )
