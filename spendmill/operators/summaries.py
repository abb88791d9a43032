"""Generate short text summaries of CAC and ROAS changes in the language of the question."""

from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmill.functions.formatting import fixed, format_percent, signed_percent
from spendmill.functions.intent import mentions
from spendmill.functions.measures import compute_kpis, relative_change
from spendmill.operators.questions import Anchored
from spendmill.operators.skew import Lookup, get_shuffle_partitions

_SPANISH_TERMS = ("comparar", "últimos 30", "anteriores 30")


@dataclass(frozen=True)
class _SummaryTemplates:
    sentence: str
    rose: str
    fell: str
    held: str
    unknown: str
    better: str
    worse: str
    cause: str


_SUMMARY_TEMPLATES = {
    "en": _SummaryTemplates(
        sentence="In the 30 days to %s, compared with the 30 days before, CAC %s and ROAS %s.",
        rose="rose %1$s to %2$s",
        fell="fell %1$s to %2$s",
        held="held at %2$s",
        unknown="cannot be compared",
        better="Efficiency improved",
        worse="Efficiency worsened",
        cause="%s, as conversions changed by %s while spend changed by %s.",
    ),
    "es": _SummaryTemplates(
        sentence="En los 30 días hasta el %s, frente a los 30 anteriores, el CAC %s y el ROAS %s.",
        rose="subió un %1$s hasta %2$s",
        fell="bajó un %1$s hasta %2$s",
        held="se mantuvo en %2$s",
        unknown="no se puede comparar",
        better="La eficiencia mejoró",
        worse="La eficiencia empeoró",
        cause="%s, pues las conversiones variaron un %s y el gasto un %s.",
    ),
}

# A smaller change would be shown as 0.00%.
_MIN_REPORTED_CHANGE = 0.00005


def summarize(requests_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Return anchor_date, language, cac_change, roas_change and a `summary` of up to two sentences per matched request.

    Summaries are rendered from templates using the metrics, so they need no external service and cannot misquote them.
    """
    anchored = Anchored(requests_df, facts_df)
    summaries_df = with_localized_summary(anchored.join(with_summaries(anchored.sums)))
    return summaries_df.select(
        "request_id", "anchor_date", "language", "cac_change", "roas_change", "summary"
    )


def with_summaries(totals_df: DataFrame) -> DataFrame:
    """Compute KPIs and their changes from both windows' totals, and add a summary column per language code."""
    current = compute_kpis()
    previous = compute_kpis("previous_")
    kpi_cols = {}
    for metric in ("spend", "conversions", "CAC", "ROAS"):
        name = metric.lower()
        change = relative_change(current[metric], previous[metric])
        kpi_cols |= {
            name: current[metric],
            f"previous_{name}": previous[metric],
            f"{name}_change": change,
        }
    return totals_df.withColumns(kpi_cols).withColumns(
        {
            language: _build_summary(templates)
            for language, templates in _SUMMARY_TEMPLATES.items()
        }
    )


def with_localized_summary(df: DataFrame) -> DataFrame:
    """Add the question's detected `language` and the matching `summary`. Requires the question, en and es columns."""
    df = df.withColumn(
        "language",
        F.when(mentions(F.col("question"), _SPANISH_TERMS), "es").otherwise("en"),
    )
    return df.withColumn(
        "summary", F.when(F.col("language") == "es", F.col("es")).otherwise(F.col("en"))
    )


def summarize_with_model(
    prompts_df: DataFrame, complete: Callable[[list[str]], list[str]]
) -> DataFrame:
    """Add a `summary` generated from each row's `prompt` by a caller-supplied language model.

    `complete` runs on the executors and returns completions for a batch of prompts. Prompts are deduplicated and the
    responses are checkpointed, so rereading the result makes no further model calls.
    """

    @F.pandas_udf("string")
    def generate_summaries(batch: pd.Series) -> pd.Series:
        return pd.Series(complete(batch.tolist()))

    distinct_df = (
        prompts_df.select("prompt")
        .distinct()
        .repartition(get_shuffle_partitions(prompts_df), "prompt")
    )
    return Lookup(
        distinct_df.withColumn("summary", generate_summaries("prompt")), ["prompt"]
    ).join(prompts_df)


def _build_summary(templates: _SummaryTemplates) -> Column:
    def describe_change(metric: str) -> Column:
        value = F.col(metric)
        change = F.col(f"{metric}_change")
        template = (
            F.when(change.isNull(), templates.unknown)
            .when(F.abs(change) < _MIN_REPORTED_CHANGE, templates.held)
            .when(value > F.col(f"previous_{metric}"), templates.rose)
            .otherwise(templates.fell)
        )
        return F.printf(template, format_percent(change), fixed(value, 2))

    overview = F.format_string(
        templates.sentence,
        F.col("anchor_date").cast("string"),
        describe_change("cac"),
        describe_change("roas"),
    )
    # Refunds can make CAC negative, in which case its change does not reflect efficiency.
    cac_change = F.when(
        (F.col("cac") > 0) & (F.col("previous_cac") > 0), F.col("cac_change")
    )
    efficiency_trend = F.when(cac_change < 0, templates.better).otherwise(
        templates.worse
    )
    changes = [
        signed_percent(F.col(f"{metric}_change")) for metric in ("conversions", "spend")
    ]
    explanation = F.when(
        F.abs(cac_change) >= _MIN_REPORTED_CHANGE,
        F.format_string(templates.cause, efficiency_trend, *changes),
    )
    return F.concat_ws(" ", overview, explanation)
