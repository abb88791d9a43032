"""Exact sum aggregates and the five KPIs derived from them.

Summing doubles depends on row order, so the last digits of a report would vary between runs. Casting every row to
decimal fixes that, but makes aggregation about three times slower. These aggregates instead split each value into
two integer parts, sum them exactly with primitive accumulators, and build one decimal per group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

REVENUE_PER_CONVERSION = 100.0

# KPI names in report order.
METRICS = ("spend", "conversions", "revenue", "CAC", "ROAS")

# Base measures from which all KPIs are derived.
ADDITIVE_MEASURES = ("spend", "conversions")

# Schema for stored sums that are updated incrementally.
SUMS_SCHEMA = "spend decimal(38,9), conversions decimal(38,0)"

_LOW_BITS = 20


def exact_sums(
    df: DataFrame,
    measures: Sequence[str] = ADDITIVE_MEASURES,
    where: Column | None = None,
    prefix: str = "",
) -> list[Column]:
    """Build aggregates that sum the measures as decimals, with scale 9 for spend. Empty input yields null.

    Measures may be fact columns, `partial_sums` or decimals from an earlier step. A spend of 1e28 or more overflows
    the decimal type and fails the job.
    """

    def filtered_sum(value: Column) -> Column:
        return F.sum(value if where is None else F.when(where, value))

    def exact_sum(name: str) -> Column:
        if isinstance(df.schema[name].dataType, DecimalType):
            return filtered_sum(F.col(name))
        high, low = map(filtered_sum, _split_high_low(df, name))
        return _raise_on_overflow(_combine_high_low(name, high, low), high, name)

    return [exact_sum(name).alias(prefix + name) for name in measures]


def partial_sums(
    df: DataFrame, measures: Sequence[str] = ADDITIVE_MEASURES
) -> list[Column]:
    """Build partial sums for re-aggregation, kept as high/low structs to avoid the cost of building decimals."""
    sums = []
    for name in measures:
        high, low = _split_high_low(df, name)
        sums.append(
            F.struct(F.sum(high).alias("high"), F.sum(low).alias("low")).alias(name)
        )
    return sums


def control_total(df: DataFrame, name: str) -> Column:
    """Convert a `partial_sums` column to its `reported` type for logging, which must not fail on extreme values.

    Spend that overflows a decimal falls back to a double, and counts beyond 64 bits are clamped to the bigint range.
    """
    high, low = _split_high_low(df, name)
    data_type = "double" if _is_money(name) else "bigint"
    fallback = (
        high
        if _is_money(name)
        else F.when(high > 0, 2**63 - 1).when(high < 0, -(2**63))
    )
    return F.coalesce(
        _combine_high_low(name, high, low).try_cast(data_type), fallback
    ).alias(name)


def _split_high_low(df: DataFrame, name: str) -> tuple[Column, Column]:
    """Split a measure into two integer parts: units and billionths for money, or high and low bits for counts."""
    if isinstance(df.schema[name].dataType, StructType):
        return F.col(f"{name}.high"), F.col(f"{name}.low")
    if _is_money(name):
        # Doubles have 15 significant digits of precision, so the last decimals of an amount in the millions are noise.
        fraction = f"({name} - rint({name}))"
        billionths = f"if(abs({name}) < 1e6, rint({fraction} * 1e9), rint({fraction} * 1e6) * 1e3)"
        return F.expr(f"rint({name})"), F.expr(billionths)
    return F.expr(f"shiftright({name}, {_LOW_BITS})"), F.expr(
        f"{name} & {2**_LOW_BITS - 1}"
    )


def _combine_high_low(name: str, high: Column, low: Column) -> Column:
    if _is_money(name):
        return high.try_cast("decimal(28,0)") + low.try_cast("decimal(26,0)") * F.expr(
            "0.000000001"
        )
    return high.cast("decimal(19,0)") * 2**_LOW_BITS + low


def _raise_on_overflow(converted: Column, original: Column, name: str) -> Column:
    """Return the converted value, failing the job if the conversion overflowed to null."""
    overflow_error = F.expr(f"raise_error('A sum of {name} is too large to report')")
    return F.when(original.isNotNull(), F.coalesce(converted, overflow_error))


def _is_money(name: str) -> bool:
    return "spend" in name


def reported(name: str) -> Column:
    """Cast a decimal sum to its report type: double for spend, bigint for counts. Count overflow fails the job."""
    value = F.col(name)
    return (
        value.cast("double")
        if _is_money(name)
        else _raise_on_overflow(value.try_cast("bigint"), value, name)
    ).alias(name)


def difference(left: Column | str, right: Column | str) -> Column:
    """Subtract two decimal sums, treating null as zero. Precision is reduced so that Spark keeps the full scale."""
    return F.zeroifnull(left).cast("decimal(37,9)") - F.zeroifnull(right).cast(
        "decimal(37,9)"
    )


def round_to_cents(amount: Column | str) -> Column:
    """Round a decimal amount to cents."""
    return F.round(amount, 2)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is not positive."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )


def relative_change(current: Column, previous: Column) -> Column:
    """Return the change as a fraction of `previous`, or null if `previous` is null or zero."""
    return F.try_divide(current - previous, previous)


def compute_kpis(
    prefix: str = "", revenue_per_conversion: float = REVENUE_PER_CONVERSION
) -> dict[str, Column]:
    """Compute the five KPIs as doubles, keyed by name, from the `<prefix>spend` and `<prefix>conversions` columns."""
    spend = F.col(f"{prefix}spend").cast("double")
    conversions = F.col(f"{prefix}conversions").cast("double")
    revenue = conversions * revenue_per_conversion
    return dict(
        zip(
            METRICS,
            (
                spend,
                conversions,
                revenue,
                ratio(spend, conversions),
                ratio(revenue, spend),
            ),
        )
    )


def kpi_columns(prefix: str = "") -> list[Column]:
    """Return the prefixed KPI columns in wide format: spend, conversions, revenue, cac and roas."""
    kpis = compute_kpis(prefix)
    derived = [
        kpis[metric].alias(prefix + metric.lower())
        for metric in ("revenue", "CAC", "ROAS")
    ]
    return [reported(f"{prefix}spend"), reported(f"{prefix}conversions"), *derived]


def unpivot_metrics(**kpi_sets: dict[str, Column]) -> Column:
    """Unpivot KPIs into five rows in report order, keeping nulls: `metric` plus a column per `compute_kpis` result."""
    metric_structs = [
        F.struct(
            F.lit(metric).alias("metric"),
            *[kpis[metric].alias(name) for name, kpis in kpi_sets.items()],
        )
        for metric in METRICS
    ]
    return F.inline(F.array(*metric_structs))
