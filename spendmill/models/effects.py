"""Separate the effects of platform, country and device on CAC with a multiplicative model."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmill.functions.literals import array_literal
from spendmill.functions.measures import ADDITIVE_MEASURES, reported
from spendmill.models.response import filter_positive_totals
from spendmill.operators import periods
from spendmill.operators.running import with_running_totals
from spendmill.operators.skew import Lookup
from spendmill.sources.scratch import materialize

FACTORS = ("platform", "country", "device")

_TOLERANCE = 1e-11
_MAX_STEPS = 2000
_MAX_LOG_STEP = 1.0
# The factors are not identifiable, so the Hessian is singular without this damping on its diagonal.
_DAMPING = 1e-13


def dimension_effects(facts: DataFrame) -> DataFrame:
    """Return fitted conversions and `lift` (actual / fitted) for each platform, country and device cell.

    This is a Poisson regression with spend as exposure. A cell's fitted conversions are its spend times one factor per
    dimension value, chosen so that fitted and actual marginal totals match for every platform, country and device.
    The log factors are fitted by Newton's method, with each step solved by conjugate gradients. Spark aggregates over
    the cells, so the driver holds only a few numbers per factor.
    """
    complete = facts.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in (*FACTORS, *ADDITIVE_MEASURES))
    )
    cells = filter_positive_totals(periods.aggregate_totals(complete, FACTORS)).select(
        *FACTORS, *map(reported, ADDITIVE_MEASURES)
    )
    cells = _with_factor_indices(materialize(cells))

    spend = _marginal_totals(cells, F.col("spend"))
    actual = _marginal_totals(cells, F.col("conversions"))
    overall_rate = actual.sum() / spend.sum() if len(spend) else 1
    log_factors = np.log(actual / spend) - np.log(overall_rate) * (1 - 1 / len(FACTORS))
    for _ in range(_MAX_STEPS):
        fitted_cells = cells.withColumn(
            "fitted", F.col("spend") * F.exp(_sum_cell_factors(log_factors))
        )
        fitted = _marginal_totals(fitted_cells, F.col("fitted"))
        if np.abs(fitted / actual - 1).max(initial=0) < _TOLERANCE:
            outputs = [
                "fitted AS fitted_conversions",
                "spend / fitted AS fitted_cac",
                "conversions / fitted AS lift",
            ]
            return fitted_cells.selectExpr(*FACTORS, *ADDITIVE_MEASURES, *outputs)
        step = _newton_step(fitted_cells, fitted, actual)
        log_factors = log_factors + step / max(1, np.abs(step).max() / _MAX_LOG_STEP)
    raise RuntimeError(f"The effects did not settle within {_MAX_STEPS} steps")


def _with_factor_indices(cells: DataFrame) -> DataFrame:
    """Add `factors`, the zero-based indices of a cell's platform, country and device among all dimension values."""
    terms = {name: F.concat(F.lit(f"{name}="), name) for name in FACTORS}
    distinct_terms = cells.select(
        F.explode(F.array(*terms.values())).alias("term")
    ).distinct()
    term_ids = Lookup(
        with_running_totals(distinct_terms, ["term"], {"number": F.lit(1)}), ["term"]
    )
    for name, term in terms.items():
        cells = term_ids.join(cells.withColumn("term", term)).withColumnRenamed(
            "number", f"{name}_number"
        )
    factor_indices = F.array(
        *[(F.col(f"{name}_number") - 1).cast("int") for name in FACTORS]
    )
    return materialize(
        cells.select(*FACTORS, *ADDITIVE_MEASURES, factor_indices.alias("factors"))
    )


def _sum_cell_factors(values: np.ndarray) -> Column:
    """Sum the entries of `values` at a cell's three factor indices."""
    factor_values = array_literal(values.tolist(), "double")
    return sum(
        F.get(factor_values, F.get("factors", index)) for index in range(len(FACTORS))
    )


def _marginal_totals(cells: DataFrame, value: Column) -> np.ndarray:
    """Return the sum of `value` over each factor's cells, ordered by factor index."""
    exploded = cells.select(
        F.explode("factors").alias("factor"), value.cast("double").alias("value")
    )
    return (
        exploded.groupBy("factor")
        .agg(F.sum("value").alias("total"))
        .toArrow()
        .sort_by("factor")["total"]
        .to_numpy()
    )


def _newton_step(
    cells: DataFrame, fitted: np.ndarray, actual: np.ndarray
) -> np.ndarray:
    """Solve Hessian @ step = actual - fitted by preconditioned conjugate gradients.

    The tolerance tightens as the fit converges. Each Hessian-vector product (`hvp`) takes one pass over the cells.
    """
    step = np.zeros_like(fitted)
    residual = actual - fitted
    direction = residual / fitted
    error = np.abs(direction).max()
    tolerance = max(min(0.1, error) * error, _TOLERANCE / 10)
    for _ in fitted:
        hvp = (
            _marginal_totals(cells, F.col("fitted") * _sum_cell_factors(direction))
            + _DAMPING * fitted * direction
        )
        squared_norm = residual @ (residual / fitted)
        step_size = squared_norm / (direction @ hvp)
        step = step + step_size * direction
        residual = residual - step_size * hvp
        if np.abs(residual / fitted).max() <= tolerance:
            break
        direction = (
            residual / fitted
            + residual @ (residual / fitted) / squared_norm * direction
        )
    return step
