"""Estimate year effects in a panel with company fixed effects, using preconditioned conjugate gradients.

The system has one equation per year. The solver is matrix-free: each iteration computes a matrix-vector product as a
Spark aggregation, so no single machine holds data proportional to the company count or the squared year count.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.scaling.joins import broadcast_if_small
from filinglake.scratch import materialize

# The solver has converged once every year's mean residual is within this tolerance of zero.
TOLERANCE = 1e-12
# Effects are only identified up to a constant. This ridge term keeps the preconditioner invertible.
RIDGE = 1e-10

LinearOperator = Callable[[np.ndarray], np.ndarray]


def solve_year_effects(panel_df: DataFrame) -> DataFrame:
    """Estimate a least-squares ``year_effect`` per ``fiscal_year`` from ``cik``, ``observed`` and ``company_mean``."""
    # Companies that report the same set of years contribute identically to the matrix, so group them together.
    patterns_df = materialize(
        panel_df.groupBy("cik")
        .agg(F.expr("sort_array(collect_list(fiscal_year)) AS years"))
        .groupBy("years")
        .agg(F.expr("min(cik) AS pattern"), F.expr("count(*) / size(years) AS weight"))
        .selectExpr(
            "pattern", "weight", "years", "posexplode(years) AS (place, fiscal_year)"
        )
        .selectExpr(
            "pattern",
            "weight",
            "fiscal_year",
            "get(years, place + 1) = fiscal_year + 1L AS has_next",
        )
    )
    totals_df = panel_df.groupBy("fiscal_year").agg(
        F.count("*"), F.expr("sum(observed - company_mean)")
    )
    weights_df = patterns_df.groupBy("fiscal_year").agg(
        F.sum("weight"), F.expr("sum(IF(has_next, weight, 0))")
    )
    years, company_counts, rhs, diag_weights, off_diag_weights = _collect_by_year(
        totals_df.join(weights_df, "fiscal_year")
    )

    def to_dataframe(effects: np.ndarray) -> DataFrame:
        return panel_df.sparkSession.createDataFrame(
            pa.table({"fiscal_year": years, "year_effect": effects})
        )

    def matvec(effects: np.ndarray) -> np.ndarray:
        shares_df = (
            patterns_df.join(broadcast_if_small(to_dataframe(effects)), "fiscal_year")
            .groupBy("pattern")
            .agg(
                F.collect_list("fiscal_year").alias("years"),
                F.expr("sum(weight * year_effect) AS share"),
            )
            .select(F.explode("years").alias("fiscal_year"), "share")
        )
        return (
            company_counts * effects
            - _collect_by_year(shares_df.groupBy("fiscal_year").sum("share"))[1]
        )

    preconditioner = _build_tridiagonal_solver(
        (1 + RIDGE) * company_counts - diag_weights, -off_diag_weights
    )
    return to_dataframe(
        _solve_conjugate_gradient(
            matvec, preconditioner, rhs, TOLERANCE * company_counts
        )
    )


def _collect_by_year(df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in df.toArrow().sort_by("fiscal_year").columns]


def _solve_conjugate_gradient(
    matvec: LinearOperator,
    preconditioner: LinearOperator,
    rhs: np.ndarray,
    tolerances: np.ndarray,
) -> np.ndarray:
    solution, residual = np.zeros(len(rhs)), rhs
    direction, prev_rho = np.zeros(len(rhs)), 1.0
    while (np.abs(residual) > tolerances).any():
        preconditioned_residual = preconditioner(residual)
        rho = residual @ preconditioned_residual
        direction = preconditioned_residual + rho / prev_rho * direction
        prev_rho = rho
        product = matvec(direction)
        if (curvature := direction @ product) <= 0:
            break  # Only floating-point rounding error remains.
        solution = solution + rho / curvature * direction
        residual = residual - rho / curvature * product
    return solution


def _build_tridiagonal_solver(
    diagonal: np.ndarray, off_diagonal: np.ndarray
) -> LinearOperator:
    """Build a solver for the tridiagonal part of the system, which resolves long chains of adjacent years at once."""
    pivots = diagonal.copy()
    for i in range(1, len(pivots)):
        pivots[i] -= off_diagonal[i - 1] ** 2 / pivots[i - 1]

    def solve(rhs: np.ndarray) -> np.ndarray:
        solution = np.append(rhs, 0.0)
        for i in range(1, len(pivots)):
            solution[i] -= off_diagonal[i - 1] / pivots[i - 1] * solution[i - 1]
        for i in reversed(range(len(pivots))):
            solution[i] = (solution[i] - off_diagonal[i] * solution[i + 1]) / pivots[i]
        return solution[:-1]

    return solve
