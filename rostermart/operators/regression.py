"""Ordinary least squares with one numeric predictor and any number of categorical predictors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit, struct, to_json

from rostermart.operators.joins import lookup_join
from rostermart.sources.scratch import IterationCheckpoint, materialized

# The solver stops when the residual has shrunk by this factor.
TOLERANCE = 1e-12

# Exact arithmetic needs at most one iteration per term. Beyond this limit the solver is considered stalled.
MAX_ITERATIONS_PER_TERM = 10

_SLOPE_TERM = "slope"


def compute_cell_moments(
    df: DataFrame, group_cols: Sequence[str], x_col: str, y_col: str
) -> DataFrame:
    """Compute the sufficient statistics for regressing `y_col` on `x_col` and `group_cols`."""
    x_value = col(x_col).cast("double")
    y_value = col(y_col).cast("double")
    return df.groupBy(*group_cols).agg(
        count("*").alias("n"),
        F.sum(x_value).alias("x"),
        F.sum(y_value).alias("y"),
        F.sum(x_value * x_value).alias("xx"),
        F.sum(x_value * y_value).alias("xy"),
    )


def compute_mean_residuals(
    cells: DataFrame, category_cols: Sequence[str], group_col: str
) -> DataFrame:
    """Regress y on x and `category_cols`, and return `n`, `mean_y` and `mean_residual` per `group_col`.

    `cells` is the output of `compute_cell_moments`, grouped by at least `category_cols` and `group_col`.
    Null is its own level. The intercept is implicit, since every cell has one level of each category.
    """
    terms = array(
        lit(_SLOPE_TERM),
        *(
            to_json(struct(name), {"ignoreNullFields": "false"})
            for name in category_cols
        ),
    )
    cell_terms = cells.withColumn("terms", terms).withColumn("term", explode("terms"))
    with materialized(_build_normal_equations(cell_terms), "equations") as equations:
        coefficients = solve_normal_equations(equations)
    return (
        lookup_join(cell_terms, coefficients, "term")
        .groupBy(group_col)
        .agg(
            expr(f"sum(n) FILTER (WHERE term = '{_SLOPE_TERM}') AS n"),
            expr(f"sum(y) FILTER (WHERE term = '{_SLOPE_TERM}') AS actual"),
            expr(f"sum(coefficient * if(term = '{_SLOPE_TERM}', x, n)) AS fitted"),
        )
        .selectExpr(
            group_col,
            "n",
            "actual / n AS mean_y",
            "(actual - fitted) / n AS mean_residual",
        )
    )


def _build_normal_equations(cell_terms: DataFrame) -> DataFrame:
    """Build the sparse matrix as (`term`, `other`, `weight`) rows, with the right-hand side `target` on the diagonal."""
    slope_count_expr = f"int(term = '{_SLOPE_TERM}') + int(other = '{_SLOPE_TERM}')"
    return (
        cell_terms.withColumn("other", explode("terms"))
        .groupBy("term", "other")
        .agg(
            expr(
                f"sum(CASE {slope_count_expr} WHEN 0 THEN n WHEN 1 THEN x ELSE xx END) AS weight"
            ),
            expr(
                f"sum(if(term = '{_SLOPE_TERM}', xy, y)) FILTER (WHERE term = other) AS target"
            ),
        )
    )


def solve_normal_equations(equations: DataFrame) -> DataFrame:
    """Solve for each term's `coefficient` using the Jacobi-preconditioned conjugate gradient method.

    Only scalar aggregates are collected to the driver.
    Raises `ArithmeticError` if the solver fails to converge, as it does when the system has no solution.
    """
    squared_error = "coalesce(sum(residual * residual / diagonal), 0)"
    state = (
        equations.where("term = other")
        .selectExpr(
            "term",
            "if(weight > 0, weight, 1) AS diagonal",
            "0D AS coefficient",
            "target AS residual",
        )
        .withColumn("direction", expr("residual / diagonal"))
    )
    error, num_terms = state.selectExpr(squared_error, "count(*)").collect()[0]
    error_threshold = error * TOLERANCE**2
    iterations = 0
    checkpoint = IterationCheckpoint("gradients")
    while not error <= error_threshold:
        weighted = lookup_join(
            equations,
            state.selectExpr("term AS other", "direction"),
            "other",
            skewed=False,
        )
        products = weighted.groupBy("term").agg(
            expr("sum(weight * direction) AS product")
        )
        state = checkpoint.advance(state.join(products, "term"))
        curvature = state.selectExpr("sum(direction * product)").collect()[0][0]
        iterations = iterations + 1
        if not curvature > 0 or iterations > MAX_ITERATIONS_PER_TERM * num_terms:
            raise ArithmeticError(
                f"The least-squares solver stalled after {iterations} steps, at an error of {error}"
            )
        state = state.withColumns(
            {
                "coefficient": col("coefficient")
                + error / curvature * col("direction"),
                "residual": col("residual") - error / curvature * col("product"),
            }
        ).drop("product")
        previous_error = error
        error = state.selectExpr(squared_error).collect()[0][0]
        state = state.withColumn(
            "direction",
            expr("residual / diagonal") + error / previous_error * col("direction"),
        )
    # Checkpoint the result, since its lineage would still depend on `equations` if no iteration ran.
    return checkpoint.advance(state.select("term", "coefficient"))
