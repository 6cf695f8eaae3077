"""Least-squares regression computed from aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmetrics.functions.statistics import clamp, has_multiple_values
from jobmetrics.operators.lookup import regrouping
from jobmetrics.sources.workspace import materialize, release, stored_result

_SWEEPS_PER_CHECKPOINT = 5

# Two predictors count as collinear if 1 - r^2 is within floating-point noise of zero.
_COLLINEAR_BELOW = 1e-12


def fit_two_predictor_ols(
    rows: DataFrame, target: str, x1_col: str, x2_col: str
) -> DataFrame:
    """Fit an OLS regression of ``target`` on two predictors in one pass and return a single row.

    The three columns must be null in the same rows, if any; ``row_count`` counts non-null rows.
    ``intercept``, ``first_slope``, ``second_slope`` and ``r_squared`` are null if the fit is not
    unique. ``r_squared`` is also null for a constant target. ``second_min`` is the minimum of
    ``x2_col``.
    """
    moments = rows.agg(
        F.count(target).alias("row_count"),
        F.min(x2_col).alias("second_min"),
        (has_multiple_values(x1_col) & has_multiple_values(x2_col)).alias(
            "predictors_vary"
        ),
        has_multiple_values(target).alias("target_varies"),
        F.avg(x1_col).alias("mean_1"),
        F.avg(x2_col).alias("mean_2"),
        F.avg(target).alias("mean_y"),
        F.var_pop(x1_col).alias("s11"),
        F.var_pop(x2_col).alias("s22"),
        F.var_pop(target).alias("syy"),
        F.covar_pop(x1_col, x2_col).alias("s12"),
        F.covar_pop(x1_col, target).alias("s1y"),
        F.covar_pop(x2_col, target).alias("s2y"),
    )
    s11, s22, syy, s12, s1y, s2y = map(
        F.col, ["s11", "s22", "syy", "s12", "s1y", "s2y"]
    )
    determinant = s11 * s22 - s12 * s12
    has_unique_fit = F.col("predictors_vary") & (
        determinant > _COLLINEAR_BELOW * s11 * s22
    )
    slope_1 = F.when(has_unique_fit, F.try_divide(s1y * s22 - s2y * s12, determinant))
    slope_2 = F.when(has_unique_fit, F.try_divide(s2y * s11 - s1y * s12, determinant))
    intercept = F.col("mean_y") - slope_1 * F.col("mean_1") - slope_2 * F.col("mean_2")
    r_squared = clamp(F.try_divide(slope_1 * s1y + slope_2 * s2y, syy), 0.0, 1.0)
    return moments.select(
        "row_count",
        intercept.alias("intercept"),
        slope_1.alias("first_slope"),
        slope_2.alias("second_slope"),
        F.when(has_unique_fit & F.col("target_varies"), r_squared).alias("r_squared"),
        "second_min",
    )


@stored_result
def adjusted_effects(
    rows: DataFrame, target: str, factor: str, control: str, sweeps: int
) -> DataFrame:
    """Estimate each ``factor`` level's additive ``effect`` on ``target``, adjusted for ``control``.

    Uses backfitting with effects initialized to zero. Each sweep fits the control effects to the
    residuals of the factor effects, then vice versa. The input is read once: sweeps operate on one
    count and sum per pair of levels. ``row_count`` is the number of rows per level.
    """
    cells = materialize(
        rows.groupBy(factor, control).agg(
            F.count("*").alias("cell_rows"), F.sum(target).alias("cell_sum")
        )
    )
    residual_sum = F.sum(F.col("cell_sum") - F.col("cell_rows") * F.col("effect"))
    row_count = F.sum("cell_rows")
    effect_aggs = row_count.alias("row_count"), (residual_sum / row_count).alias(
        "effect"
    )

    def init_effects(level_col: str) -> DataFrame:
        initial_aggs = row_count.alias("row_count"), F.lit(0.0).alias("effect")
        return materialize(cells.groupBy(level_col).agg(*initial_aggs))

    checkpoint = effects = init_effects(factor)
    with (
        regrouping(cells, effects, factor, by=control) as group_by_control,
        regrouping(cells, init_effects(control), control, by=factor) as group_by_factor,
    ):
        for sweep in range(1, sweeps + 1):
            effects = group_by_factor(group_by_control(effects).agg(*effect_aggs)).agg(
                *effect_aggs
            )
            if sweep % _SWEEPS_PER_CHECKPOINT == 0 or sweep == sweeps:
                effects = materialize(effects)
                release(checkpoint)
                checkpoint = effects
    return effects
