"""Linear models that are fitted by Spark aggregations and applied as plain column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, greatest, lit, zeroifnull

from basketlake.session import create_small_dataframe
from basketlake.sources.folders import write_report

_INTERCEPT = "(intercept)"
# Partial sums are merged in arbitrary order. Rounding keeps the model reproducible across runs.
_DIGITS = 6
_RIDGE_PENALTY = 1e-4
_MIN_RESIDUAL = 1e-3
_INTERCEPT_PRECISION = 0.1
_MAX_NEWTON_STEPS = 50


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one coefficient per feature column and an intercept."""

    coefficients: Mapping[str, float]
    intercept: float = 0.0

    def score(self) -> Column:
        """Return the weighted sum of a row's features plus the intercept."""
        terms = (
            col(feature) * coef for feature, coef in sorted(self.coefficients.items())
        )
        return sum(terms, lit(self.intercept))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the model to the table ``<model_dir>/coefficients``."""
        rows = [(_INTERCEPT, self.intercept), *self.coefficients.items()]
        df = create_small_dataframe(spark, rows, "feature string, coefficient double")
        write_report(df.coalesce(1), model_dir, "coefficients")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LinearModel":
        """Load a model written by ``save``."""
        coefficients = dict(spark.read.parquet(f"{model_dir}/coefficients").collect())
        intercept = coefficients.pop(_INTERCEPT)
        return cls(coefficients, intercept)


def _fit_weighted(examples: DataFrame, features: Sequence[str]) -> LinearModel:
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        examples
    )
    regression = GeneralizedLinearRegression(
        regParam=_RIDGE_PENALTY, weightCol="trust", fitIntercept=False
    )
    coefs = [
        round(float(coef), _DIGITS) for coef in regression.fit(vectors).coefficients
    ]
    return LinearModel(dict(zip(features, coefs)))


def fit_logistic(
    examples: DataFrame, label: Column, prior: Mapping[str, float], precision: float
) -> LinearModel:
    """Fit a logistic regression by Newton's method; its score is the log odds of a boolean label.

    ``prior`` maps each feature to its coefficient's Gaussian prior mean, and ``precision`` sets the
    prior's strength. The prior dominates with few examples, and the data dominates with many.
    """
    regressors = [lit(1.0), *map(col, prior)]
    prior_mean = np.array([0.0, *prior.values()])
    penalty = np.diag([_INTERCEPT_PRECISION] + [precision] * len(prior))

    def build_model(coefs: np.ndarray) -> LinearModel:
        return LinearModel(dict(zip(prior, coefs[1:].tolist())), float(coefs[0]))

    def weighted_sums(weight: Column) -> Column:
        return array(*(zeroifnull(F.sum(weight * x)) for x in regressors))

    probability, coefs = col("risk"), np.zeros(len(regressors))
    gradient_expr = weighted_sums(label.cast("double") - probability)
    hessian_expr = array(
        *(weighted_sums(probability * (1 - probability) * x) for x in regressors)
    )
    for _ in range(_MAX_NEWTON_STEPS):
        scored = examples.withColumn("risk", 1 / (1 + exp(-build_model(coefs).score())))
        gradient, hessian = map(
            np.array, scored.agg(gradient_expr, hessian_expr).first()
        )
        step = np.linalg.solve(
            hessian + penalty, gradient - penalty @ (coefs - prior_mean)
        )
        coefs += step
        # Convergence is quadratic, so the remaining error is about the square of the last step.
        if np.abs(step).max() ** 2 < 0.1**_DIGITS:
            return build_model(coefs.round(_DIGITS))
    raise ArithmeticError("The logistic regression did not converge")


def fit_least_absolute(
    examples: DataFrame, features: Sequence[str], target: Column, n_iterations: int = 3
) -> LinearModel:
    """Fit an approximate least absolute deviations model (no intercept), robust to outliers.

    Uses iteratively reweighted least squares, down-weighting rows with large residuals.
    """
    model = LinearModel({})
    for _ in range(n_iterations):
        residual = greatest(F.abs(target - model.score()), lit(_MIN_RESIDUAL))
        weighted = examples.withColumns({"label": target, "trust": 1 / residual})
        model = _fit_weighted(weighted, features)
    return model
