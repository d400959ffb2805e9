"""Fit linear models by aggregating and solving the normal equations.

Each pass over the data is a single generated aggregation whose output size depends only on the
number of features. Constant features get weight 0. Collinear features, such as class counts that
sum to the vehicle count, get the minimum-norm solution.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.sources.tables import create_small_dataframe

# Relative tolerance below which a sum of many doubles is treated as rounding error.
_PRECISION = 1e-13
_ORIGIN_SAMPLE_ROWS = 25


class LinearModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A linear model that adds a ``predicted`` column. Supports MLlib persistence and pipelines."""

    features = Param(
        Params._dummy(), "features", "input columns", TypeConverters.toListString
    )
    terms = Param(
        Params._dummy(), "terms", "intercept, then weights", TypeConverters.toListFloat
    )

    def __init__(
        self, features: Sequence[str] = (), terms: Sequence[float] = (0.0,)
    ) -> None:
        super().__init__()
        self.set(self.features, list(features))
        self.set(self.terms, list(terms))

    @property
    def intercept(self) -> float:
        """The prediction when all features are 0."""
        return self.getOrDefault(self.terms)[0]

    @property
    def coefficients(self) -> dict[str, float]:
        """The coefficient of each feature, in its original units."""
        return dict(
            zip(self.getOrDefault(self.features), self.getOrDefault(self.terms)[1:])
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = (
            F.col(name).cast("double") * weight
            for name, weight in self.coefficients.items()
        )
        return dataset.withColumn("predicted", sum(terms, F.lit(self.intercept)))


def linear_coefficients(spark: SparkSession, model: LinearModel | None) -> DataFrame:
    """Return the model's signed coefficients as a DataFrame, excluding the intercept."""
    weights = model.coefficients.items() if model else ()
    rows = [(index, name, weight) for index, (name, weight) in enumerate(weights)]
    return create_small_dataframe(
        spark, rows, "feature_index int, feature string, coefficient double"
    )


@dataclass(frozen=True)
class _DesignMatrix:
    """An intercept ``x0`` (always 1), plus features ``x1``... and ``y`` centered on ``origin``.

    Centering avoids precision loss in sums of products when a column has a large mean. The fit does
    not depend on the origin, so the median of a small sample is sufficient.
    """

    rows: DataFrame
    features: Sequence[str]
    origin: np.ndarray

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label_col: str,
        weight_col: str | None = None,
    ) -> Self | None:
        """Build the design matrix for ``df``, or return None if it is empty."""
        exprs = [f"double(`{name}`)" for name in [*features, label_col]]
        sample = df.selectExpr(*exprs).take(_ORIGIN_SAMPLE_ROWS)
        if not sample:
            return None
        origin = np.median(sample, axis=0)
        names = [*(f"x{index + 1}" for index in range(len(features))), "y"]
        centered = (
            f"{expr} - ({offset}d) as {name}"
            for expr, offset, name in zip(exprs, origin, names)
        )
        design_df = df.selectExpr("1d as x0", *centered, f"{weight_col or 1} as w")
        return cls(design_df, features, origin)

    @property
    def terms(self) -> list[str]:
        return [f"x{index}" for index in range(len(self.features) + 1)]

    def vector_sum(self, factor: str) -> str:
        """Return SQL for the sum of ``factor`` times each term."""
        return f"array({', '.join(f'sum({factor} * {term})' for term in self.terms)})"

    def matrix_sum(self, factor: str) -> str:
        """Return SQL for the Gram matrix of the terms, weighted by ``factor``."""
        return f"array({', '.join(self.vector_sum(f'{factor} * {term}') for term in self.terms)})"

    def least_squares(self) -> np.ndarray:
        sums = self.rows.selectExpr(
            self.matrix_sum("w"), self.vector_sum("w * y")
        ).first()
        return _solve_normal_equations(*map(np.array, sums))

    def model(self, solution: np.ndarray) -> LinearModel:
        """Convert a solution to a model over the original, uncentered columns."""
        intercept = solution[0] + self.origin[-1] - solution[1:] @ self.origin[:-1]
        return LinearModel(self.features, [intercept, *solution[1:]])


def _solve_normal_equations(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution of normal equations that may be singular or badly scaled."""
    if not (np.isfinite(matrix).all() and np.isfinite(vector).all()):
        raise OverflowError(
            "The values are too large to be squared in double precision."
        )
    norms = np.sqrt(np.diag(matrix))
    scale = np.divide(1.0, norms, out=np.zeros_like(norms), where=norms > 0)
    scaled = np.linalg.lstsq(
        matrix * np.outer(scale, scale), vector * scale, rcond=_PRECISION
    )[0]
    return np.where(norms > 0, scaled * scale, 0.0)


def fit_least_squares(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    weight_col: str | None = None,
) -> LinearModel | None:
    """Fit least squares with an intercept in one pass. Return None if ``df`` is empty."""
    design = _DesignMatrix.of(df, features, label_col, weight_col)
    return design and design.model(design.least_squares())


def _compute_huber_terms(
    design: _DesignMatrix, solution: np.ndarray, threshold: float
) -> list[np.ndarray]:
    """Return the Huber loss, its negative gradient, and the inlier and outlier curvature matrices.

    The loss of the all-zero solution is subtracted so that an extreme outlier cannot mask changes
    in the loss.
    """
    fitted = " + ".join(
        f"({weight}d) * {term}" for weight, term in zip(solution, design.terms)
    )
    clipped_residual, clipped_y = (
        f"greatest(-{threshold}d, least({threshold}d, {r}))" for r in ("miss", "y")
    )
    sums = (
        design.rows.selectExpr("*", f"{fitted} as fitted", f"y - ({fitted}) as miss")
        .selectExpr("*", f"{clipped_residual} as pull", f"{clipped_y} as flat_pull")
        .selectExpr(
            "sum((pull - flat_pull) * (y - (pull + flat_pull) / 2) - pull * fitted)",
            design.vector_sum("pull"),
            design.matrix_sum("if(pull = miss, 1d, 0d)"),
            design.matrix_sum("if(pull = miss, 0d, pull / miss)"),
        )
    )
    return [np.array(value) for value in sums.first()]


def fit_huber(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    threshold: float,
    max_passes: int = 100,
) -> LinearModel | None:
    """Fit a Huber regression with a fixed ``threshold``. Return None if ``df`` is empty.

    MLlib's Huber regression also estimates a scale, which changes the effective threshold. Here
    each pass takes a damped Newton step. At full damping this is iteratively reweighted least
    squares (IRLS), which always reduces the loss; as damping decreases, it converges to the exact
    minimum within a few passes. Raises ``RuntimeError`` if not converged after ``max_passes``.
    """
    design = _DesignMatrix.of(df, features, label_col)
    if design is None:
        return None
    solution = np.zeros(len(design.terms))
    damping = 0.1
    loss, neg_gradient, inlier_gram, outlier_gram = _compute_huber_terms(
        design, solution, threshold
    )
    for _ in range(max_passes):
        step = _solve_normal_equations(
            inlier_gram + damping * outlier_gram, neg_gradient
        )
        tolerance = _PRECISION * (abs(loss) + threshold**2)
        if step @ neg_gradient <= tolerance:
            return design.model(solution + step)
        trial = _compute_huber_terms(design, solution + step, threshold)
        if trial[0] <= loss + tolerance:
            solution, damping = solution + step, damping / 10
            loss, neg_gradient, inlier_gram, outlier_gram = trial
        else:
            damping = min(1.0, damping * 4)
    raise RuntimeError(f"The Huber fit has not settled after {max_passes} passes.")
