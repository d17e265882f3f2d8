"""Per-group minimum covariance determinant (MCD) estimation in pure Spark SQL.

The estimate is the mean and covariance of the fixed fraction of a group's points with the smallest covariance
determinant. It is computed by concentration steps (C-steps) starting from the coordinate-wise median: each step refits
on the points closest to the current estimate, which reduces the determinant until convergence.

A group's points are never sorted or collected. Each step pre-aggregates their moments by group and narrow distance
bucket before the shuffle. The closest points are then the leading buckets, with the last one weighted fractionally.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, product
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.operators.distribution import join_materialized_lookup
from feedloom.scratch import materialize

# Buckets per unit of log squared distance, and the squared distance below which all points share one bucket.
_BANDS = 16
_INNERMOST = 0.01


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the chi-square quantile using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    return (
        degrees_of_freedom
        * NormalDist(1 - variance, variance**0.5).inv_cdf(probability) ** 3
    )


def _chi_square_probability(value: float, degrees_of_freedom: int) -> float:
    variance = 2 / (9 * degrees_of_freedom)
    return NormalDist(1 - variance, variance**0.5).cdf(
        (value / degrees_of_freedom) ** (1 / 3)
    )


@dataclass(frozen=True)
class RobustCovariance:
    """MCD estimator with ridge regularization.

    ``min_spreads`` holds one standard deviation per axis, whose square is added to the covariance diagonal. This keeps
    the covariance invertible when an axis is nearly constant, and stops tiny deviations on it from becoming outliers.
    ``support`` is the fraction of points used for an estimate. Iteration stops when no group's log-determinant
    decreases by more than ``tolerance``, or after ``max_steps``.
    """

    min_spreads: Sequence[float]
    support: float = 0.6
    tolerance: float = 0.05
    max_steps: int = 20

    def fit(self, points: DataFrame) -> DataFrame:
        """Return ``size``, ``centre``, ``precision`` and ``log_det`` for each ``group``.

        ``points`` must be materialized and have a ``point`` array column.
        """
        axes = range(len(self.min_spreads))
        # An exact median keeps one counter per distinct value, so the points should be rounded.
        medians = points.groupBy("group").agg(
            F.array(*(F.median(F.col("point")[i]) for i in axes)).alias("centre")
        )
        ridge = _sql_array(f"{self._ridge(i, j)}D" for i, j in product(axes, axes))
        models = materialize(
            self._inverted(medians, ridge).withColumn("log_det", F.lit(float("inf")))
        )
        for _ in range(self.max_steps):
            models = materialize(
                self._concentrate(join_materialized_lookup(points, models, ["group"]))
            )
            if models.filter(
                F.col("earlier_log_det") - F.col("log_det") > self.tolerance
            ).isEmpty():
                break
        return models.select("group", "size", "centre", "precision", "log_det")

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance of each row's ``point``, given its ``centre`` and ``precision``."""
        num_axes = len(self.min_spreads)
        terms = (
            f"{1 + (i != j)} * precision[{i * num_axes + j}] * (point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}])"
            for i, j in combinations_with_replacement(range(num_axes), 2)
        )
        return F.expr(" + ".join(terms))

    def _concentrate(self, points_with_models: DataFrame) -> DataFrame:
        axes = range(len(self.min_spreads))
        moments = {f"m{i}": f"point[{i}]" for i in axes}
        moments |= {
            f"m{i}_{j}": f"point[{i}] * point[{j}]"
            for i, j in combinations_with_replacement(axes, 2)
        }
        bucket = F.floor(
            _BANDS * F.log(F.greatest(self.squared_distance(), F.lit(_INNERMOST)))
        )
        buckets = points_with_models.groupBy(
            "group", F.col("log_det").alias("earlier_log_det"), bucket.alias("band")
        ).agg(
            F.count("*").alias("points"),
            *(F.expr(f"sum({term}) AS {name}") for name, term in moments.items()),
        )
        distance_window = Window.partitionBy("group").orderBy("band")
        group_size = F.sum("points").over(
            distance_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        preceding_count = F.sum("points").over(distance_window) - F.col("points")
        bucket_weight = F.least(
            (self.support * group_size - preceding_count) / F.col("points"), F.lit(1.0)
        )
        support_buckets = buckets.withColumns(
            {"size": group_size, "share": bucket_weight}
        ).filter("share > 0")
        means = support_buckets.groupBy("group", "size", "earlier_log_det").agg(
            *(
                F.expr(f"sum(share * {name}) / sum(share * points) AS {name}")
                for name in moments
            )
        )
        # Consistency correction: using only the central points of a normal distribution underestimates its covariance.
        correction = self.support / _chi_square_probability(
            chi_square_quantile(self.support, len(axes)), len(axes) + 2
        )
        covariance = _sql_array(
            f"{correction}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j}) + {self._ridge(i, j)}D"
            for i, j in product(axes, axes)
        )
        return self._inverted(
            means.withColumn("centre", _sql_array(f"m{i}" for i in axes)), covariance
        ).drop(*moments)

    def _ridge(self, row: int, column: int) -> float:
        return self.min_spreads[row] ** 2 * (row == column)

    def _inverted(self, df: DataFrame, covariance: Column) -> DataFrame:
        """Add ``precision`` and ``log_det``. Applying the sweep operator to every pivot yields the negated inverse."""
        n = len(self.min_spreads)
        pivot = f"state.cells[k * {n + 1}]"
        sweep_sql = f"""
            aggregate(
                sequence(0, {n - 1}),
                named_struct('cells', covariance, 'log_det', 0D),
                (state, k) -> named_struct(
                    'cells', transform(state.cells, (cell, at) -> CASE
                        WHEN at = k * {n + 1} THEN -1 / cell
                        WHEN at div {n} = k OR at % {n} = k THEN cell / {pivot}
                        ELSE cell - state.cells[at - at % {n} + k] * state.cells[k * {n} + at % {n}] / {pivot} END),
                    'log_det', state.log_det + ln({pivot})),
                state -> named_struct('precision', transform(state.cells, cell -> -cell), 'log_det', state.log_det))
        """
        inverted = df.withColumn("covariance", covariance).withColumn(
            "swept", F.expr(sweep_sql)
        )
        return inverted.select(*df.columns, "swept.*")


def _sql_array(terms: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(terms)})")
