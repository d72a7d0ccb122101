"""Distributed minimum covariance determinant (MCD) estimation for many groups of points of arbitrary size.

The MCD estimate is the mean and covariance of the fixed-size subset of a group whose covariance has the smallest
determinant, so outliers cannot mask themselves by inflating it. A *concentration step* (C-step) refits on the points
nearest to the current estimate and never increases the determinant (Rousseeuw and Van Driessen, 1999).
Ridge regularization keeps the covariance invertible when most points coincide (Boudt et al., 2020).

1. Each group is hash-partitioned into bounded shards. Each shard runs a multi-start search for its best subset.
2. The shards' subsets are pooled into the group's initial estimate.
3. C-steps run over the whole group until the determinant converges. Each shard sums its points' moments in narrow
   distance bins (*shells*), Spark aggregates them per shell, and the innermost shells form the next subset.

All points are used, each task processes one shard at a time, and the estimates are never collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensefinder.llm.arrays import find_equal_runs
from sensefinder.llm.frames import phases
from sensefinder.operators.distribution import lookup_join
from sensefinder.sources.workspace import materialize_as_table

POINTS_PER_SHARD = 2**12

# Shells are log-scale bins of squared distance, with a relative width of about 1/64. The last one is unbounded.
_SHELLS_PER_UNIT = 64
_LAST_SHELL = 8 * _SHELLS_PER_UNIT

_SHELL_SCHEMA = "group string, shell int, moments array<double>"
_ESTIMATE_SCHEMA = "group string, centre array<double>, covariance array<double>, log_determinant double"


def chi_square_cdf(value: float, degrees: int) -> float:
    """Evaluate the chi-square CDF at ``value`` using the series expansion of the incomplete gamma function."""
    shape, half_value = degrees / 2, value / 2
    terms = (
        (shape + k) * math.log(half_value) - half_value - math.lgamma(shape + k + 1)
        for k in range(int(value) + 100)
    )
    return math.fsum(map(math.exp, terms))


def chi_square_quantile(share: float, degrees: int) -> float:
    """Find the chi-square quantile at cumulative probability ``share`` by bisection."""
    low, high = 0.0, 200.0 + 10 * degrees
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, degrees) < share else (low, middle)
        )
    return high


@dataclass(frozen=True)
class Ellipsoid:
    """The mean and covariance of a set of points."""

    centre: np.ndarray
    covariance: np.ndarray

    @classmethod
    def around(cls, points: np.ndarray) -> Ellipsoid:
        """Estimate the mean and covariance from a matrix with one point per row."""
        centre = points.mean(axis=0)
        return cls(centre, (points - centre).T @ (points - centre) / len(points))

    def whitening(self, ridge: float) -> np.ndarray:
        """Return the whitening matrix, which maps a centred point to a vector whose norm is its Mahalanobis distance."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.covariance)
        return eigenvectors / np.sqrt(eigenvalues.clip(0) + ridge)

    def squared_distances(self, points: np.ndarray, ridge: float) -> np.ndarray:
        """Return the squared Mahalanobis distance of each point."""
        return (((points - self.centre) @ self.whitening(ridge)) ** 2).sum(axis=1)

    def log_determinant(self, ridge: float) -> float:
        """Return the log-determinant of the regularized covariance, the objective that the search minimizes."""
        return float(np.log(np.linalg.eigvalsh(self.covariance).clip(0) + ridge).sum())


@dataclass(frozen=True)
class MinCovDetSearch:
    """MCD search for the most concentrated ``support`` fraction of each group's points, with ``dimensions`` features.

    Tolerates an outlier fraction of up to ``1 - support`` per group. ``ridge`` is added to every variance. Each shard
    starts from the points nearest to its median and from ``random_starts`` small random subsets. A group has
    converged once a step reduces its log-determinant by less than ``tolerance``.
    """

    dimensions: int
    support: float = 0.7
    ridge: float = 1.0
    random_starts: int = 20
    tolerance: float = 1e-3

    def __post_init__(self) -> None:
        if not (0.5 <= self.support < 1 and self.ridge > 0 and self.tolerance > 0):
            raise ValueError(
                "the support must be in [0.5, 1), and the ridge and the tolerance above 0"
            )

    @property
    def moments(self) -> int:
        """The number of sufficient statistics (count, sums and sums of products) for a set of points."""
        return (self.dimensions + 1) * (self.dimensions + 2) // 2

    def squared_distance(self) -> str:
        """Build SQL for the squared Mahalanobis distance from the ``point``, ``centre`` and ``whitening`` columns."""
        axes = range(self.dimensions)

        def whitened_sql(axis: int) -> str:
            return " + ".join(
                f"(point[{i}] - centre[{i}]) * whitening[{i * len(axes) + axis}]"
                for i in axes
            )

        return " + ".join(f"pow({whitened_sql(axis)}, 2)" for axis in axes)

    def contributions(self) -> str:
        """Build SQL for the per-feature contributions that sum to :meth:`squared_distance`.

        These are its Shapley values (Mayrhofer and Filzmoser, 2023): the elementwise product of the centred point
        with the inverse covariance times the centred point.
        """
        axes = f"sequence(0, {self.dimensions - 1})"

        def sum_sql(variable: str, term: str) -> str:
            return f"aggregate({axes}, 0D, (sum, {variable}) -> sum + {term})"

        inverse = sum_sql(
            "axis",
            " * ".join(
                f"whitening[{row} * {self.dimensions} + axis]"
                for row in ("own", "other")
            ),
        )
        product = sum_sql("other", f"(point[other] - centre[other]) * {inverse}")
        return f"transform({axes}, own -> (point[own] - centre[own]) * {product})"

    def concentrate(self, points: np.ndarray) -> np.ndarray:
        """Return the indices of a shard's best subset. Each start gets two C-steps; the top three run to convergence."""
        subset_size = math.ceil(self.support * len(points))
        rng = np.random.default_rng(0)

        def run_c_steps(
            subset: np.ndarray, steps_left: float
        ) -> tuple[float, np.ndarray]:
            estimate = Ellipsoid.around(points[subset])
            log_det = math.inf
            while True:
                subset = np.argpartition(
                    estimate.squared_distances(points, self.ridge), subset_size - 1
                )[:subset_size]
                estimate = Ellipsoid.around(points[subset])
                prev_log_det = log_det
                steps_left = steps_left - 1
                log_det = estimate.log_determinant(self.ridge)
                if steps_left == 0 or log_det >= prev_log_det - 1e-12:
                    return log_det, subset

        deviations = np.abs(points - np.median(points, axis=0))
        median_subset = np.argsort(
            (deviations**2 / (np.median(deviations, axis=0) ** 2 + self.ridge)).sum(
                axis=1
            )
        )[:subset_size]
        initial_subsets = [
            median_subset,
            *rng.integers(len(points), size=(self.random_starts, self.dimensions + 1)),
        ]
        candidates = sorted(
            (run_c_steps(initial, 2) for initial in initial_subsets),
            key=lambda result: result[0],
        )[:3]
        return min(
            (run_c_steps(subset, math.inf) for _, subset in candidates),
            key=lambda result: result[0],
        )[1]

    def best_subset(self, shard: pa.StructScalar) -> Iterator[tuple]:
        """Yield the summed moments of a shard's best subset as a single shell."""
        points = self._matrix(shard["points"])
        yield 0, _point_moments(points[self.concentrate(points)]).sum(axis=0)

    def shells(self, shard: pa.StructScalar) -> Iterator[tuple]:
        """Bin a shard's points by distance from the group's estimate and sum the moments in each shell."""
        points = self._matrix(shard["points"])
        distances = self._ellipsoid(shard).squared_distances(points, self.ridge)
        order = np.argsort(distances)
        shell_ids = np.minimum(
            np.log1p(distances[order]) * _SHELLS_PER_UNIT, _LAST_SHELL
        ).astype(int)
        run_starts, _ = find_equal_runs(shell_ids)
        return zip(
            shell_ids[run_starts].tolist(),
            np.add.reduceat(_point_moments(points[order]), run_starts),
        )

    def innermost(self, share: float, group: pa.StructScalar) -> Iterator[tuple]:
        """Yield the estimate from the innermost ``share`` of a group, weighting the boundary shell fractionally."""
        shell_moments = group["moments"].values.to_numpy().reshape(-1, self.moments)
        counts = shell_moments[:, 0]
        subset_moments = ((share * counts.sum() - np.cumsum(counts)) / counts + 1).clip(
            0, 1
        ) @ shell_moments
        products = np.zeros((self.dimensions + 1,) * 2)
        products[np.triu_indices(len(products))] = subset_moments / subset_moments[0]
        centre = products[0, 1:]
        estimate = Ellipsoid(
            centre,
            (products + np.triu(products, 1).T)[1:, 1:] - np.outer(centre, centre),
        )
        yield centre, estimate.covariance.ravel(), estimate.log_determinant(self.ridge)

    def widened(self, group: pa.StructScalar) -> Iterator[tuple]:
        """Yield the centre and whitening matrix of a group's final estimate, after consistency correction."""
        raw = self._ellipsoid(group)
        yield raw.centre, Ellipsoid(
            raw.centre, raw.covariance * self._consistency
        ).whitening(self.ridge).ravel()

    @cached_property
    def _consistency(self) -> float:
        """The consistency factor for a normal distribution trimmed to ``support`` (Croux and Haesbroeck, 1999)."""
        return self.support / chi_square_cdf(
            chi_square_quantile(self.support, self.dimensions), self.dimensions + 2
        )

    def _matrix(self, values: pa.ListScalar) -> np.ndarray:
        return values.values.to_numpy().reshape(-1, self.dimensions)

    def _ellipsoid(self, row: pa.StructScalar) -> Ellipsoid:
        return Ellipsoid(
            row["centre"].values.to_numpy(), self._matrix(row["covariance"])
        )


def fit_group_covariances(
    points: DataFrame, search: MinCovDetSearch, least_points: int = 1
) -> DataFrame:
    """Fit ``group, centre, whitening`` for each group with at least ``least_points`` rows of ``group, key, point``.

    Keys must be unique within a group. The covariance is rescaled to be consistent for normally distributed points,
    and ``whitening`` holds the matrix used by :meth:`MinCovDetSearch.squared_distance`, in row-major order.
    """
    with phases(points.sparkSession) as keep_result:
        shards = materialize_as_table(_shard_points(points, least_points))
        active, converged = (
            _estimate_from_shells(
                _flat_map_rows(shards, search.best_subset, _SHELL_SCHEMA),
                search,
                share=1,
            ),
            [],
        )
        while not converged or not active.isEmpty():
            shells = _flat_map_rows(
                lookup_join(shards, active, ["group"]), search.shells, _SHELL_SCHEMA
            )
            previous = active.selectExpr("group", "log_determinant AS before")
            updated = _estimate_from_shells(shells, search, search.support).join(
                previous, "group"
            )
            improved = F.col("log_determinant") < F.col("before") - search.tolerance
            converged.append(updated.where(~improved))
            active = materialize_as_table(updated.where(improved).drop("before"))
        schema = "group string, centre array<double>, whitening array<double>"
        return keep_result(
            _flat_map_rows(
                reduce(DataFrame.unionByName, converged), search.widened, schema
            )
        )


def _estimate_from_shells(
    shells: DataFrame, search: MinCovDetSearch, share: float
) -> DataFrame:
    """Aggregate moments per shell and compute each group's estimate from the innermost ``share`` of its points."""
    moment_sums = F.expr(
        f"array({', '.join(f'sum(moments[{i}])' for i in range(search.moments))}) AS moments"
    )
    sorted_moments = F.expr(
        "flatten(sort_array(collect_list(struct(shell, moments))).moments) AS moments"
    )
    groups = (
        shells.groupBy("group", "shell")
        .agg(moment_sums)
        .groupBy("group")
        .agg(sorted_moments)
    )
    return materialize_as_table(
        _flat_map_rows(groups, partial(search.innermost, share), _ESTIMATE_SCHEMA)
    )


def _shard_points(points: DataFrame, least_points: int) -> DataFrame:
    """Hash-partition each group into ``group, points`` rows, with points flattened in a deterministic order."""
    points = materialize_as_table(points)
    group_sizes = points.groupBy("group").count().where(f"count >= {least_points}")
    shard_counts = materialize_as_table(
        group_sizes.selectExpr("group", f"ceil(count / {POINTS_PER_SHARD}) AS shards")
    )
    by_shard = lookup_join(points, shard_counts, ["group"]).groupBy(
        "group", F.expr("pmod(xxhash64(key), shards) AS shard")
    )
    return by_shard.agg(
        F.expr("flatten(sort_array(collect_list(point))) AS points")
    ).drop("shard")


def _point_moments(points: np.ndarray) -> np.ndarray:
    """Return each point's moments up to second order: the upper triangle of ``(1, x)'(1, x)``."""
    augmented = np.column_stack([np.ones(len(points)), points])
    rows, columns = np.triu_indices(augmented.shape[1])
    return augmented[:, rows] * augmented[:, columns]


def _flat_map_rows(
    rows: DataFrame, work: Callable[[pa.StructScalar], Iterable[tuple]], ddl: str
) -> DataFrame:
    """Flat-map ``work`` over the rows, prefixing each output tuple with the input row's ``group``."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            output_rows = [
                (row["group"].as_py(), *values)
                for row in batch.to_struct_array()
                for values in work(row)
            ]
            yield pa.record_batch(
                list(map(list, zip(*output_rows))), schema=arrow_schema
            )

    return rows.mapInArrow(map_batches, schema)
