"""k-means clustering on recency, frequency and spend, as a cross-check of the rule-based segments.

MLlib's k-means samples its initial centres per partition, so its result depends on how the data is partitioned.
Here Lloyd's algorithm is initialised from the segments, which makes it deterministic and never worse than they
are. Most iterations run on a bounded grid; the final ones are exact aggregations over all customers.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.errors import FitError
from patronlens.functions.expressions import nested_literal
from patronlens.operators.rfm import METRIC_COLUMNS

_COORDINATE_COLUMNS = tuple(f"_{metric}" for metric in METRIC_COLUMNS)
_MAX_PASSES = 100
_GRID_STEPS = 100
_CONVERGENCE_SHARE = 0.01


class ClusteringModel(NamedTuple):
    """Scaling parameters for the log metrics, plus the assignment centres and cluster means in cluster order."""

    offsets: list[float]
    scales: list[float]
    centres: list[list[float]]
    means: list[list[float]]


class _Groups(NamedTuple):
    labels: np.ndarray
    sizes: np.ndarray
    means: np.ndarray

    def merged(self, labels: np.ndarray) -> "_Groups":
        """Merge the groups that share a value in ``labels``, weighting their means by size."""
        unique_labels, inverse = np.unique(labels, return_inverse=True)
        sizes = np.bincount(inverse, self.sizes)
        sums = np.column_stack(
            [np.bincount(inverse, self.sizes * axis) for axis in self.means.T]
        )
        return _Groups(unique_labels, sizes, sums / sizes[:, None])

    def separation(self) -> float:
        """Return the between-group sum of squares. A higher value means less within-group variance."""
        return self.sizes @ (self.means**2).sum(axis=1)


def fit_clusters(customers: DataFrame, k: int = 10) -> ClusteringModel:
    """Fit ``k`` clusters to segmented customers, or fewer if there are fewer than ``k`` distinct points."""
    log_metrics = [_log_metric(metric) for metric in METRIC_COLUMNS]
    stddev_exprs = [
        F.when(F.max(value) > F.min(value), F.stddev_pop(value))
        for value in log_metrics
    ]
    n_rows, offsets, stddevs = customers.agg(
        F.count("*"), F.array(*map(F.avg, log_metrics)), F.array(*stddev_exprs)
    ).first()
    if not n_rows:
        return ClusteringModel(
            [0.0] * len(METRIC_COLUMNS), [0.0] * len(METRIC_COLUMNS), [], []
        )
    scales = [1 / stddev if stddev else 0.0 for stddev in stddevs]
    points = _with_scaled_coordinates(customers, offsets, scales)

    # Each axis has at most 41 bins, so the grid size is bounded regardless of the data.
    bins = [
        F.expr(f"int(rint(greatest(-4, least({axis}, 4)) * 5)) as band{axis}")
        for axis in _COORDINATE_COLUMNS
    ]
    cells = _group_means(points, "segment", *bins)[0]
    segments = cells.merged(cells.labels)
    initial_centres = segments.means[np.argsort(-segments.sizes, kind="stable")[:k]]
    centres, groups = _run_exact_kmeans(
        points, _run_kmeans_on_grid(cells, initial_centres), k
    )
    if groups.separation() < segments.separation():
        centres, groups = _run_exact_kmeans(points, initial_centres, k)
    spend_order = np.lexsort(groups.means.T)
    return ClusteringModel(
        offsets,
        scales,
        centres[spend_order].tolist(),
        groups.means[spend_order].tolist(),
    )


def with_clusters(customers: DataFrame, clustering: ClusteringModel) -> DataFrame:
    """Add ``cluster_no`` (1-based, in ascending order of spend) and the ``distance`` to the cluster mean."""
    offsets, scales, centres, means = clustering
    mean = F.element_at(
        nested_literal(means, "array<array<double>>"), F.col("cluster_no")
    )
    return (
        _with_scaled_coordinates(customers, offsets, scales)
        .withColumn("cluster_no", _nearest_centre(centres) + 1)
        .withColumn(
            "distance",
            F.sqrt(
                sum(
                    F.pow(F.col(axis) - mean[i], 2)
                    for i, axis in enumerate(_COORDINATE_COLUMNS)
                )
            ),
        )
        .drop(*_COORDINATE_COLUMNS)
    )


def with_nearest_clusters(
    customers: DataFrame, clustering: ClusteringModel
) -> DataFrame:
    """Assign unseen customers to the nearest cluster mean. Rows with a null recency get no cluster."""
    assigned = with_clusters(customers, clustering._replace(centres=clustering.means))
    has_recency = F.isnotnull("recency")
    return assigned.withColumns(
        {name: F.when(has_recency, F.col(name)) for name in ("cluster_no", "distance")}
    )


def _log_metric(metric: str) -> Column:
    return F.log1p(F.greatest(metric, F.lit(0.0)))


def _with_scaled_coordinates(
    customers: DataFrame, offsets: list[float], scales: list[float]
) -> DataFrame:
    coordinates = [
        (_log_metric(metric) - offset) * scale
        for metric, offset, scale in zip(METRIC_COLUMNS, offsets, scales)
    ]
    return customers.withColumns(dict(zip(_COORDINATE_COLUMNS, coordinates)))


def _squared_distances(centres) -> Column:
    def distance_sql(centre) -> str:
        return " + ".join(
            f"({axis} - {coord!r}d) * ({axis} - {coord!r}d)"
            for axis, coord in zip(_COORDINATE_COLUMNS, map(float, centre))
        )

    return F.expr(f"array({', '.join(map(distance_sql, centres))})").cast(
        "array<double>"
    )


def _nearest_centre(centres) -> Column:
    distances = _squared_distances(centres)
    return F.array_position(distances, F.array_min(distances)).cast("int") - 1


def _group_means(points: DataFrame, *keys: Column | str) -> list[_Groups]:
    """Collect each group's size and mean, sorted by ``keys``. Return one ``_Groups`` per key, labelled by that key."""
    mean_exprs = [F.avg(axis).alias(axis) for axis in _COORDINATE_COLUMNS]
    table = points.groupBy(*keys).agg(F.count("*").alias("size"), *mean_exprs).toArrow()
    key_names = table.column_names[: len(keys)]
    table = table.sort_by([(name, "ascending") for name in key_names])
    means = np.column_stack([table[axis] for axis in _COORDINATE_COLUMNS])
    return [
        _Groups(np.asarray(table[name]), np.asarray(table["size"]), means)
        for name in key_names
    ]


def _run_kmeans_on_grid(cells: _Groups, centres: np.ndarray) -> np.ndarray:
    for _ in range(_GRID_STEPS):
        distances = (centres**2).sum(axis=1) - 2 * cells.means @ centres.T
        new_centres = cells.merged(distances.argmin(axis=1)).means
        if new_centres.shape == centres.shape and np.allclose(
            new_centres, centres, rtol=0, atol=1e-9
        ):
            break
        centres = new_centres
    return centres


def _run_exact_kmeans(
    points: DataFrame, centres: np.ndarray, k: int
) -> tuple[np.ndarray, _Groups]:
    """Run Lloyd iterations over all points until at most ``_CONVERGENCE_SHARE`` of them would change cluster."""
    groups = _group_means(points, _nearest_centre(centres).alias("now"))[0]
    for _ in range(_MAX_PASSES):
        if len(groups.labels) < k:
            farthest = F.max(
                F.struct(
                    F.array_min(_squared_distances(groups.means)), *_COORDINATE_COLUMNS
                )
            )
            distance, *point = points.agg(farthest).first()[0]
            if distance > 1e-20:
                centres = np.vstack([groups.means, point])
                groups = _group_means(points, _nearest_centre(centres).alias("now"))[0]
                continue
        centres = centres[groups.labels]
        current, updated = _group_means(
            points,
            _nearest_centre(centres).alias("now"),
            _nearest_centre(groups.means).alias("then"),
        )
        if (
            current.sizes[current.labels != updated.labels].sum()
            <= _CONVERGENCE_SHARE * current.sizes.sum()
        ):
            return centres, groups
        centres = groups.means
        groups = updated.merged(updated.labels)
    raise FitError("the clusters did not settle")
