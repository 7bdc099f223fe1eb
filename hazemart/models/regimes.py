"""Aerosol regimes from k-means clustering on particle load and size, as an alternative to fixed exponent thresholds."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemart.functions.values import is_positive, is_valid_measurement
from hazemart.plans.observations import STANDARD_BAND

_FEATURES = ("ln_aod", "exponent")
_AXES = ("x", "y")

# Bin width and range, in standard deviations, of the histogram used to initialise centroids (under 10,000 bins).
_CELL_SIZE = 0.125
_HISTOGRAM_LIMIT = 6.0
_RESTARTS = 16
_SEEDING_STEPS = 40

# K-means has converged once no centroid would move more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.01


def fit_regimes(
    raw_df: DataFrame, num_clusters: int = 4, band: str = STANDARD_BAND, seed: int = 0
) -> DataFrame:
    """Return the regime and its centroid for each row with a positive AOD and a valid exponent.

    Clusters standardised (ln AOD, exponent) pairs and numbers the regimes by ascending exponent. Centroids are
    initialised on a histogram of the points, so k-means on the full data converges in one or two iterations.
    """
    valid_df = raw_df.filter(
        is_positive(band) & is_valid_measurement("angstrom_exponent")
    )
    points_df = valid_df.select("src_row", F.ln(band), "angstrom_exponent").toDF(
        "src_row", *_FEATURES
    )
    moments = points_df.agg(
        *map(F.avg, _FEATURES), *map(F.stddev_pop, _FEATURES)
    ).first()
    means = [mean or 0.0 for mean in moments[:2]]
    scales = [sd or 1.0 for sd in moments[2:]]
    points_df = points_df.withColumns(
        {
            axis: (F.col(name) - mean) / scale
            for axis, name, mean, scale in zip(_AXES, _FEATURES, means, scales)
        }
    )

    centroids = _run_lloyd_iterations(
        points_df, _init_centroids(points_df, num_clusters, seed), num_clusters
    )
    regime = F.col("regime")
    centroid_cols = [
        F.lit(values.tolist())[regime - 1] for values in (centroids * scales + means).T
    ]
    return (
        points_df.withColumn("regime", _nearest_centroid(centroids))
        .select("src_row", regime, *centroid_cols)
        .toDF("src_row", "regime", "centre_ln_aod", "centre_exponent")
    )


def _run_lloyd_iterations(
    points_df: DataFrame, centroids: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Run Lloyd's algorithm on all points. While there are too few clusters, add the farthest point as a new centroid."""
    while True:
        centroids = centroids[np.lexsort(centroids.T)]
        squared_error = F.array_min(_squared_distances(centroids))
        grouped = points_df.withColumn("misfit", squared_error).groupBy(
            _nearest_centroid(centroids).alias("regime")
        )
        clusters = grouped.agg(
            F.array(*map(F.avg, _AXES)).alias("mean"),
            F.array(*[F.max_by(axis, "misfit") for axis in _AXES]).alias("worst"),
            F.max("misfit").alias("misfit"),
            ((F.min("x") < F.max("x")) | (F.min("y") < F.max("y"))).alias("divisible"),
        ).collect()
        new_centroids = np.array([cluster.mean for cluster in sorted(clusters)])
        splittable = [cluster for cluster in clusters if cluster.divisible]
        if len(clusters) < num_clusters and splittable:
            centroids = np.vstack(
                [
                    new_centroids,
                    max(splittable, key=lambda cluster: cluster.misfit).worst,
                ]
            )
        elif not clusters or (
            len(new_centroids) == len(centroids)
            and np.hypot(*(new_centroids - centroids).T).max() <= _CONVERGENCE_TOLERANCE
        ):
            return centroids
        else:
            centroids = new_centroids


def _init_centroids(points_df: DataFrame, num_clusters: int, seed: int) -> np.ndarray:
    """Return the lowest-inertia centroids from several k-means++ runs on histogram bins weighted by point count."""
    limit = F.lit(_HISTOGRAM_LIMIT)
    bin_keys = [
        F.floor(F.greatest(F.least(axis, limit), -limit) / _CELL_SIZE) for axis in _AXES
    ]
    bins = sorted(
        points_df.groupBy(bin_keys).agg(F.count("*"), *map(F.avg, _AXES)).collect()
    )
    if not bins:
        return np.zeros((1, 2))
    weights = np.array(bins)[:, 2]
    bin_means = np.array(bins)[:, 3:]
    rng = np.random.default_rng(seed)

    def squared_errors(centroids: np.ndarray) -> np.ndarray:
        return ((bin_means[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = np.empty((0, 2))
        sampling_weights = weights
        while len(centroids) < num_clusters and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(bin_means, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_errors(centroids).min(axis=1)
        for _ in range(_SEEDING_STEPS):
            assignments = squared_errors(centroids).argmin(axis=1)
            member_weights = weights * (assignments == np.unique(assignments)[:, None])
            centroids = (
                member_weights @ bin_means / member_weights.sum(axis=1, keepdims=True)
            )
        return centroids

    return min(
        (run_kmeans() for _ in range(_RESTARTS)),
        key=lambda centroids: weights @ squared_errors(centroids).min(axis=1),
    )


def _squared_distances(centroids: np.ndarray) -> Column:
    offsets = [(F.col("x") - x, F.col("y") - y) for x, y in centroids.tolist()]
    return F.array(*[dx * dx + dy * dy for dx, dy in offsets])


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = _squared_distances(centroids)
    return F.array_position(distances, F.array_min(distances)).cast("int")
