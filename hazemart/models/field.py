"""Gap-filled daily AOD field with uncertainty estimates, using spatiotemporal simple kriging.

Sites are averaged into grid cells, and each cell's log AOD is decomposed into a seasonal background and an
anomaly. The temporal and spatial covariance of the anomalies is fitted to the data. Each cell and day is then
estimated from same-day observations within the search radius, plus the cell's own previous and next
observations. Gridding bounds the number of observations per estimate, regardless of site density.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from hazemart.functions.geometry import COORDINATE_COLUMNS, to_ecef_km, grid_cell_origin
from hazemart.operators.joins import lookup_join
from hazemart.operators.proximity import distance_self_join, distance_join
from hazemart.plans.observations import compute_daily_site_aod, get_site_positions
from hazemart.scratch import materialize

GRID_DEGREES = 5

# Gives a search radius of about two grid cells.
_RADIUS_KM_PER_DEGREE = 240.0

# Instrument noise floor: smaller AOD differences cannot be resolved.
_NOISE_AOD = 0.01

_CELL_DAY_KEYS = (*COORDINATE_COLUMNS, "obs_date")
_TARGET_COLUMNS = [f"other_{name}" for name in COORDINATE_COLUMNS]

# Prior weights, in days, for shrinking cell means towards the global mean and monthly means towards the cell mean.
_CELL_PRIOR_DAYS = 10
_MONTH_PRIOR_DAYS = 60

_NUM_FITTED_LAGS = 3
_DISTANCE_BIN_KM = 100
_Z_SCORE_95 = 1.959964


class Covariance(NamedTuple):
    """Signal-plus-noise covariance model for anomalies. Signal correlation decays exponentially with time and distance."""

    signal_variance: float
    noise_variance: float
    fading_per_day: float
    fading_per_km: float
    regional_share: float


def aggregate_daily_cells(
    raw_df: DataFrame, grid_degrees: int = GRID_DEGREES
) -> DataFrame:
    """Return the daily mean ``ln_aod`` over the sites in each grid cell, keyed by cell centre.

    Uses a soft logarithm that is linear within the instrument noise, so zero and negative values are included.
    """
    centres = {
        name: grid_cell_origin(name, grid_degrees, limit) + grid_degrees / 2
        for name, limit in zip(COORDINATE_COLUMNS, (90, 180))
    }
    daily_df = compute_daily_site_aod(raw_df).join(
        get_site_positions(raw_df).withColumns(centres), "site_name"
    )
    half_abs_aod = F.abs("aod") / 2
    soft_log = F.signum("aod") * (
        F.ln(half_abs_aod + F.hypot(half_abs_aod, _NOISE_AOD)) - math.log(_NOISE_AOD)
    ) + math.log(_NOISE_AOD)
    return daily_df.groupBy(*_CELL_DAY_KEYS).agg(F.avg(soft_log).alias("ln_aod"))


def ln_aod_to_aod(ln_aod: Column) -> Column:
    """Invert the soft logarithm applied by ``aggregate_daily_cells``."""
    return F.exp(ln_aod) - _NOISE_AOD**2 * F.exp(-ln_aod)


class AodField:
    """Kriging model fitted to the output of ``aggregate_daily_cells``. ``grid_degrees`` must divide 90."""

    def __init__(self, observed_df: DataFrame, grid_degrees: int = GRID_DEGREES):
        self._grid_degrees = grid_degrees
        self._reach_km = _RADIUS_KM_PER_DEGREE * grid_degrees
        observed_df = materialize(observed_df)
        global_stats = observed_df.agg(
            F.zeroifnull(F.avg("ln_aod")), F.min("obs_date"), F.max("obs_date")
        )
        self._overall, self._first_day, self._last_day = global_stats.first()
        self._levels = materialize(
            _estimate_seasonal_background(observed_df, self._overall)
        )
        self._level_variance = (
            self._levels.agg(F.avg((F.col("background") - self._overall) ** 2)).first()[
                0
            ]
            or 0.0
        )
        anomaly = (F.col("ln_aod") - F.col("background")).alias("anomaly")
        self._anomalies = materialize(
            self._with_background(observed_df).select(*_CELL_DAY_KEYS, anomaly)
        )
        self.covariance = _fit_covariance(self._anomalies, self._reach_km)

    def grid(self) -> DataFrame:
        """Return one row per global grid cell and day, from the earliest to the latest observation date."""
        spark = self._anomalies.sparkSession
        step = self._grid_degrees
        num_days = (self._last_day - self._first_day).days + 1 if self._first_day else 0
        cells_per_row = 360 // step
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        cell_index = F.expr(f"id div {max(num_days, 1)}")
        return spark.range(
            0, cells_per_row**2 // 2 * num_days, numPartitions=num_partitions
        ).select(
            ((F.floor(cell_index / cells_per_row) + 0.5) * step - 90).alias("latitude"),
            ((cell_index % cells_per_row + 0.5) * step - 180).alias("longitude"),
            F.date_add(
                F.lit(self._first_day),
                (F.col("id") - cell_index * num_days).cast("int"),
            ).alias("obs_date"),
        )

    def estimate(self, targets: DataFrame) -> DataFrame:
        """Estimate the median ``aod`` and its 95% interval for distinct cell centres and days, observed or not.

        ``ln_sd`` is the standard deviation of log AOD, and ``evidence`` is the number of observations used. Far from
        any observation, the estimate falls back to the global mean, and the interval covers both spatial and daily
        variance. Cells outside the search radius of every observed cell get this fallback without a shuffle.
        """
        cells = targets.select(*COORDINATE_COLUMNS).distinct()
        neighbour_pairs = materialize(
            distance_join(
                self._anomalies.select(*COORDINATE_COLUMNS).distinct(),
                cells,
                self._reach_km,
            )
        )
        covered_cells = materialize(
            neighbour_pairs.select(*_TARGET_COLUMNS)
            .distinct()
            .toDF(*COORDINATE_COLUMNS)
        )
        covered_df, uncovered_df = (
            lookup_join(
                targets.select(*_CELL_DAY_KEYS), covered_cells, COORDINATE_COLUMNS, how
            )
            for how in ("semi", "anti")
        )

        df = self._with_own_evidence(covered_df).join(
            self._same_day_evidence(neighbour_pairs), list(_CELL_DAY_KEYS), "left"
        )
        observations = F.flatten(F.array_compact(F.array("before", "after", "around")))
        df = df.select(
            *_CELL_DAY_KEYS,
            "measured",
            _make_kriging_udf(self.covariance)(observations).alias("kriged"),
        )
        fallback_cols = [
            F.lit(value) for value in (False, 0.0, self.covariance.signal_variance, 0)
        ]
        df = df.select(*_CELL_DAY_KEYS, "measured", "kriged.*").union(
            uncovered_df.select("*", *fallback_cols)
        )
        ln_aod = F.col("background") + F.col("anomaly")
        ln_sd = F.sqrt(F.col("variance") + F.col("doubt") * self._level_variance)
        return self._with_background(df).select(
            *_CELL_DAY_KEYS,
            ln_aod_to_aod(ln_aod).alias("aod"),
            ln_aod_to_aod(ln_aod - _Z_SCORE_95 * ln_sd).alias("aod_low"),
            ln_aod_to_aod(ln_aod + _Z_SCORE_95 * ln_sd).alias("aod_high"),
            ln_sd.alias("ln_sd"),
            "measured",
            "evidence",
        )

    def _with_background(self, df: DataFrame) -> DataFrame:
        joined_df = lookup_join(
            df.withColumn("month", F.month("obs_date")),
            self._levels,
            [*COORDINATE_COLUMNS, "month"],
            "left",
        )
        return joined_df.fillna({"background": self._overall, "doubt": 1.0}).drop(
            "month"
        )

    def _with_own_evidence(self, targets: DataFrame) -> DataFrame:
        """Add the nearest observations ``before`` and ``after`` each target day from the same cell."""
        flagged_targets = targets.select(*_CELL_DAY_KEYS, F.lit(True).alias("wanted"))
        daily_df = flagged_targets.unionByName(
            self._anomalies, allowMissingColumns=True
        ).repartition(*COORDINATE_COLUMNS)
        daily_df = daily_df.groupBy(*_CELL_DAY_KEYS).agg(
            F.max("wanted").alias("wanted"), F.max("anomaly").alias("anomaly")
        )
        is_measured = F.col("anomaly").isNotNull()
        for direction, order in (
            ("before", F.asc("obs_date")),
            ("after", F.desc("obs_date")),
        ):
            window = (
                Window.partitionBy(*COORDINATE_COLUMNS)
                .orderBy(order)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            lag = F.datediff(
                F.last(F.when(is_measured, F.col("obs_date")), True).over(window),
                "obs_date",
            )
            daily_df = daily_df.withColumn(
                direction,
                _pack_observation(
                    [F.lit(0.0)] * 3, lag, F.last("anomaly", True).over(window)
                ),
            )
        return daily_df.withColumn("measured", is_measured).filter("wanted")

    def _same_day_evidence(self, neighbour_pairs: DataFrame) -> DataFrame:
        """Collect the observations within the search radius into ``around`` per target cell and day, including its own."""
        offset = [
            source - target
            for source, target in zip(
                to_ecef_km(*COORDINATE_COLUMNS), to_ecef_km(*_TARGET_COLUMNS)
            )
        ]
        joined_df = lookup_join(self._anomalies, neighbour_pairs, COORDINATE_COLUMNS)
        observations = F.flatten(
            F.sort_array(
                F.collect_list(_pack_observation(offset, F.lit(0.0), F.col("anomaly")))
            )
        )
        return (
            joined_df.groupBy(*_TARGET_COLUMNS, "obs_date")
            .agg(observations)
            .toDF(*_CELL_DAY_KEYS, "around")
        )


def _estimate_seasonal_background(
    observed_df: DataFrame, global_mean: float
) -> DataFrame:
    """Estimate each observed cell's ``background`` for all twelve months, shrunk towards the cell and global means.

    ``doubt`` is the fraction of between-cell variance that remains given the cell's own observations.
    """
    month = F.month("obs_date")
    monthly_deviations = [
        F.when(month == number, F.col("ln_aod") - global_mean)
        for number in range(1, 13)
    ]
    monthly_sums = [
        F.struct(F.sum(value).alias("total"), F.count(value).alias("days"))
        for value in monthly_deviations
    ]
    cell_stats = observed_df.groupBy(*COORDINATE_COLUMNS).agg(
        (
            F.sum(F.col("ln_aod") - global_mean) / (F.count("*") + _CELL_PRIOR_DAYS)
        ).alias("cell_level"),
        (_CELL_PRIOR_DAYS / (F.count("*") + _CELL_PRIOR_DAYS)).alias("doubt"),
        F.array(*monthly_sums).alias("sums"),
    )
    monthly_df = cell_stats.select(
        *COORDINATE_COLUMNS,
        "cell_level",
        "doubt",
        F.posexplode("sums").alias("index", "sums"),
    )
    cell_effect = F.col("cell_level")
    sums = F.col("sums")
    seasonal_effect = (F.coalesce(sums.total, F.lit(0.0)) - sums.days * cell_effect) / (
        sums.days + _MONTH_PRIOR_DAYS
    )
    background = (global_mean + cell_effect + seasonal_effect).alias("background")
    return monthly_df.select(
        *COORDINATE_COLUMNS, (F.col("index") + 1).alias("month"), background, "doubt"
    )


def _fit_covariance(anomalies: DataFrame, radius_km: float) -> Covariance:
    """Fit exponential decay to anomaly correlations by time lag (same cell) and by distance (same day)."""
    a, b = F.col("anomaly"), F.col("other_anomaly")
    correlation = F.try_divide(2 * F.sum(a * b), F.sum(a * a + b * b))
    aggs = [
        F.avg("apart").alias("separation"),
        correlation.alias("correlation"),
        F.count("*").alias("pairs"),
    ]

    window = Window.partitionBy(*COORDINATE_COLUMNS).orderBy(F.unix_date("obs_date"))
    lag_map_args = [
        expr
        for lag in range(1, _NUM_FITTED_LAGS + 1)
        for expr in (F.lit(lag), F.max(a).over(window.rangeBetween(-lag, -lag)))
    ]
    lagged_df = anomalies.select(a, F.create_map(*lag_map_args).alias("earlier"))
    lagged_df = lagged_df.select(
        a, F.explode("earlier").alias("apart", "other_anomaly")
    ).dropna()
    signal_fraction, decay_per_day = _fit_exponential_decay(
        lagged_df.groupBy("apart").agg(*aggs).collect(), unknown_rate=0.2
    )

    pairs_df = distance_self_join(
        anomalies, COORDINATE_COLUMNS, radius_km, same=["obs_date"]
    ).withColumnRenamed("distance_km", "apart")
    distance_bins = pairs_df.groupBy(F.floor(F.col("apart") / _DISTANCE_BIN_KM))
    regional_fraction, decay_per_km = _fit_exponential_decay(
        distance_bins.agg(*aggs).collect(), unknown_rate=2 / radius_km
    )

    variance = anomalies.agg(F.avg(a * a)).first()[0] or 1.0
    signal_var = variance * signal_fraction
    return Covariance(
        signal_var,
        variance - signal_var,
        decay_per_day,
        decay_per_km,
        min(regional_fraction / signal_fraction, 1.0),
    )


def _fit_exponential_decay(bins: list[Row], unknown_rate: float) -> tuple[float, float]:
    """Fit amplitude * exp(-rate * separation) to the binned correlations and return ``(amplitude, rate)``."""
    valid_bins = [
        (row.separation, row.correlation, row.pairs)
        for row in bins
        if row.correlation is not None
    ]
    if len(valid_bins) < 2:
        return 0.5, unknown_rate
    separations, correlations, pair_counts = np.array(sorted(valid_bins)).T
    rates = np.geomspace(1e-3, 10, 400) / separations.max()
    curves = np.exp(-np.outer(rates, separations))
    amplitudes = np.clip(
        curves @ (pair_counts * correlations) / (curves**2 @ pair_counts), 0.01, 0.99
    )
    best_index = (
        (amplitudes[:, None] * curves - correlations) ** 2 @ pair_counts
    ).argmin()
    return float(amplitudes[best_index]), float(rates[best_index])


def _pack_observation(
    offset_km: list[Column], lag_days: Column, anomaly: Column
) -> Column:
    """Pack an observation as ``[dx, dy, dz, lag_days, anomaly]``, with offsets relative to the target."""
    return F.when(
        anomaly.isNotNull(), F.array(*offset_km, lag_days.cast("double"), anomaly)
    )


def _make_kriging_udf(covariance: Covariance) -> Callable[[Column], Column]:
    """Build a vectorised UDF that estimates a target's anomaly and variance from its packed observations."""
    signal_var, noise_var, decay_per_day, decay_per_km, regional_fraction = covariance

    def covariance_at(offsets: np.ndarray) -> np.ndarray:
        distance_km = np.linalg.norm(offsets[..., :3], axis=-1)
        return (
            signal_var
            * np.where(distance_km > 1, regional_fraction, 1)
            * np.exp(-decay_per_km * distance_km - decay_per_day * abs(offsets[..., 3]))
        )

    @F.arrow_udf("anomaly double, variance double, evidence int")
    def krige(packed: pa.Array) -> pa.Array:
        observations = packed.flatten().to_numpy().reshape(-1, 5)
        sizes = packed.value_lengths().to_numpy() // 5
        starts = np.cumsum(sizes) - sizes
        anomalies = np.zeros(len(sizes))
        variances = np.full(len(sizes), signal_var)
        for size in np.unique(sizes[sizes > 0]).tolist():
            group_indices = np.flatnonzero(sizes == size)
            for batch_indices in np.array_split(
                group_indices, math.ceil(len(group_indices) * size**2 / 1e6)
            ):
                batch_obs = observations[starts[batch_indices, None] + np.arange(size)]
                obs_cov = covariance_at(
                    batch_obs[:, :, None] - batch_obs[:, None]
                ) + noise_var * np.eye(size)
                target_cov = covariance_at(batch_obs)
                weights = np.linalg.solve(obs_cov, target_cov[..., None])[..., 0]
                anomalies[batch_indices] = (weights * batch_obs[..., 4]).sum(axis=1)
                variances[batch_indices] -= (weights * target_cov).sum(axis=1)
        return pa.StructArray.from_arrays(
            [anomalies, variances, sizes], ["anomaly", "variance", "evidence"]
        )

    return krige
