"""Test model invariants, accuracy on held-out rows, and behaviour with little or no training data."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazemart.models.field import AodField, ln_aod_to_aod, aggregate_daily_cells
from hazemart.models.fitting import fit_least_squares
from hazemart.models.forecast import forecast_next_day
from hazemart.models.imputation import impute_standard_band
from hazemart.models.particle_classifier import classify_particles
from hazemart.models.regimes import fit_regimes
from hazemart.plans.events import detect_regional_events
from hazemart.plans.observations import compute_daily_site_aod, with_obs_date
from hazemart.queries import models, sql_parts
from hazemart.sources.tables import daily_obs
from tests.small_tables import make_raw_table
from tests.support import assert_same_rows, rows_of, run_duckdb


@pytest.fixture(scope="module")
def sample_dir(tables_dir):
    return f"{tables_dir}/sf0.01"


def rms(errors) -> float:
    return math.sqrt((errors**2).mean())


def assert_regime_invariants(raw_df, regimes_df, num_regimes) -> float:
    """Assert that the regimes are a fixed point of k-means, and return the fraction of unexplained variance."""
    pdf = (
        regimes_df.join(raw_df, "src_row")
        .select(*regimes_df.columns, F.ln("aod_500nm"), "angstrom_exponent")
        .toPandas()
    )
    points, assigned_centres = (
        pdf.iloc[:, -2:].to_numpy(),
        pdf[["centre_ln_aod", "centre_exponent"]].to_numpy(),
    )
    scale = np.where(points.std(axis=0) > 1e-12, points.std(axis=0), 1)
    points, assigned_centres = points / scale, assigned_centres / scale
    assert sorted(set(pdf.regime)) == list(range(1, num_regimes + 1))
    centres = np.array(
        [
            assigned_centres[pdf.regime == regime][0]
            for regime in range(1, num_regimes + 1)
        ]
    )
    means = np.array(
        [
            points[pdf.regime == regime].mean(axis=0)
            for regime in range(1, num_regimes + 1)
        ]
    )
    squared_distances = ((points - assigned_centres) ** 2).sum(axis=1)
    assert (np.diff(centres[:, 1]) >= 0).all()
    assert np.linalg.norm(centres - means, axis=1).max() <= 0.05
    assert (
        squared_distances
        <= ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1) + 1e-9
    ).all()
    return squared_distances.mean() / 2


def test_regimes_explain_most_of_the_variance(spark, sample_dir):
    assert (
        assert_regime_invariants(
            daily_obs(spark, sample_dir), models.aerosol_regimes(spark, sample_dir), 4
        )
        <= 0.4
    )


@pytest.mark.parametrize(
    "exponents, count",
    [([1.0] * 3, 1), ([0.1] * 3 + [2.0], 2), ([1.0, 1.1, 1.2, 1.3, 1e6], 4)],
)
def test_regime_count_drops_only_with_too_few_distinct_points(spark, exponents, count):
    rows = [(index, 0.3, exponent) for index, exponent in enumerate(exponents)]
    raw_df = spark.createDataFrame(
        rows, "src_row long, aod_500nm double, angstrom_exponent double"
    )
    assert_regime_invariants(raw_df, fit_regimes(raw_df), count)


_SPLIT_SQL = "CASE WHEN actual IS NULL THEN 'unlabelled' WHEN day(obs_date) <= 24 THEN 'train' ELSE 'test' END"
_INPUT_ROWS_SQL = {
    models.aerosol_regimes: f"""SELECT src_row FROM daily_obs
        WHERE aod_500nm > 0 AND isfinite(aod_500nm) AND {sql_parts.is_usable("angstrom_exponent")}""",
    models.particle_type_classifier: f"""WITH {sql_parts.READINGS_CTE}
        SELECT DISTINCT src_row, {sql_parts.particle_type_case(sql_parts.usable("angstrom_exponent"))} AS actual, {_SPLIT_SQL} AS fold
        FROM readings WHERE aod_value > 0 QUALIFY count(*) OVER (PARTITION BY src_row) >= 2""",
    models.band_imputation: f"""WITH {sql_parts.READINGS_CTE}
        SELECT DISTINCT src_row, {sql_parts.usable("aod_500nm")} AS actual, {_SPLIT_SQL} AS fold
        FROM readings WHERE wavelength_nm IN (440, 675, 870) QUALIFY count(*) OVER (PARTITION BY src_row) = 3""",
    models.next_day_forecast: f"""WITH {sql_parts.DAILY_CTE}
        SELECT d.site_name, d.obs_date, d.aod AS actual, p.aod AS previous FROM daily d
        JOIN daily p ON d.site_name = p.site_name AND d.obs_date = p.obs_date + 1 WHERE year(d.obs_date) >= 2018""",
}


@pytest.mark.parametrize("query", _INPUT_ROWS_SQL, ids=lambda query: query.__name__)
def test_every_eligible_edge_case_row_gets_a_finite_prediction(spark, odd_dir, query):
    columns, expected = run_duckdb(odd_dir, _INPUT_ROWS_SQL[query])
    input_columns = [name for name, _ in columns]
    rows = query(spark, odd_dir).collect()
    assert_same_rows([[row[name] for name in input_columns] for row in rows], expected)
    predictions = [
        value
        for row in rows
        for name, value in row.asDict().items()
        if name not in input_columns
    ]
    assert all(
        prediction in ("fine", "mixed", "coarse") or math.isfinite(prediction)
        for prediction in predictions
    )


def test_classifier_is_accurate_on_held_out_days(spark, sample_dir):
    held_out_pdf = (
        models.particle_type_classifier(spark, sample_dir)
        .where("fold = 'test'")
        .toPandas()
    )
    assert len(held_out_pdf) >= 1000
    assert (held_out_pdf.actual == held_out_pdf.predicted).mean() >= 0.9


def test_imputation_beats_neighbouring_band_baseline_on_held_out_days(
    spark, sample_dir
):
    held_out_df = models.band_imputation(spark, sample_dir).where("fold = 'test'")
    joined_df = held_out_df.join(daily_obs(spark, sample_dir), "src_row")
    errors = joined_df.selectExpr(
        "avg(abs(predicted - actual))", "avg(abs(aod_440nm - actual))"
    ).first()
    assert errors[0] <= errors[1] / 4


@pytest.mark.parametrize(
    "model, label",
    [(classify_particles, "angstrom_exponent"), (impute_standard_band, "aod_500nm")],
)
def test_held_out_labels_do_not_leak_into_training(spark, tables_dir, model, label):
    raw_df = daily_obs(spark, f"{tables_dir}/sf0.001")
    relabelled_df = with_obs_date(raw_df).withColumn(
        label, F.when(F.day("obs_date") > 24, 0.1).otherwise(F.col(label))
    )
    assert_same_rows(
        *[rows_of(model(df), "src_row", "predicted") for df in (raw_df, relabelled_df)]
    )


def test_models_fall_back_to_power_law_without_training_rows(spark):
    spectrum = [(nm / 500) ** -2 for nm in (440, 500, 675, 870)]
    columns = [
        "src_row",
        "date_text",
        "angstrom_exponent",
        "aod_440nm",
        "aod_500nm",
        "aod_675nm",
        "aod_870nm",
    ]
    raw_df = spark.createDataFrame([(1, "30:1:2020", 0.0, *spectrum)], columns)
    assert rows_of(classify_particles(raw_df)) == [(1, "test", "coarse", "fine")]
    assert rows_of(impute_standard_band(raw_df)) == [
        (1, "test", 1.0, pytest.approx(1.0))
    ]


def test_forecast_beats_persistence_baseline(spark, tables_dir):
    forecast_pdf = models.next_day_forecast(spark, f"{tables_dir}/sf0.1").toPandas()
    assert len(forecast_pdf) >= 10_000
    assert rms(forecast_pdf.predicted - forecast_pdf.actual) < rms(
        forecast_pdf.previous - forecast_pdf.actual
    )


def test_forecast_has_no_lookahead_leakage(spark, sample_dir):
    daily_df = compute_daily_site_aod(daily_obs(spark, sample_dir))
    forecast_df = forecast_next_day(daily_df)
    obs_date = F.col("obs_date")
    cutoff = sorted(row.obs_date for row in forecast_df.collect())[500]
    perturbed_df = forecast_next_day(
        daily_df.withColumn(
            "aod", F.when(obs_date >= cutoff, 9.0).otherwise(F.col("aod"))
        )
    )
    assert_same_rows(
        *[
            df.where(obs_date <= cutoff).drop("actual").collect()
            for df in (forecast_df, perturbed_df)
        ]
    )


def test_events_track_plumes_and_split_by_distance_time_and_particle_size(
    spark, shapes
):
    # Synthetic extreme days: site, latitude, longitude, day of January, AOD and Angstrom exponent.
    extreme_days = [
        ("West", 2.0, 8.0, 1, 2.0, 0.2),
        ("Middle", 2.0, 11.0, 2, 3.0, 0.3),
        ("East", 2.0, 15.0, 3, 1.5, None),
        ("West", 2.0, 8.0, 9, 1.2, 1.3),
        ("Far", 25.0, 105.0, 2, 1.4, 1.9),
        ("Clean", -40.0, -30.0, 30, 0.5, None),
    ]
    normal_days = [("Clean", -40.0, -30.0, day, 0.05, 1.0) for day in range(1, 29)] + [
        ("Far", 25.0, 105.0, 3, 0.9, 1.9)
    ]
    rows = [
        (index, *row[:3], f"{row[3]}:1:2020", *row[4:])
        for index, row in enumerate(extreme_days + normal_days)
    ]
    columns = [
        "src_row",
        "site_name",
        "latitude",
        "longitude",
        "date_text",
        "aod_500nm",
        "angstrom_exponent",
    ]
    events_df = detect_regional_events(spark.createDataFrame(rows, columns), shapes)
    output_columns = [
        "event_id",
        "cause",
        F.day("start_date"),
        F.day("end_date"),
        "sites",
        "countries",
        "peak_site",
        "country",
    ]
    assert rows_of(events_df, *output_columns) == [
        (1, "dust", 1, 3, 3, 2, "Middle", "Eastland"),
        (2, "fire", 2, 2, 1, 1, "Far", "Isles"),
        (3, "pollution", 9, 9, 1, 1, "West", "Westland"),
        (4, "unknown", 30, 30, 1, 0, "Clean", None),
    ]


def test_field_interpolates_held_out_days_with_calibrated_intervals(spark, sample_dir):
    measured_df = aggregate_daily_cells(daily_obs(spark, sample_dir))
    is_held_out = F.day("obs_date").isin(5, 6, 15, 25)
    field = AodField(measured_df.where(~is_held_out))
    held_out_df = measured_df.where(is_held_out).withColumn(
        "true_aod", ln_aod_to_aod(F.col("ln_aod"))
    )
    estimates_pdf = (
        field.estimate(held_out_df)
        .join(held_out_df, ["latitude", "longitude", "obs_date"])
        .toPandas()
    )
    errors = np.arcsinh(estimates_pdf.aod / 0.02) - np.arcsinh(
        estimates_pdf.true_aod / 0.02
    )
    cell_means = estimates_pdf.groupby(["latitude", "longitude"]).ln_aod.transform(
        "mean"
    )
    assert not estimates_pdf.measured.any()
    assert rms(errors) < 0.6 * rms(cell_means - estimates_pdf.ln_aod)
    assert (
        0.9
        <= estimates_pdf.true_aod.between(
            estimates_pdf.aod_low, estimates_pdf.aod_high
        ).mean()
        <= 0.995
    )


def test_field_recovers_known_covariance_and_uses_neighbouring_cells(spark):
    rng = np.random.default_rng(6)
    start_date = date(2000, 1, 1)
    decay_per_day = 0.3
    decay_per_km = 1 / 1500
    longitudes = [2.5 + 5 * step for step in range(6)]
    distances_km = 555.4 * abs(np.subtract.outer(range(6), range(6)))
    shocks = rng.multivariate_normal(
        np.zeros(6), np.exp(-decay_per_km * distances_km), 2000
    )
    autocorrelation, anomalies, rows = math.exp(-decay_per_day), np.zeros(6), []
    for day, shock in enumerate(shocks):
        anomalies = (
            autocorrelation * anomalies + math.sqrt(1 - autocorrelation**2) * shock
        )
        rows += [
            (2.5, lon, start_date + timedelta(day), value)
            for lon, value in zip(longitudes, anomalies.tolist())
        ]
    key_schema = "latitude double, longitude double, obs_date date"
    field = AodField(spark.createDataFrame(rows, f"{key_schema}, ln_aod double"))
    assert field.covariance.fading_per_day == pytest.approx(decay_per_day, rel=0.2)
    assert field.covariance.fading_per_km == pytest.approx(decay_per_km, rel=0.2)

    targets_df = spark.createDataFrame(
        [(2.5, lon, start_date) for lon in (27.5, 32.5, 152.5)], key_schema
    )
    measured, adjacent, remote = (
        field.estimate(targets_df).orderBy("longitude").collect()
    )
    assert measured.ln_sd < adjacent.ln_sd < remote.ln_sd
    assert remote.ln_sd == pytest.approx(
        field.covariance.signal_variance**0.5, rel=0.05
    )
    assert (measured.measured, adjacent.evidence, remote.evidence) == (True, 2, 0)


def test_fully_held_out_cells_get_wide_calibrated_intervals(spark, sample_dir):
    measured_df = aggregate_daily_cells(daily_obs(spark, sample_dir))
    is_held_out = F.xxhash64("latitude", "longitude") % 3 == 0
    held_out_df = measured_df.where(is_held_out).withColumn(
        "true_aod", ln_aod_to_aod(F.col("ln_aod"))
    )
    field = AodField(measured_df.where(~is_held_out))
    estimates_pdf = (
        field.estimate(held_out_df)
        .join(held_out_df, ["latitude", "longitude", "obs_date"])
        .toPandas()
    )
    assert (
        estimates_pdf[estimates_pdf.evidence == 0].ln_sd.min()
        > 1.1 * field.covariance.signal_variance**0.5
    )
    assert (
        estimates_pdf.true_aod.between(
            estimates_pdf.aod_low, estimates_pdf.aod_high
        ).mean()
        >= 0.85
    )


def test_field_covers_every_cell_and_day(spark, tables_dir):
    data_dir = f"{tables_dir}/sf0.001"
    field_df = models.gap_free_aod_field(spark, data_dir)
    num_days = (
        aggregate_daily_cells(daily_obs(spark, data_dir))
        .agg(F.datediff(F.max("obs_date"), F.min("obs_date")) + 1)
        .first()[0]
    )
    valid_estimate_count = F.count_if(F.expr("aod_low < aod AND aod < aod_high"))
    date_checksum = F.sum(F.unix_date("obs_date"))
    cells = (
        field_df.groupBy("latitude", "longitude")
        .agg(F.count("*"), valid_estimate_count, date_checksum)
        .collect()
    )
    assert len(cells) == 36 * 72 and {cell[2:] for cell in cells} == {
        (num_days, num_days, cells[0][-1])
    }


def test_field_input_keeps_zero_and_negative_values(spark):
    values = [-0.05, 0.0, 0.5]
    raw_df = make_raw_table(
        spark,
        *(
            {"date_text": f"{day}:1:2020", "aod_500nm": value}
            for day, value in enumerate(values, 1)
        ),
    )
    assert_same_rows(
        aggregate_daily_cells(raw_df).select(ln_aod_to_aod(F.col("ln_aod"))).collect(),
        zip(values),
    )


def test_classifier_separates_large_and_nearly_equal_slopes(spark):
    exponent_by_slope = {6.0: 0.5, 9.0: 2.0, 1.001: 1.2, 1.009: 0.5}
    rows = [
        {"aod_500nm": 1.0, "aod_750nm": 1.5**-slope, "angstrom_exponent": exponent}
        for slope, exponent in exponent_by_slope.items()
    ]
    assert all(
        row.predicted == row.actual
        for row in classify_particles(make_raw_table(spark, *rows * 3)).collect()
    )


def test_least_squares_handles_features_whose_squares_overflow(spark):
    df = spark.createDataFrame([(1e200, 3e200), (2e200, 6e200)], "x double, y double")
    prediction = fit_least_squares(df, [df.x], df.y, F.lit(1.0))
    assert_same_rows(df.select(prediction).collect(), df.select("y").collect())


def test_neighbouring_dust_and_smoke_are_separate_events(spark, shapes):
    dust = {"site_name": "Dusty", "aod_500nm": 2.0, "angstrom_exponent": 0.3}
    smoke = {
        "site_name": "Smoky",
        "aod_500nm": 2.0,
        "angstrom_exponent": 2.0,
        "longitude": 5.0,
    }
    events_df = detect_regional_events(make_raw_table(spark, dust, smoke), shapes)
    assert rows_of(events_df, "cause", "peak_site") == [
        ("dust", "Dusty"),
        ("fire", "Smoky"),
    ]


def test_isolated_extremes_in_dense_network_do_not_merge_events(spark, shapes):
    # Twenty cells with five sites each. Dust covers the three cells at either end, and one site in each remaining cell.
    rows = [
        {"site_name": f"{lon}/{site_index}", "longitude": lon, "angstrom_exponent": 0.3}
        | {"aod_500nm": 0.1 if 6 < lon < 34 and site_index else 2.0}
        for lon in range(1, 40, 2)
        for site_index in range(5)
    ]
    assert (
        rows_of(detect_regional_events(make_raw_table(spark, *rows), shapes), "sites")
        == [(1,)] * 14 + [(15,)] * 2
    )
