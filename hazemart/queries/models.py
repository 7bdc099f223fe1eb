"""Model-based queries. These have no reference SQL; the tests check invariants and held-out accuracy."""

from pyspark.sql import DataFrame, SparkSession

from hazemart.models.field import GRID_DEGREES, AodField, aggregate_daily_cells
from hazemart.models.forecast import forecast_next_day
from hazemart.models.imputation import impute_standard_band
from hazemart.models.particle_classifier import classify_particles
from hazemart.models.regimes import fit_regimes
from hazemart.plans.events import detect_regional_events
from hazemart.plans.observations import compute_daily_site_aod
from hazemart.sources.tables import country_shapes, daily_obs


def aerosol_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster observations into four aerosol regimes by particle load and size, and label each row."""
    return fit_regimes(daily_obs(spark, data_dir))


def particle_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict particle type from the AOD spectrum, to label days with a missing Angstrom exponent."""
    return classify_particles(daily_obs(spark, data_dir))


def band_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute AOD at 500 nm from three other bands, for instruments and days where it is missing."""
    return impute_standard_band(daily_obs(spark, data_dir))


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each site's AOD one day ahead from 2018 onwards, training on the earlier years."""
    return forecast_next_day(compute_daily_site_aod(daily_obs(spark, data_dir)))


def extreme_event_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group extreme days across sites and dates into regional events, each attributed to dust, fire or pollution."""
    return detect_regional_events(
        daily_obs(spark, data_dir), country_shapes(spark, data_dir)
    )


def gap_free_aod_field(
    spark: SparkSession, data_dir: str, grid_degrees: int = GRID_DEGREES
) -> DataFrame:
    """Estimate AOD with a 95 percent interval for every global grid cell and every day in the data's date range."""
    field = AodField(
        aggregate_daily_cells(daily_obs(spark, data_dir), grid_degrees), grid_degrees
    )
    return field.estimate(field.grid())
