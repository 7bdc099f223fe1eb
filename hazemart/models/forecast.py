"""One-day-ahead AOD forecast for each site."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazemart.functions.values import finite_or_null
from hazemart.models.fitting import fit_least_squares
from hazemart.plans.series import site_day_window
from hazemart.scratch import materialize

# Window starts, in days relative to the forecast date, for the trailing means used in the mean-reversion features.
_LOOKBACK_WINDOW_STARTS = (-2, -7, -30, Window.unboundedPreceding)


def forecast_next_day(daily_df: DataFrame, first_test_year: int = 2018) -> DataFrame:
    """Forecast AOD for each day from ``first_test_year`` onwards that follows an observed day, training on earlier years.

    AOD is persistent but mean-reverting, so the forecast is the previous day's value plus a fitted reversion towards
    the site's recent and long-term means. All sites share one model, and features use only data from before the
    forecast date.
    """
    previous = F.max("aod").over(site_day_window().rangeBetween(-1, -1))
    reversion_features = {
        f"pull_{index}": F.avg("aod").over(site_day_window().rangeBetween(start, -1))
        - previous
        for index, start in enumerate(_LOOKBACK_WINDOW_STARTS)
    }
    features_df = daily_df.withColumns(
        {"previous": previous, **reversion_features}
    ).withColumnRenamed("aod", "actual")
    features_df = materialize(features_df.dropna(subset="previous"))

    previous, is_test = F.col("previous"), F.year("obs_date") >= first_test_year
    delta = fit_least_squares(
        features_df.filter(~is_test),
        [*map(F.col, reversion_features)],
        F.col("actual") - previous,
        F.lit(1.0),
    )
    predicted = F.coalesce(finite_or_null(previous + delta), previous)
    return features_df.filter(is_test).select(
        "site_name", "obs_date", "actual", "previous", predicted.alias("predicted")
    )
