"""Classify particle type from the AOD spectrum, to label days with a missing Angstrom exponent."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemart.functions.labels import PARTICLE_TYPES, particle_type
from hazemart.functions.values import usable_or_null
from hazemart.models.fitting import fold
from hazemart.operators.bands import find_bands, add_fitted_exponent
from hazemart.plans.observations import filter_dated_rows
from hazemart.plans.spectra import get_exponent_bands
from hazemart.scratch import materialize

_FEATURES = ["core_slope", "full_slope"]


def classify_particles(raw: DataFrame, max_examples: int = 500_000) -> DataFrame:
    """Return the fold and the reported and predicted particle type for each dated row with at least two positive bands.

    The decision tree's features are the spectral slopes over the exponent's wavelength range and over all bands. It is
    fitted on all training rows, or on a hash-based sample of about ``max_examples`` if there are more, and then applied
    to every row.
    """
    slopes_df = add_fitted_exponent(
        filter_dated_rows(raw), find_bands(raw), "full_slope", "bands"
    ).filter(F.col("bands") >= 2)
    slopes_df = add_fitted_exponent(
        slopes_df, get_exponent_bands(raw), "core_slope", "core_bands"
    )
    actual = particle_type(usable_or_null("angstrom_exponent"))
    examples_df = slopes_df.select(
        "src_row",
        fold(actual).alias("fold"),
        actual.alias("actual"),
        F.coalesce("core_slope", "full_slope").alias("core_slope"),
        "full_slope",
    )
    examples_df = materialize(examples_df)

    class_names = F.lit(list(PARTICLE_TYPES))
    label = (F.array_position(class_names, F.col("actual")) - 1).alias("label")
    train_df = examples_df.filter(F.col("fold") == "train")
    sample_modulus = train_df.count() // max_examples + 1
    sample_df = materialize(
        train_df.filter(
            F.pmod(F.xxhash64("src_row"), F.lit(sample_modulus)) == 0
        ).select(*_FEATURES, label)
    )
    if sample_df.isEmpty():
        predicted = particle_type("core_slope")
    else:
        tree = DecisionTreeClassifier(maxDepth=4, maxBins=256, seed=0)
        stages = [VectorAssembler(inputCols=_FEATURES, outputCol="features"), tree]
        examples_df = Pipeline(stages=stages).fit(sample_df).transform(examples_df)
        predicted = class_names[F.col("prediction").cast("int")]
    return examples_df.select("src_row", "fold", "actual", predicted.alias("predicted"))
