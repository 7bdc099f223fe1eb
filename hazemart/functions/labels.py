"""Classification labels and thresholds for particle types, wavelengths and sky conditions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazemart.functions.values import column

# Inclusive Ångström exponent thresholds for fine and coarse particles.
FINE_MIN_EXPONENT = 1.5
COARSE_MAX_EXPONENT = 1.0

# Inclusive bounds of the visible range, in nanometres.
VISIBLE_MIN_NM = 400
VISIBLE_MAX_NM = 700

# Inclusive thresholds for wavelengths that are mainly sensitive to fine or to coarse particles.
FINE_SENSITIVE_MAX_NM = 500
COARSE_SENSITIVE_MIN_NM = 800

# AOD below which the sky is clear, and above which the aerosol load is heavy.
CLEAR_AOD_THRESHOLD = 0.1
HEAVY_AOD_THRESHOLD = 1.0

PARTICLE_TYPES = ("fine", "mixed", "coarse")


def particle_type(
    exponent: Column | str,
    fine_from: float = FINE_MIN_EXPONENT,
    coarse_up_to: float = COARSE_MAX_EXPONENT,
) -> Column:
    """Classify as ``fine``, ``mixed`` or ``coarse``. Null and NaN give null; infinities compare as numbers."""
    exponent = column(exponent)
    return (
        F.when(exponent <= coarse_up_to, "coarse")
        .when(exponent < fine_from, "mixed")
        .when(exponent <= float("inf"), "fine")
    )


def spectral_band(wavelength_nm: Column | str) -> Column:
    """Classify a wavelength as ``UV``, ``VIS`` or ``NIR``."""
    wavelength_nm = column(wavelength_nm)
    return (
        F.when(wavelength_nm < VISIBLE_MIN_NM, "UV")
        .when(wavelength_nm <= VISIBLE_MAX_NM, "VIS")
        .when(wavelength_nm > VISIBLE_MAX_NM, "NIR")
    )


def sensitive_aerosol(wavelength_nm: Column | str) -> Column:
    """``fine-sensitive``, ``balanced`` or ``coarse-sensitive``."""
    wavelength_nm = column(wavelength_nm)
    return (
        F.when(wavelength_nm <= FINE_SENSITIVE_MAX_NM, "fine-sensitive")
        .when(wavelength_nm < COARSE_SENSITIVE_MIN_NM, "balanced")
        .when(wavelength_nm >= COARSE_SENSITIVE_MIN_NM, "coarse-sensitive")
    )


def wavelength_labels(wavelength_nm: Column | str) -> dict[str, Column]:
    """Return the label columns of the wavelength dimension."""
    return {
        "spectral_band": spectral_band(wavelength_nm),
        "sensitive_aerosol": sensitive_aerosol(wavelength_nm),
    }
