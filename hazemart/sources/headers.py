"""Mapping between a network's CSV headers and table column names."""

import re

# Site headers are prefixed with the name of the network that produced the file.
DEFAULT_NETWORK = "NETWORK"
SITE_SUFFIX = "_Site"

BAND_HEADER_PATTERN = r"AOD_([0-9]+)nm"

# Maps table column names to CSV headers.
_COLUMN_TO_HEADER = {
    "src_row": "Source_Row",
    "site_name": "{network}_Site",
    "date_text": "Date(dd:mm:yyyy)",
    "time_text": "Time(hh:mm:ss)",
    "day_of_year": "Day_of_Year",
    "precipitable_water": "Precipitable_Water(cm)",
    "aod_empty": "AOD_Empty",
    "angstrom_exponent": "440-870_Angstrom_Exponent",
    "angstrom_exponent_380_500": "380-500_Angstrom_Exponent",
    "n_precipitable_water": "N[Precipitable_Water(cm)]",
    "n_angstrom_exponent": "N[440-870_Angstrom_Exponent]",
    "quality_level": "Data_Quality_Level",
    "instrument_no": "{network}_Instrument_Number",
    "latitude": "Site_Latitude(Degrees)",
    "longitude": "Site_Longitude(Degrees)",
    "elevation": "Site_Elevation(m)",
    "remarks": "Remarks",
}

# Prefix unknown headers so that a near match such as aod_412nm is not mistaken for a band column.
UNKNOWN_COLUMN_PREFIX = "extra_"


def column_to_header(name: str, network: str = DEFAULT_NETWORK) -> str:
    """Return the CSV header for a table column."""
    if name in _COLUMN_TO_HEADER:
        return _COLUMN_TO_HEADER[name].format(network=network)
    if match := re.fullmatch(r"(n_)?aod_([0-9]+nm)", name):
        return f"N[AOD_{match[2]}]" if match[1] else f"AOD_{match[2]}"
    return name.removeprefix(UNKNOWN_COLUMN_PREFIX)


def header_to_column(header: str, network: str = DEFAULT_NETWORK) -> str:
    """Return the table column name for a CSV header. Headers without an exact match get ``UNKNOWN_COLUMN_PREFIX``."""
    if match := re.fullmatch(BAND_HEADER_PATTERN, header):
        return f"aod_{match[1]}nm"
    if match := re.fullmatch(rf"N\[{BAND_HEADER_PATTERN}\]", header):
        return f"n_aod_{match[1]}nm"
    return next(
        (
            name
            for name in _COLUMN_TO_HEADER
            if column_to_header(name, network) == header
        ),
        UNKNOWN_COLUMN_PREFIX + header,
    )
