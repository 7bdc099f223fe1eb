"""Shared SQL expressions and CTEs for the DuckDB reference queries.

Thresholds are hard-coded rather than imported, so that the queries validate the library independently.
"""

# Band columns of the observation and feed tables, in schema order.
OBS_WAVELENGTHS_NM = (
    1640,
    1020,
    870,
    865,
    779,
    675,
    667,
    620,
    560,
    555,
    551,
    532,
    510,
    500,
    490,
    443,
    440,
    412,
    400,
    380,
    340,
    681,
    709,
)
FEED_WAVELENGTHS_NM = (1640, 1240, 1020, 870, 675, 500, 440, 380, 340)
OBS_BANDS = [f"aod_{nm}nm" for nm in OBS_WAVELENGTHS_NM]


def is_usable(value: str) -> str:
    return f"(isfinite({value}) AND {value} <> -999)"


def usable(value: str) -> str:
    return f"CASE WHEN {is_usable(value)} THEN {value} END"


def finite(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def present(value: str) -> str:
    return f"CASE WHEN NOT isnan({value}) AND {value} <> -999 THEN {value} END"


def map_columns(expr_fn, columns) -> str:
    """Build a select list with ``expr_fn(column) AS column`` for each column."""
    return ", ".join(f"{expr_fn(column)} AS {column}" for column in columns)


def particle_type_case(exponent: str) -> str:
    return f"""CASE WHEN {exponent} >= 1.5 THEN 'fine' WHEN {exponent} > 1 THEN 'mixed'
        WHEN {exponent} <= 1 THEN 'coarse' END"""


def distance_km(a: str, b: str) -> str:
    return f"""2 * 6371 * asin(sqrt(least(1, sin(radians({a}.lat - {b}.lat) / 2) ** 2
        + cos(radians({a}.lat)) * cos(radians({b}.lat)) * sin(radians({a}.lon - {b}.lon) / 2) ** 2)))"""


SPECTRAL_BAND = "CASE WHEN wavelength_nm < 400 THEN 'UV' WHEN wavelength_nm <= 700 THEN 'VIS' ELSE 'NIR' END"
SENSITIVITY = """CASE WHEN wavelength_nm <= 500 THEN 'fine-sensitive'
    WHEN wavelength_nm >= 800 THEN 'coarse-sensitive' ELSE 'balanced' END"""
RAW_PARTICLE_TYPE = particle_type_case(present("angstrom_exponent"))
TIME_OF_DAY = """CASE WHEN regexp_full_match(time_text, '([01]?[0-9]|2[0-3])(:[0-5]?[0-9]){2}')
    THEN strftime(try_strptime(time_text, '%H:%M:%S'), '%H:%M:%S') END"""


def parse_date_and_position(table: str) -> str:
    """Build a subquery adding ``obs_date``, ``lat`` and ``lon`` (corrected if swapped) and the ``on_globe`` flag."""
    return f"""(
    SELECT *,
        CASE WHEN regexp_full_match(date_text, '[0-9][0-9]?:[0-9][0-9]?:[0-9]{{4}}') AND date_text NOT LIKE '%0000'
            THEN try_strptime(date_text, '%d:%m:%Y')::DATE END AS obs_date,
        CASE WHEN abs(latitude) > 90 AND abs(longitude) <= 90 THEN longitude ELSE latitude END AS lat,
        CASE WHEN abs(latitude) > 90 AND abs(longitude) <= 90 THEN latitude ELSE longitude END AS lon,
        coalesce(abs(lat) <= 90 AND abs(lon) <= 180, false) AS on_globe
    FROM {table})"""


def unpivot_band_columns(table: str, wavelengths: tuple[int, ...]) -> str:
    """Build a subquery that unpivots the band columns to one row per source row and band."""
    return f"""(
    SELECT *, unnest(range({len(wavelengths)}))::INT AS band_position,
        unnest({list(wavelengths)})::DOUBLE AS wavelength_nm,
        unnest([{", ".join(f"aod_{nm}nm" for nm in wavelengths)}]) AS aod_value
    FROM {table})"""


OBS_CTE = f"obs AS {parse_date_and_position('daily_obs')}"

READINGS_CTE = f"""{OBS_CTE},
cells AS {unpivot_band_columns("obs", OBS_WAVELENGTHS_NM)},
readings AS (SELECT * FROM cells WHERE {is_usable("aod_value")} AND obs_date IS NOT NULL)"""

SITES_CTE = f"""{READINGS_CTE},
sites AS (
    SELECT row_number() OVER (ORDER BY min((band_position, src_row)))::INT AS id_site,
        site_name, latitude, longitude, lat, lon, {present("elevation")} AS written_elevation
    FROM readings WHERE on_globe GROUP BY site_name, latitude, longitude, lat, lon, written_elevation)"""

DAILY_CTE = f"""{OBS_CTE},
standard AS (SELECT * FROM obs WHERE site_name IS NOT NULL AND obs_date IS NOT NULL AND {is_usable("aod_500nm")}),
daily AS (SELECT site_name, obs_date, avg(aod_500nm) AS aod FROM standard GROUP BY ALL),
placed AS (
    SELECT site_name, arg_min(lat, src_row) AS lat, arg_min(lon, src_row) AS lon
    FROM obs WHERE site_name IS NOT NULL AND on_globe GROUP BY ALL)"""

FEED_CTE = f"""feed AS {parse_date_and_position("(SELECT DISTINCT ON (message_id) * FROM obs_feed)")},
upserts AS (SELECT * FROM feed WHERE change_kind = 'upsert'),
winners AS (
    SELECT *, count(*) OVER (PARTITION BY site_name, instrument_no, obs_date) AS versions
    FROM feed WHERE change_kind IN ('upsert', 'withdraw') AND site_name IS NOT NULL AND obs_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY site_name, instrument_no, obs_date ORDER BY issued_at DESC, message_id DESC) = 1)"""

FACTS_CTE = f"""facts AS (
    SELECT f.*, obs_date, year(obs_date)::INT AS year, {finite("wavelength_nm")} AS wavelength_nm,
        s.id_site IS NOT NULL AS has_site, site_name, country, continent
    FROM staged_facts f
    LEFT JOIN staged_dates USING (id_date)
    LEFT JOIN staged_wavelengths USING (id_wavelength)
    LEFT JOIN staged_sites s ON f.id_site = s.id_site
    WHERE isfinite(aod_value)),
spectral AS (
    SELECT *, {SENSITIVITY} AS sensitive_aerosol
    FROM facts WHERE isfinite(angstrom_exponent) AND wavelength_nm IS NOT NULL),
at_500 AS (SELECT * FROM facts WHERE wavelength_nm = 500 AND has_site AND obs_date IS NOT NULL)"""

LOADED_CTE = f"""loaded_dates AS (
    SELECT min(id_date) AS id_date, obs_date FROM staged_dates WHERE obs_date IS NOT NULL GROUP BY ALL),
loaded_wavelengths AS (
    SELECT min(id_wavelength) AS id_wavelength, wavelength_nm
    FROM staged_wavelengths WHERE isfinite(wavelength_nm) GROUP BY ALL),
loaded_sites AS (
    SELECT * FROM staged_sites
    WHERE (length(site_name) > 150 OR length(country) > 120 OR length(continent) > 60) IS NOT TRUE),
loaded_facts AS (
    SELECT DISTINCT * REPLACE ({map_columns(finite, ["precipitable_water", "angstrom_exponent"])})
    FROM staged_facts
    SEMI JOIN loaded_dates USING (id_date)
    SEMI JOIN loaded_wavelengths USING (id_wavelength)
    SEMI JOIN loaded_sites USING (id_site)
    WHERE isfinite(aod_value))"""

POLYGONS_CTE = """geometries AS (
    SELECT shape_id, admin_name AS country, continent, try_cast(geojson AS JSON) AS body,
        CASE body->>'type'
            WHEN 'Polygon' THEN [try_cast(body->'coordinates' AS DOUBLE[][][])]
            WHEN 'MultiPolygon' THEN try_cast(body->'coordinates' AS DOUBLE[][][][]) END AS members
    FROM country_shapes),
polygons AS (
    SELECT shape_id, generate_subscripts(members, 1)::INT AS polygon_no, country, continent, unnest(members) AS rings
    FROM geometries),
rings AS (SELECT * EXCLUDE (rings), generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring FROM polygons),
edges AS (
    SELECT * EXCLUDE (a, b), a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
    FROM (SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings))"""


def country_lookup_cte(table: str) -> str:
    """Build point-in-polygon CTEs for each ``lat``/``lon``: all matches in ``holders``, the best one in ``places``."""
    return f"""{POLYGONS_CTE},
ring_tests AS (
    SELECT lat, lon, shape_id, country, continent, polygon_no, ring_no,
        bool_or((x2 - x1) * (lat - y1) = (y2 - y1) * (lon - x1) AND lon BETWEEN least(x1, x2) AND greatest(x1, x2))
            AS on_ring,
        count(*) FILTER ((y1 > lat) <> (y2 > lat) AND lon < x1 + (x2 - x1) * (lat - y1) / (y2 - y1)) & 1 = 1 AS inside
    FROM (SELECT DISTINCT lat, lon FROM {table}) JOIN edges ON lat BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY ALL),
polygon_tests AS (
    SELECT lat, lon, shape_id, country, continent, polygon_no, bool_or(on_ring) AS on_ring,
        bool_or(inside AND ring_no = 1) AND NOT bool_or(inside AND ring_no > 1) AS inside
    FROM ring_tests GROUP BY ALL),
holders AS (
    SELECT lat, lon, shape_id, country, continent, bool_or(on_ring) AS on_boundary
    FROM polygon_tests WHERE on_ring OR inside GROUP BY ALL),
places AS (
    SELECT *, count(*) OVER (PARTITION BY lat, lon, on_boundary) AS candidates FROM holders
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY on_boundary, country, shape_id) = 1)"""


_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'

CSV_CTE = f"""split AS (
    SELECT file_id, line_no,
        CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN [
            CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)] END AS fields
    FROM csv_lines WHERE line_text <> ''),
files AS (
    SELECT file_id, coalesce(fields, []) AS names,
        [n FOR n, i IN names IF regexp_full_match(n, 'AOD_[0-9]+nm') AND list_position(names, n) = i] AS bands,
        [n FOR n IN ['NETWORK_Site', 'Date(dd:mm:yyyy)', 'Site_Latitude(Degrees)', 'Site_Longitude(Degrees)']
            IF NOT list_contains(names, n)] AS lacking
    FROM (SELECT DISTINCT file_id FROM csv_lines) LEFT JOIN (FROM split WHERE line_no = 1) USING (file_id)),
records AS (
    SELECT files.*, line_no, coalesce(len(fields) > len(names), true) AS malformed,
        CASE WHEN NOT malformed THEN [
            CASE WHEN f NOT IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'NaN', 'nan') THEN f END
            FOR f IN fields] END AS texts
    FROM split JOIN files USING (file_id) WHERE line_no > 1)"""


def field(header: str) -> str:
    """Build an expression that looks up a CSV field by header name in a row of ``records``."""
    return f"texts[list_position(names, '{header}')]"


def number(text: str) -> str:
    pattern = r"(?i) *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity) *"
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast(trim({text}) AS DOUBLE) END)"
