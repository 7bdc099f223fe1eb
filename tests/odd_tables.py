"""Small input tables covering edge cases. All names, values and malformed lines are synthetic test data."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hazemart.queries.sql_parts import FEED_WAVELENGTHS_NM, OBS_WAVELENGTHS_NM

NAN, INF = float("nan"), float("inf")
EDGE_CASE_NUMBERS = [
    None,
    NAN,
    INF,
    -INF,
    -999.0,
    -998.9,
    0.0,
    -0.25,
    1.0,
    1.5,
    0.1,
    3e5,
]
INVALID_DATES = [
    None,
    "",
    "-999",
    "31:02:2020",
    "1:1:20",
    "1:1:2020 ",
    "1:1:2020\n",
    "١:١:2020",
    "1:1:0000",
    "+1:1:2020",
]
TIMES = [
    None,
    "",
    "12:0:0",
    "9:5:7",
    "23:59:59",
    "24:00:00",
    "12:00:60",
    "12:00",
    " 12:00:00",
    "noon",
]
YEARS = (2012, 2013, 2014, 2015, 2017, 2019)

# Name, latitude, longitude and elevation.
SITES = [
    ("Calibration_Mesa", 2.0, 2.0, 100.0),
    ("Calibration_Mesa", 2.0, 2.0, NAN),
    ("Calibration_Mesa", 2.0, 2.0, -999.0),
    ("calibration_mesa ", 2.0, 2.0, INF),
    ("Next door", 2.1, 2.1, 5.0),
    ("Down the road", 2.25, 2.2, -INF),
    ("Swapped", 105.0, 25.0, 50.0),
    ("Swapped", 25.0, 105.0, 50.0),
    ('Coast, "old"\\mast', 5.0, 0.0, 0.0),
    ("Border", 5.0, 10.0, None),
    ("Lake", 5.5, 4.25, 1.0),
    ("Enclave", 5.0, 5.0, 1.0),
    ("Disputed", 9.0, 19.0, 1.0),
    ("Slant", 30.0, 110.0, 1.0),
    ("Equally far", -3.0, 10.0, 1.0),
    ("East of the line", -17.0, 179.95, 1.0),
    ("West of the line", -17.0, -179.95, 1.0),
    ("Pole", 90.0, 180.0, 1.0),
    ("Near the pole", 89.9, -30.1234565, 1.0),
    ("Nowhere", 95.0, 100.0, 1.0),
    ("Sometimes lost", NAN, 3.0, 1.0),
    ("Sometimes lost", -999.0, 3.0, 1.0),
    ("Sometimes lost", None, INF, 1.0),
    ("Sometimes lost", -40.0, -30.0, 1.0),
    (None, 3.0, 3.0, 1.0),
    ("", 3.0, 3.0, 1.0),
    ("NA", 3.0, 3.0, 1.0),
    ("Two\nlines", 3.0, 3.0, 1.0),
    ("\r#\r\n\t\0\\", 3.0, 3.0, 1.0),
    ('"', 3.0, 3.0, 1.0),
    ('""', 3.0, 3.0, 1.0),
    (" ", 3.0, 3.0, 1.0),
    ("Île 観測所", 3.0, 3.0, 1.0),
    ("𝔸" * 150, 3.0, 3.0, 1.0),
    ("x" * 151, 7.0, 7.0, 1.0),
]


def _make_box_ring(west, south, east, north):
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def _make_geojson(geometry_type, coordinates):
    return json.dumps({"coordinates": coordinates, "type": geometry_type})


# ID, country, continent and geometry.
SHAPES = [
    (
        1,
        "Westland",
        "Alpha",
        _make_geojson(
            "Polygon", [_make_box_ring(0, 0, 10, 10), _make_box_ring(4, 4, 6, 6)]
        ),
    ),
    (
        2,
        "Eastland",
        "Alpha",
        _make_geojson("Polygon", [_make_box_ring(10, 0, 20, 10)[::-1]]),
    ),
    (
        3,
        "Isles",
        "Beta",
        _make_geojson(
            "MultiPolygon",
            [
                [[[100, 20], [120, 20], [100, 40], [100, 20]]],
                [_make_box_ring(130, 20, 140, 30)],
            ],
        ),
    ),
    (
        4,
        "Islet",
        None,
        _make_geojson(
            "Polygon", [[[4.75, 4.75], *_make_box_ring(4.75, 4.75, 5.25, 5.25)]]
        ),
    ),
    (5, "Claimant", "Gamma", _make_geojson("Polygon", [_make_box_ring(18, 8, 22, 12)])),
    (6, "Claimant", "Delta", _make_geojson("Polygon", [_make_box_ring(18, 8, 22, 12)])),
    (7, "No geometry", "Alpha", None),
    (8, "Only a point", "Alpha", _make_geojson("Point", [2, 2])),
    (9, "Cut short", "Alpha", '{"type": "Polygon", "coordinates": [[[0, 0], [1,'),
    (10, "Empty", "Alpha", _make_geojson("Polygon", [])),
]

_HEADER = "NETWORK_Site,Date(dd:mm:yyyy),Site_Latitude(Degrees),Site_Longitude(Degrees),AOD_500nm"
CSV_FILES = {
    1: [
        f"{_HEADER},AOD_1020nm,AOD_500nm,aod_412nm,N[AOD_500nm],440-870_Angstrom_Exponent,Remarks",
        "Inland,1:2:2020,2,2,0.25,-999.,9,9,3,1.5,fine day",
        '"Coast, ""old""",01:02:2020, 105 ,25,+.25,-9.99e2,9,9,3,-INF,"a,b"',
        "NA,01:02:2020,2,2,1d,0x1A,9,9,3,nan,",
        '"",01:02:2020,2,2,"0,25",1e999,,,,-999,"N/A"',
        " Padded ,01:02:2020,2,2,1E3,Infinity",
        "",
        "Short,01:02:2020",
        "Long,01:02:2020,2,2,1,1,1,1,1,1,1,1",
        'Bro"ken,01:02:2020,2,2,1',
        '"Open,01:02:2020,2,2,1',
        '"Closed"x,01:02:2020,2,2,1',
        "Undated,31:02:2020,2,2,1",
        "Lost,01:02:2020,-999,2,1",
        "Tabbed,01:02:2020,2,2,\t1,.",
        'Wordy,01:02:2020,2,2,0.5,,,,,,"' + 'a,""' * 5000 + '"',
        _HEADER,
        "Inland,1:2:2020,2,2,0.25,-999.,9,9,3,1.5,fine day",
    ],
    2: [
        '"AOD_0340nm",Site_Longitude(Degrees),Site_Elevation(m),Time,,"Precipitable_Water(cm)"',
        "1,2,3,4,5,6",
        ",\r",
    ],
    3: [None, "Headless,01:02:2020,2,2,1"],
    4: ["", "Blank\nheader,01:02:2020,2,2,1"],
    5: ['Bad"header,AOD_500nm', "1,2"],
    6: [f"{_HEADER},AOD_1240nm"],
    7: [_HEADER, None, None, "After a gap,29:2:2020,-90,180,-0.0"],
    8: [_HEADER.replace("AOD_500nm", "AOD_Empty"), "Bandless,1:1:2020,1,1,1"],
    9: [""],
}

WORKED_EXAMPLE = """\
EXAMPLE_Site,Date(dd:mm:yyyy),Time(hh:mm:ss),Day_of_Year,AOD_1020nm,AOD_675nm,AOD_340nm,AOD_779nm,N[AOD_675nm],\
Precipitable_Water(cm),440-870_Angstrom_Exponent,Data_Quality_Level,\
Site_Latitude(Degrees),Site_Longitude(Degrees),Site_Elevation(m)
Inland,31:12:2019,12:00:00,365,-999.,0.25,0.5,-999.,10,1.5,1.5,lev20,2,2,100
Swapped,29:02:2020,12:00:00,1,0.125,0.25,-999.,-999.,12,-999.,1.0,lev20,105,25,50
Coast,29:02:2020,12:00:00,60,0.5,-999.,1.0,-999.,0,2.0,1.25,lev20,5,0,0
Ocean,1:3:2020,12:00:00,61,-999.,-0.125,-999.,-999.,3,3.0,-999.,lev20,-40,-30,-999.
Silent,02:03:2020,12:00:00,62,-999.,junk,NA,-999.000000,0,1.0,2.0,lev20,3,3,10
Inland,29:02:2020,12:00:00,60,-999.,4.25,-999.,-999.,8,1.0,0.5,lev20,2,2,100
Inland,30:02:2020,12:00:00,61,-999.,0.5,-999.,-999.,8,1.0,0.5,lev20,2,2,100
Nowhere,29:02:2020,12:00:00,60,inf,0.5,-999.,-999.,8,1.0,0.5,lev20,95,100,100
"""


def write(output_dir: Path, empty: bool = False) -> None:
    """Write all eight tables as Parquet. If ``empty`` is set, write only their schemas."""
    rng = random.Random(7)
    observations = _generate_observations(rng)
    lines = [
        (file_id, line_no, text)
        for file_id, texts in CSV_FILES.items()
        for line_no, text in enumerate(texts, 1)
    ]
    tables = {
        "daily_obs": observations,
        "obs_feed": _generate_messages(rng, observations),
        "csv_lines": _rows_to_dicts(
            "file_id line_no line_text", [line for line in lines if None not in line]
        ),
        "country_shapes": _rows_to_dicts(
            "shape_id admin_name continent geojson", SHAPES
        ),
        **_generate_staged_tables(rng),
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rng.sample(rows, len(rows)))
        target_fields = [
            (
                field.with_type(pa.int32())
                if field.name == "day_of_year" or field.name.startswith("n_")
                else field
            )
            for field in table.schema
        ]
        pq.write_table(
            table.cast(pa.schema(target_fields)).slice(0, 0 if empty else None),
            output_dir / f"{name}.parquet",
        )


def _rows_to_dicts(columns: str, rows) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def _random_number(rng: random.Random, edge_case_rate: float = 0.2) -> float | None:
    return (
        rng.choice(EDGE_CASE_NUMBERS)
        if rng.random() < edge_case_rate
        else round(rng.lognormvariate(-0.3, 0.8), 6)
    )


def _random_date(rng: random.Random) -> date:
    return date(rng.choice(YEARS), 12, 28) + timedelta(rng.randrange(9))


def _generate_observation(rng: random.Random, wavelengths) -> dict:
    """Generate a random observation, skewed towards the first site (a third of the rows) and its neighbours."""
    name, latitude, longitude, elevation = rng.choice(
        rng.choice([SITES[:1], SITES[:6], SITES, SITES])
    )
    day = _random_date(rng)
    date_strings = [day.strftime("%d:%m:%Y"), f"{day.day}:{day.month}:{day.year}"]
    return {
        "site_name": name,
        "instrument_no": rng.choice([None, 1, 2, 3, 2**40]),
        "date_text": rng.choice(INVALID_DATES if rng.random() < 0.08 else date_strings),
        **{
            f"aod_{nm}nm": (
                _random_number(rng)
                if nm in (*FEED_WAVELENGTHS_NM, 400, 412, 551)
                else -999.0
            )
            for nm in wavelengths
        },
        "precipitable_water": _random_number(rng),
        "angstrom_exponent": _random_number(rng, 0.4),
        "quality_level": rng.choice(["lev20", "lev15", "LEV20", "", None, "-999.0"]),
        "latitude": latitude,
        "longitude": longitude,
        "elevation": elevation,
    }


def _generate_observations(rng: random.Random) -> list[dict]:
    rows = [_generate_observation(rng, OBS_WAVELENGTHS_NM) for _ in range(900)]
    unusable_bands = {
        f"aod_{nm}nm": rng.choice([None, NAN, -999.0, INF]) for nm in OBS_WAVELENGTHS_NM
    }
    rows += [
        rows[0] | {"site_name": "Ancient", "date_text": "10:10:1582", "aod_500nm": 0.5},
        rows[1]
        | {"site_name": "Far future", "date_text": "31:12:9999", "aod_500nm": 0.5},
        rows[2] | unusable_bands | {"site_name": "Silent", "date_text": "05:05:2005"},
        rows[3] | unusable_bands | {"date_text": "no date", "aod_779nm": 0.5},
        *rng.choices(rows, k=60),
    ]
    return [
        {
            "src_row": (index - 300) * 997 if index < 800 else index * 2**50,
            **row,
            "time_text": rng.choice(TIMES) if rng.random() < 0.2 else "12:00:00",
            "day_of_year": rng.choice([None, -999, 1, 2, 365]),
            "aod_empty": 1.0,
            "angstrom_exponent_380_500": row["precipitable_water"],
            **{
                f"n_aod_{nm}nm": rng.choice([None, -999, 0, 7, 2**31 - 1])
                for nm in OBS_WAVELENGTHS_NM
            },
            "n_precipitable_water": index,
            "n_angstrom_exponent": None,
        }
        for index, row in enumerate(rows)
    ]


def _generate_messages(rng: random.Random, observations: list[dict]) -> list[dict]:
    messages = []
    for message_id in range(1, 401):
        issued_at = datetime(2024, 1, 7) + timedelta(hours=12 * rng.randrange(20))
        delay = rng.choice(
            [timedelta(hours=hours) for hours in (-1, 1, 24, 24.0001, 700)]
        )
        existing_row = rng.choice(observations)
        key = {
            name: existing_row[name]
            for name in ("site_name", "instrument_no", "date_text")
            if message_id > 150
        }
        messages.append(
            {
                "message_id": message_id,
                "issued_at": issued_at,
                "received_at": issued_at + delay,
                "change_kind": rng.choice(
                    ["upsert"] * 7 + ["withdraw", "withdraw", "UPSERT", None]
                ),
                **_generate_observation(rng, FEED_WAVELENGTHS_NM) | key,
            }
        )
    return messages + rng.choices(messages, k=60)


def _generate_staged_tables(rng: random.Random) -> dict[str, list[dict]]:
    days = [None, *[_random_date(rng) for _ in range(40)]]
    wavelengths = [
        None,
        NAN,
        NAN,
        INF,
        INF,
        340.0,
        400.0,
        500.0,
        500.0,
        500.0,
        700.0,
        701.0,
        799.0,
        800.0,
        1020.0,
    ]
    countries = [
        ("Westland", "Alpha"),
        ("WESTLAND", "Alpha"),
        (None, "Beta"),
        ("Isles", None),
        ("c" * 121, "d" * 60),
    ]
    sites = [
        (2**35 + index, *site, *rng.choice(countries))
        for index, site in enumerate(SITES)
    ]
    sites.append((-1, "Off the scale", 1000.0, -999.9999996, 0.0, "Isles", "Beta"))
    sites.append((0, "Verbose", 0.0, 0.0, 0.0, "", "d" * 61))
    site_ids = [site[0] for site in sites]
    facts = [
        (
            (index - 100) * 3,
            rng.choice([None, 999, *range(len(days))]),
            rng.choice([None, 999, *range(len(wavelengths))]),
            rng.choice([None, 999, *site_ids, *site_ids[:1] * 15]),
            _random_number(rng),
            _random_number(rng),
            _random_number(rng, 0.4),
        )
        for index in range(1500)
    ]
    return {
        "staged_dates": _rows_to_dicts("id_date obs_date", enumerate(days)),
        "staged_wavelengths": _rows_to_dicts(
            "id_wavelength wavelength_nm", enumerate(wavelengths)
        ),
        "staged_sites": _rows_to_dicts(
            "id_site site_name latitude longitude elevation country continent", sites
        ),
        "staged_facts": _rows_to_dicts(
            "fact_id id_date id_wavelength id_site aod_value precipitable_water angstrom_exponent",
            facts + rng.choices(facts, k=100),
        ),
    }
