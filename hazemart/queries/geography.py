"""Geospatial queries: country lookups, site proximity and gridded AOD maps."""

import logging

from pyspark.sql import DataFrame, SparkSession

from hazemart.plans import maps, network
from hazemart.plans.countries import (
    audit_declared_countries,
    prepare_country_lookup,
    get_distinct_site_points,
)
from hazemart.queries import sql_parts as sql
from hazemart.scratch import scratch_path
from hazemart.sources.boundaries import extract_polygons, shapes_without_geometry
from hazemart.sources.tables import country_shapes, daily_obs, staged_star

log = logging.getLogger(__name__)

_POINTS_CTE = f"""{sql.OBS_CTE},
points AS (SELECT min(src_row) AS first_row, site_name, lat, lon FROM obs WHERE on_globe GROUP BY ALL),
{sql.country_lookup_cte("points")}"""
_POINT_COLUMNS = "first_row, site_name, lat AS latitude, lon AS longitude"


def boundary_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per country polygon, logging a warning for each shape without valid geometry."""
    shapes = country_shapes(spark, data_dir)
    for shape in shapes_without_geometry(shapes).orderBy("shape_id").toLocalIterator():
        log.warning(
            "Shape %d (%s) has no usable geometry", shape.shape_id, shape.admin_name
        )
    return extract_polygons(shapes)


BOUNDARY_SCAN_SQL = f"""WITH {sql.POLYGONS_CTE}
SELECT *, len(rings)::INT - 1 AS hole_count, len(flatten(rings))::INT AS vertex_count,
    list_min([v[1] FOR v IN rings[1]]) AS xmin, list_min([v[2] FOR v IN rings[1]]) AS ymin,
    list_max([v[1] FOR v IN rings[1]]) AS xmax, list_max([v[2] FOR v IN rings[1]]) AS ymax
FROM polygons WHERE len(rings) > 0"""


def sites_within_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each site position to every country whose interior contains it."""
    points, lookup = prepare_country_lookup(
        get_distinct_site_points(daily_obs(spark, data_dir)),
        country_shapes(spark, data_dir),
    )
    return lookup.interiors(points)


SITES_WITHIN_COUNTRY_SQL = f"""WITH {_POINTS_CTE}
SELECT {_POINT_COLUMNS}, shape_id, country, continent
FROM points LEFT JOIN (FROM holders WHERE NOT on_boundary) USING (lat, lon)"""


def sites_boundary_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one country per site position, falling back to boundary matches for sites exactly on a coast or border."""
    points, lookup = prepare_country_lookup(
        get_distinct_site_points(daily_obs(spark, data_dir)),
        country_shapes(spark, data_dir),
    )
    return lookup.locate(points)


SITES_BOUNDARY_FALLBACK_SQL = f"""WITH {_POINTS_CTE}
SELECT {_POINT_COLUMNS}, CASE on_boundary WHEN true THEN 'boundary' WHEN false THEN 'interior' ELSE 'none' END AS match_kind,
    coalesce(candidates, 0)::INT AS candidates, country, continent
FROM points LEFT JOIN places USING (lat, lon)"""


def offshore_nearest_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest country for coastal, lake and ocean sites that fall outside every country polygon."""
    points, lookup = prepare_country_lookup(
        get_distinct_site_points(daily_obs(spark, data_dir)),
        country_shapes(spark, data_dir),
    )
    return lookup.nearest_to_offshore(points)


OFFSHORE_NEAREST_COUNTRY_SQL = f"""WITH {_POINTS_CTE},
distances AS (
    SELECT *, nullif((x2 - x1) ** 2 + (y2 - y1) ** 2, 0) AS squared_length,
        least(1, greatest(0, ((lon - x1) * (x2 - x1) + (lat - y1) * (y2 - y1)) / squared_length)) AS t,
        sqrt((x1 + t * (x2 - x1) - lon) ** 2 + (y1 + t * (y2 - y1) - lat) ** 2) AS distance
    FROM points ANTI JOIN places USING (lat, lon) LEFT JOIN edges ON true),
shapes AS (
    SELECT {_POINT_COLUMNS}, country, continent, shape_id, min(distance) AS distance,
        min(min(distance)) OVER (PARTITION BY first_row) AS distance_deg
    FROM distances GROUP BY first_row, site_name, lat, lon, country, continent, shape_id)
SELECT * EXCLUDE (shape_id, distance) FROM shapes
QUALIFY row_number() OVER (PARTITION BY first_row ORDER BY distance - distance_deg > 1e-9, country, shape_id) = 1"""


def declared_country_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each staged site's declared country against its coordinates, as all regional reports depend on it."""
    return audit_declared_countries(
        staged_star(spark, data_dir).dim_site, country_shapes(spark, data_dir)
    )


DECLARED_COUNTRY_AUDIT_SQL = f"""WITH
sites AS {sql.parse_date_and_position("(SELECT *, '' AS date_text FROM staged_sites)")}, {sql.country_lookup_cte("sites WHERE on_globe")}
SELECT id_site, s.country AS declared_country, p.country AS located_country,
    CASE WHEN NOT on_globe THEN 'no_position' WHEN p.country IS NULL THEN 'offshore'
        WHEN s.country IS NULL THEN 'undeclared' WHEN s.country = p.country THEN 'agrees'
        WHEN lower(s.country) = lower(p.country) THEN 'other_spelling' ELSE 'differs' END AS verdict
FROM sites s LEFT JOIN places p USING (lat, lon)"""


def nearest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's three nearest neighbours, to identify substitute sites and isolated sites."""
    return network.find_nearest_sites(daily_obs(spark, data_dir))


NEAREST_SITES_SQL = f"""WITH {sql.DAILY_CTE},
pairs AS (
    SELECT a.site_name, b.site_name AS neighbour, {sql.distance_km("a", "b")} AS distance_km
    FROM placed a JOIN placed b ON a.site_name <> b.site_name),
tied AS (
    SELECT *, min(distance_km) OVER (PARTITION BY site_name ORDER BY distance_km RANGE 1e-6 PRECEDING) AS level
    FROM pairs)
SELECT site_name, row_number() OVER (PARTITION BY site_name ORDER BY level, neighbour)::INT AS position,
    neighbour, distance_km
FROM tied QUALIFY position <= 3"""


def site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites by single linkage within 25 km, so that a campaign or renamed station counts as one location."""
    return network.cluster_sites(daily_obs(spark, data_dir))


SITE_CLUSTERS_SQL = f"""WITH RECURSIVE {sql.DAILY_CTE},
hops AS (
    SELECT a.site_name AS here, b.site_name AS there FROM placed a JOIN placed b ON {sql.distance_km("a", "b")} <= 25),
reached AS (
    SELECT site_name, site_name AS here FROM placed UNION SELECT site_name, there FROM reached JOIN hops USING (here))
SELECT site_name, min(here) AS cluster_name, count(*) AS cluster_size FROM reached GROUP BY ALL"""


def neighbour_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily AOD between sites up to 50 km apart, to assess their spatial representativeness."""
    return network.compute_neighbour_agreement(daily_obs(spark, data_dir))


NEIGHBOUR_AGREEMENT_SQL = f"""WITH {sql.DAILY_CTE},
pairs AS (
    SELECT a.site_name AS site_a, b.site_name AS site_b, {sql.distance_km("a", "b")} AS distance_km
    FROM placed a JOIN placed b ON a.site_name < b.site_name WHERE distance_km <= 50)
SELECT pairs.*, count(*) AS common_days, avg(abs(a.aod - b.aod)) AS mean_abs_difference,
    CASE WHEN least(max(a.aod) - min(a.aod), max(b.aod) - min(b.aod)) >= 1e-9 THEN corr(a.aod, b.aod) END AS correlation
FROM pairs JOIN daily a ON site_a = a.site_name JOIN daily b ON site_b = b.site_name AND a.obs_date = b.obs_date
GROUP BY ALL HAVING count(*) >= 3"""


def gridded_monthly_aod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate AOD at 500 nm to a monthly 5-degree grid, weighting every site equally."""
    return maps.compute_monthly_grid(daily_obs(spark, data_dir))


GRIDDED_MONTHLY_AOD_SQL = f"""WITH {sql.DAILY_CTE},
sites AS (
    SELECT least(floor(lat / 5) * 5, 85)::INT AS cell_lat, least(floor(lon / 5) * 5, 175)::INT AS cell_lon,
        year(obs_date)::INT AS year, month(obs_date)::INT AS month, site_name, count(*) AS n, avg(aod_500nm) AS aod
    FROM standard WHERE on_globe GROUP BY ALL)
SELECT cell_lat, cell_lon, year, month, count(*) AS sites, sum(n)::BIGINT AS readings, avg(aod) AS avg_aod
FROM sites GROUP BY ALL"""


def interpolated_aod_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate yearly site means onto a 2-degree global grid using inverse-distance weighting."""
    return maps.interpolate_aod_map(daily_obs(spark, data_dir))


INTERPOLATED_AOD_MAP_SQL = f"""WITH {sql.DAILY_CTE},
nodes AS (SELECT lat::INT AS lat, unnest(range(-179, 180, 2))::INT AS lon FROM range(-89, 90, 2) t(lat)),
near AS (
    SELECT site_name, n.lat AS node_lat, n.lon AS node_lon, greatest({sql.distance_km("p", "n")}, 1) AS km
    FROM placed p JOIN nodes n ON abs(p.lat - n.lat) < 5 WHERE km <= 500),
yearly AS (SELECT site_name, year(obs_date)::INT AS year, avg(aod) AS mean FROM daily GROUP BY ALL)
SELECT year, node_lat, node_lon, count(*) AS sites, sum(mean / km ** 2) / sum(1 / km ** 2) AS aod
FROM yearly JOIN near USING (site_name) GROUP BY ALL"""


def approx_network_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active sites, site-days and cumulative distinct sites per year from persisted, mergeable sketches."""
    sketches = network.write_yearly_sketches(
        daily_obs(spark, data_dir), scratch_path(spark, "sketches")
    )
    return network.estimate_network_growth(sketches)
