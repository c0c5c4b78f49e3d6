"""DuckDB SQL for converting between longitude/latitude and UTM zone 12N.

Uses the series expansions from Snyder, "Map Projections: A Working Manual" (USGS, 1987). The library uses a different
method, so the two implementations cross-check each other. Within the zone they agree to a millimeter.
"""

_ELLIPSOID = """
6378137e0 AS semi_major, 0.9996e0 AS k0, 1 / 298.257222101e0 AS flattening, flattening * (2 - flattening) AS e2,
e2 / (1 - e2) AS ep2, 1 - e2 / 4 - 3 * e2 ^ 2 / 64 - 5 * e2 ^ 3 / 256 AS m0
"""
_LATITUDE_TERMS = "semi_major / sqrt(1 - e2 * sin(phi) ^ 2) AS nu, tan(phi) ^ 2 AS t, ep2 * cos(phi) ^ 2 AS c"


def project_to_utm(points_sql: str, key_columns: str) -> str:
    """Build a query for each point's keys, ``longitude`` and ``latitude``, adding ``easting`` and ``northing``."""
    return f"""
    SELECT {key_columns}, longitude, latitude,
        500000 + k0 * nu * (a + (1 - t + c) * a ^ 3 / 6 + (5 - 18 * t + t * t + 72 * c - 58 * ep2) * a ^ 5 / 120)
            AS easting,
        k0 * (arc + nu * tan(phi) * (
            a * a / 2 + (5 - t + 9 * c + 4 * c * c) * a ^ 4 / 24
            + (61 - 58 * t + t * t + 600 * c - 330 * ep2) * a ^ 6 / 720
        )) AS northing
    FROM (
        SELECT *, {_ELLIPSOID}, radians(latitude) AS phi, {_LATITUDE_TERMS}, radians(longitude + 111) * cos(phi) AS a,
            semi_major * (
                m0 * phi - (3 * e2 / 8 + 3 * e2 ^ 2 / 32 + 45 * e2 ^ 3 / 1024) * sin(2 * phi)
                + (15 * e2 ^ 2 / 256 + 45 * e2 ^ 3 / 1024) * sin(4 * phi) - 35 * e2 ^ 3 / 3072 * sin(6 * phi)
            ) AS arc
        FROM ({points_sql})
    )
    """


def project_to_lon_lat(points_sql: str, key_columns: str) -> str:
    """Build a query for each point's keys, ``easting`` and ``northing``, adding ``longitude`` and ``latitude``."""
    return f"""
    SELECT {key_columns},
        -111 + degrees((
            d - (1 + 2 * t + c) * d ^ 3 / 6 + (5 - 2 * c + 28 * t - 3 * c * c + 8 * ep2 + 24 * t * t) * d ^ 5 / 120
        ) / cos(phi)) AS longitude,
        degrees(phi - tan(phi) * (1 + c) * (
            d * d / 2 - (5 + 3 * t + 10 * c - 4 * c * c - 9 * ep2) * d ^ 4 / 24
            + (61 + 90 * t + 298 * c + 45 * t * t - 252 * ep2 - 3 * c * c) * d ^ 6 / 720
        )) AS latitude,
        easting, northing
    FROM (
        SELECT *, {_LATITUDE_TERMS}, (easting - 500000) / nu / k0 AS d
        FROM (
            SELECT *, {_ELLIPSOID}, northing / k0 / semi_major / m0 AS mu, flattening / (2 - flattening) AS e1,
                mu + (3 * e1 / 2 - 27 * e1 ^ 3 / 32) * sin(2 * mu) + (21 * e1 ^ 2 / 16 - 55 * e1 ^ 4 / 32) * sin(4 * mu)
                + 151 * e1 ^ 3 / 96 * sin(6 * mu) + 1097 * e1 ^ 4 / 512 * sin(8 * mu) AS phi
            FROM ({points_sql})
        )
    )
    """


def _boundary_vertices_sql(table: str) -> str:
    key_columns = "objectid, ring_no, point_no"
    return f"""
    WITH points AS (
        FROM (
            SELECT objectid, srid, ring_no, generate_subscripts(ring, 1)::INTEGER AS point_no, unnest(ring) AS p
            FROM (
                SELECT objectid, shape.srid, generate_subscripts(shape.rings, 1)::INTEGER AS ring_no,
                    unnest(shape.rings) AS ring
                FROM {table}
            )
        )
        WHERE p.x IS NOT NULL AND p.y IS NOT NULL
    )
    {project_to_utm("SELECT *, p.x AS longitude, p.y AS latitude FROM points WHERE srid = 4326", key_columns)}
    UNION ALL
    {project_to_lon_lat("SELECT *, p.x AS easting, p.y AS northing FROM points WHERE srid = 26912", key_columns)}
    """


LOOKUP_VERTICES = _boundary_vertices_sql("county_boundaries")
DISPLAY_VERTICES = _boundary_vertices_sql("county_display_shapes")
