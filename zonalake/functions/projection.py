"""Map projections as Spark SQL expressions over geometry columns.

Layers in the lake are meant to be in geographic coordinates (EPSG:4326), but
some are stored projected: Web Mercator on the auxiliary sphere and Lambert
conformal conic with two standard parallels on the WGS 84 ellipsoid. The
inverse formulas (Snyder 1987, "Map Projections: A Working Manual", sections
7 and 15) run as nested `transform` lambdas, so every vertex is converted in
the JVM without leaving Spark's SQL engine. The latitude of the conic is
found by the usual fixed-point iteration, unrolled with `aggregate` over a
fixed number of steps (ten are far more than double precision needs).

Each CRS is one row of a small parameter table (`crs_table`), broadcast to
the layer by the layer's CRS id, so one pass handles layers that mix CRSs.
Layers read with their .prj text can instead take the constants from that
text, row by row (`to_geographic_wkt`).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# WGS 84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
GEOGRAPHIC = "geographic"
WEB_MERCATOR = "web_mercator"
LAMBERT_CONIC = "lambert_conic"
_ITERATIONS = 10


@dataclass(frozen=True)
class Crs:
    """Parameters of one coordinate reference system; angles in degrees."""

    crs_id: str
    kind: str
    lon0: float = 0.0
    lat0: float = 0.0
    lat1: float = 0.0
    lat2: float = 0.0
    false_easting: float = 0.0
    false_northing: float = 0.0
    a: float = WGS84_A
    f: float = WGS84_F


# The CRSs the lake's layers are stored in: geographic WGS 84, Web Mercator
# (auxiliary sphere) and the Lambert conformal conic of the national outline
# maps (central meridian 80, origin 24 N, parallels 12.472944 and 35.172806,
# false easting and northing 4,000,000 m).
EPSG_4326 = Crs("EPSG:4326", GEOGRAPHIC)
EPSG_3857 = Crs("EPSG:3857", WEB_MERCATOR)
INDIA_LCC = Crs("LCC_WGS84", LAMBERT_CONIC, lon0=80.0, lat0=24.0, lat1=12.472944, lat2=35.172806,
                false_easting=4000000.0, false_northing=4000000.0)
KNOWN_CRS = (EPSG_4326, EPSG_3857, INDIA_LCC)


def _lcc_constants(c: Crs) -> tuple[float, float, float, float]:
    """e, n, F and rho0 of a two-parallel Lambert conic (Snyder 15-8 to 15-10)."""
    e = math.sqrt(2 * c.f - c.f * c.f)

    def m(phi):
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    def t(phi):
        s = e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - s) / (1 + s)) ** (e / 2)

    p0, p1, p2 = (math.radians(v) for v in (c.lat0, c.lat1, c.lat2))
    if abs(p1 - p2) < 1e-12:
        n = math.sin(p1)
    else:
        n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    big_f = m(p1) / (n * t(p1) ** n)
    rho0 = c.a * big_f * t(p0) ** n
    return e, n, big_f, rho0


def crs_table(spark: SparkSession, crs_list=KNOWN_CRS) -> DataFrame:
    """One row per CRS with the constants the SQL formulas read."""
    rows = []
    for c in crs_list:
        e, n, big_f, rho0 = _lcc_constants(c) if c.kind == LAMBERT_CONIC else (0.0, 1.0, 1.0, 0.0)
        rows.append((c.crs_id, c.kind, float(c.lon0), float(c.false_easting), float(c.false_northing), float(c.a),
                     e, n, big_f, rho0))
    return spark.createDataFrame(rows, "_crs_id string, _kind string, _lon0 double, _fe double, _fn double, "
                                       "_a double, _e double, _n double, _bigf double, _rho0 double")


def _inverse_point_sql(v: str) -> str:
    """named_struct(x = longitude, y = latitude) of projected vertex `v`,
    reading the _-prefixed constant columns of the CRS row."""
    merc_lon = f"(_lon0 + degrees(({v}.x - _fe) / _a))"
    merc_lat = f"degrees(2 * atan(exp(({v}.y - _fn) / _a)) - pi() / 2)"
    dx = f"({v}.x - _fe)"
    dy = f"(_rho0 - ({v}.y - _fn))"
    rho = f"(signum(_n) * sqrt({dx} * {dx} + {dy} * {dy}))"
    theta = f"atan2(signum(_n) * {dx}, signum(_n) * {dy})"
    t = f"power({rho} / (_a * _bigf), 1 / _n)"
    phi = (f"aggregate(sequence(1, {_ITERATIONS}), pi() / 2 - 2 * atan({t}), (_phi, _k) -> "
           f"pi() / 2 - 2 * atan({t} * power((1 - _e * sin(_phi)) / (1 + _e * sin(_phi)), _e / 2)))")
    lcc_lon = f"(_lon0 + degrees({theta} / _n))"
    lcc_lat = f"degrees({phi})"
    return (f"CASE _kind WHEN '{WEB_MERCATOR}' THEN named_struct('x', {merc_lon}, 'y', {merc_lat}) "
            f"WHEN '{LAMBERT_CONIC}' THEN named_struct('x', {lcc_lon}, 'y', {lcc_lat}) "
            f"ELSE named_struct('x', {v}.x, 'y', {v}.y) END")


def _forward_point_sql(v: str) -> str:
    """named_struct(x, y) of geographic vertex `v` in the CRS of the row."""
    lam = f"radians({v}.x - _lon0)"
    phi = f"radians({v}.y)"
    merc_x = f"(_fe + _a * {lam})"
    merc_y = f"(_fn + _a * ln(tan(pi() / 4 + {phi} / 2)))"
    s = f"(_e * sin({phi}))"
    t = f"(tan(pi() / 4 - {phi} / 2) / power((1 - {s}) / (1 + {s}), _e / 2))"
    rho = f"(_a * _bigf * power({t}, _n))"
    lcc_x = f"(_fe + {rho} * sin(_n * {lam}))"
    lcc_y = f"(_fn + _rho0 - {rho} * cos(_n * {lam}))"
    return (f"CASE _kind WHEN '{WEB_MERCATOR}' THEN named_struct('x', {merc_x}, 'y', {merc_y}) "
            f"WHEN '{LAMBERT_CONIC}' THEN named_struct('x', {lcc_x}, 'y', {lcc_y}) "
            f"ELSE named_struct('x', {v}.x, 'y', {v}.y) END")


def _map_vertices_sql(geom: str, point_sql) -> str:
    return (f"named_struct('kind', {geom}.kind, 'parts', transform({geom}.parts, _p -> transform(_p, _r -> "
            f"transform(_r, _v -> {point_sql('_v')}))))")


def _apply(layer: DataFrame, crs_col: str, geom: str, point_sql, crs: DataFrame) -> DataFrame:
    # The CRS table holds one row per known CRS, a few rows whatever the
    # layer's size, so broadcasting it is always safe.
    cols = [c for c in layer.columns if c != geom]
    joined = layer.join(F.broadcast(crs), layer[crs_col] == crs["_crs_id"], "left")
    return joined.select(*cols, F.when(F.col("_kind").isNull(), F.lit(None)).otherwise(
        F.expr(_map_vertices_sql(geom, point_sql))).alias(geom))


def to_geographic(layer: DataFrame, crs_col: str = "crs", geom: str = "geom",
                  crs: DataFrame | None = None) -> DataFrame:
    """Bring every geometry of `layer` from the CRS named in `crs_col` to
    EPSG:4326. Rows whose CRS is unknown get a null geometry."""
    return _apply(layer, crs_col, geom, _inverse_point_sql, crs if crs is not None else crs_table(layer.sparkSession))


def from_geographic(layer: DataFrame, crs_col: str = "crs", geom: str = "geom",
                    crs: DataFrame | None = None) -> DataFrame:
    """Project geographic geometries into the CRS named in `crs_col`."""
    return _apply(layer, crs_col, geom, _forward_point_sql, crs if crs is not None else crs_table(layer.sparkSession))


def crs_from_wkt(wkt):
    """CRS id of a WKT (.prj) text: the known CRS its projection names, as a
    Column expression; unknown projections give null."""
    up = F.upper(wkt)
    return (F.when(up.contains("MERCATOR_AUXILIARY_SPHERE") | up.contains("POPULAR_VISUALISATION")
                   | up.contains("WEB_MERCATOR") | up.contains("PSEUDO_MERCATOR"), F.lit(EPSG_3857.crs_id))
            .when(up.contains("LAMBERT_CONFORMAL_CONIC"), F.lit(INDIA_LCC.crs_id))
            .when(up.startswith("GEOGCS"), F.lit(EPSG_4326.crs_id)))


def _wkt_number(wkt, pattern: str):
    return F.regexp_extract(wkt, pattern, 1).try_cast("double")


def _wkt_parameter(wkt, name: str):
    return _wkt_number(wkt, r'(?i)PARAMETER\["' + name + r'"\s*,\s*([-+0-9.eE]+)\s*\]')


def wkt_crs_columns(wkt) -> list:
    """The _-prefixed CRS constants of each row's own WKT text: projection,
    ellipsoid and parameters are read from the text, and the conic constants
    are computed from them, so any Lambert conformal conic (two standard
    parallels, or one when both are equal) and any Web Mercator converts."""
    up = F.upper(wkt)
    kind = (F.when(up.contains("MERCATOR_AUXILIARY_SPHERE") | up.contains("POPULAR_VISUALISATION")
                   | up.contains("WEB_MERCATOR") | up.contains("PSEUDO_MERCATOR"), F.lit(WEB_MERCATOR))
            .when(up.contains("LAMBERT_CONFORMAL_CONIC"), F.lit(LAMBERT_CONIC))
            .when(up.startswith("GEOGCS"), F.lit(GEOGRAPHIC)))
    a = F.coalesce(_wkt_number(wkt, r'(?i)SPHEROID\["[^"]*"\s*,\s*([-+0-9.eE]+)'), F.lit(WGS84_A))
    inv_f = F.coalesce(_wkt_number(wkt, r'(?i)SPHEROID\["[^"]*"\s*,\s*[-+0-9.eE]+\s*,\s*([-+0-9.eE]+)'),
                       F.lit(1 / WGS84_F))
    f = F.when(inv_f == 0, F.lit(0.0)).otherwise(1 / inv_f)
    e = F.sqrt(2 * f - f * f)
    lat1 = F.radians(F.coalesce(_wkt_parameter(wkt, "Standard_Parallel_1"), F.lit(0.0)))
    lat2 = F.radians(F.coalesce(_wkt_parameter(wkt, "Standard_Parallel_2"),
                                _wkt_parameter(wkt, "Standard_Parallel_1"), F.lit(0.0)))
    lat0 = F.radians(F.coalesce(_wkt_parameter(wkt, "Latitude_Of_Origin"), F.lit(0.0)))

    def m(phi):
        return F.cos(phi) / F.sqrt(1 - F.pow(e * F.sin(phi), 2))

    def t(phi):
        return F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((1 - e * F.sin(phi)) / (1 + e * F.sin(phi)), e / 2)

    n = F.when(F.abs(lat1 - lat2) < 1e-12, F.sin(lat1)).otherwise(
        (F.log(m(lat1)) - F.log(m(lat2))) / (F.log(t(lat1)) - F.log(t(lat2))))
    big_f = m(lat1) / (n * F.pow(t(lat1), n))
    is_conic = kind == LAMBERT_CONIC
    return [
        kind.alias("_kind"),
        F.coalesce(_wkt_parameter(wkt, "Central_Meridian"), F.lit(0.0)).alias("_lon0"),
        F.coalesce(_wkt_parameter(wkt, "False_Easting"), F.lit(0.0)).alias("_fe"),
        F.coalesce(_wkt_parameter(wkt, "False_Northing"), F.lit(0.0)).alias("_fn"),
        a.alias("_a"),
        F.when(is_conic, e).otherwise(0.0).alias("_e"),
        F.when(is_conic, n).otherwise(1.0).alias("_n"),
        F.when(is_conic, big_f).otherwise(1.0).alias("_bigf"),
        F.when(is_conic, a * big_f * F.pow(t(lat0), n)).otherwise(0.0).alias("_rho0"),
    ]


def to_geographic_wkt(layer: DataFrame, wkt_col: str = "crs_wkt", geom: str = "geom") -> DataFrame:
    """Bring every geometry of `layer` to EPSG:4326 using the CRS described
    by the row's own WKT (as read from a .prj); unknown projections give a
    null geometry. No table is joined: the constants are row expressions."""
    cols = [c for c in layer.columns if c != geom]
    with_crs = layer.select("*", *wkt_crs_columns(F.col(wkt_col)))
    return with_crs.select(*cols, F.when(F.col("_kind").isNull(), F.lit(None)).otherwise(
        F.expr(_map_vertices_sql(geom, _inverse_point_sql))).alias(geom))
