"""KML placemarks from many files into one layer.

Spark's built-in XML source splits every file at its `Placemark` elements,
so a folder of city files loads in parallel, each placemark one row, with an
explicit schema (no inference pass over the files). Attributes come either
as `<Data name><value>` pairs or as typed `<SchemaData><SimpleData name>`
values; both become one string map, the first value of a repeated name
winning. Coordinates are `lon,lat[,alt]` tuples separated by white space;
the altitude is dropped. Polygons keep their holes (`innerBoundaryIs`) and
`MultiGeometry` placemarks become multi-part geometries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalake.session import materialize

_COORDS = "struct<coordinates: string>"
_POLYGON = (f"struct<outerBoundaryIs: struct<LinearRing: {_COORDS}>, "
            f"innerBoundaryIs: array<struct<LinearRing: {_COORDS}>>>")
PLACEMARK_SCHEMA = (
    "_id string, name string, description string, "
    "ExtendedData struct<Data: array<struct<_name: string, value: string>>, "
    "SchemaData: array<struct<_schemaUrl: string, SimpleData: array<struct<_name: string, _VALUE: string>>>>>, "
    f"Point {_COORDS}, LineString {_COORDS}, Polygon {_POLYGON}, "
    f"MultiGeometry struct<Point: array<{_COORDS}>, LineString: array<{_COORDS}>, Polygon: array<{_POLYGON}>>"
)


def _coords_sql(text: str) -> str:
    return (f"transform(filter(split(trim({text}), '\\\\s+'), _s -> _s != ''), _s -> named_struct("
            f"'x', try_cast(split(_s, ',')[0] AS double), 'y', try_cast(split(_s, ',')[1] AS double)))")


def _polygon_sql(p: str) -> str:
    return (f"concat(array({_coords_sql(f'{p}.outerBoundaryIs.LinearRing.coordinates')}), "
            f"transform(coalesce({p}.innerBoundaryIs, array()), _h -> {_coords_sql('_h.LinearRing.coordinates')}))")


def placemark_geometry() -> Column:
    """geom struct from the geometry elements of a placemark row."""
    polys = (f"CASE WHEN Polygon IS NOT NULL THEN array({_polygon_sql('Polygon')}) "
             f"ELSE transform(MultiGeometry.Polygon, _q -> {_polygon_sql('_q')}) END")
    lines = (f"CASE WHEN LineString IS NOT NULL THEN array(array({_coords_sql('LineString.coordinates')})) "
             f"ELSE transform(MultiGeometry.LineString, _q -> array({_coords_sql('_q.coordinates')})) END")
    points = (f"CASE WHEN Point IS NOT NULL THEN array(array({_coords_sql('Point.coordinates')})) "
              f"ELSE transform(MultiGeometry.Point, _q -> array({_coords_sql('_q.coordinates')})) END")
    kind = F.when(F.col("Polygon").isNotNull() | (F.size("MultiGeometry.Polygon") > 0), "polygon").when(
        F.col("LineString").isNotNull() | (F.size("MultiGeometry.LineString") > 0), "line").when(
        F.col("Point").isNotNull() | (F.size("MultiGeometry.Point") > 0), "point")
    parts = F.when(kind == "polygon", F.expr(polys)).when(kind == "line", F.expr(lines)).when(
        kind == "point", F.expr(points))
    return F.when(kind.isNotNull(), F.struct(kind.alias("kind"), parts.alias("parts")))


def placemark_props() -> Column:
    """map<string, string> of Data and SimpleData attributes, first value of
    a repeated name kept, names and values trimmed."""
    entries = ("concat(transform(coalesce(ExtendedData.Data, array()), _d -> named_struct('k', trim(_d._name), "
               "'v', trim(_d.value))), flatten(transform(coalesce(ExtendedData.SchemaData, array()), _s -> "
               "transform(coalesce(_s.SimpleData, array()), _d -> named_struct('k', trim(_d._name), 'v', trim(_d._VALUE))))))")
    named = f"filter({entries}, _e -> _e.k IS NOT NULL)"
    first = f"filter({named}, (_e, _i) -> array_position(transform({named}, _q -> _q.k), _e.k) = _i + 1)"
    return F.expr(f"map_from_entries(transform({first}, _e -> struct(_e.k, _e.v)))")


def _placemarks(spark: SparkSession, path: str, glob: str | None, keep_malformed: bool) -> DataFrame:
    reader = spark.read.format("xml").option("rowTag", "Placemark").option("recursiveFileLookup", True)
    schema = PLACEMARK_SCHEMA
    if keep_malformed:
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
        schema += ", _corrupt_record string"
    else:
        reader = reader.option("mode", "DROPMALFORMED")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.schema(schema).load(path).select("*", F.col("_metadata.file_path").alias("source"))


def kml_rejects(spark: SparkSession, path: str, glob: str | None = "*.kml") -> DataFrame:
    """source, feature_id, record: placemarks whose XML cannot be parsed.

    Spark answers a query on the corrupt-record column only from stored
    parse results, so the few columns needed are materialised first."""
    raw = materialize(_placemarks(spark, path, glob, keep_malformed=True).select(
        "source", F.col("_id").alias("feature_id"), "name", "_corrupt_record"))
    return raw.where(F.col("_corrupt_record").isNotNull()).select(
        "source", "feature_id", F.col("_corrupt_record").alias("record"))


def read_kml(spark: SparkSession, path: str, glob: str | None = "*.kml") -> DataFrame:
    """source, feature_id, name, description, props, geom for every
    well-formed placemark of every KML file under `path`."""
    raw = _placemarks(spark, path, glob, keep_malformed=False)
    return raw.select(
        "source", F.col("_id").alias("feature_id"), F.trim("name").alias("name"),
        F.trim("description").alias("description"), placemark_props().alias("props"),
        placemark_geometry().alias("geom"))
