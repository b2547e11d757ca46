"""GeoJSON FeatureCollection files: many features to a file, any simple geometry.

Coordinates nest as deep as their geometry type says, so they stay text while a
file is taken apart and are parsed per feature. All types then share one shape:
parts of vertex lists. A point and a line are a part with one list, a
polygon a part with one list per ring, and the multi-part types have several parts.

A file is parsed by one task. Layers too large for that are published as one
feature per line, which `zonalake.sources.features` reads.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalake.functions.jsondoc import strip_bom
from zonalake.functions.text import trimmed_or_null
from zonalake.session import new_shared_folder, stored

FEATURE = ("struct<type: string, id: string, properties: map<string, string>, "
           "geometry: struct<type: string, coordinates: string>>")
# The file stands in an array before a mark, so text after its closing brace breaks the array or adds to it.
WRAPPED = f"array<struct<type: string, features: array<{FEATURE}>, last: boolean>>"
PARTS = "array<array<array<array<double>>>>"
# Geometry types with their kind and the brackets that their coordinates lack to be parts.
KINDS = {"Point": ("point", 3), "MultiPoint": ("point", 2), "LineString": ("line", 2), "MultiLineString": ("line", 1),
         "Polygon": ("polygon", 1), "MultiPolygon": ("polygon", 0)}
NAME_KEYS = ("name", "Name", "NAME")
LAYER_COLUMNS = ["layer", "feature_id", "name", "props", "geom"]


def _by_type(choose) -> Column:
    """`choose(kind, brackets)` of the feature's geometry type, null for other types."""
    return reduce(lambda c, t: c.when(F.col("type") == t, choose(*KINDS[t])), KINDS, F.when(F.lit(False), None))


def _parts() -> Column:
    """Coordinates as parts of vertex lists of number lists."""
    text = _by_type(lambda _, n: F.concat(F.lit("[" * n), F.col("coordinates"), F.lit("]" * n)))
    parts = F.from_json(text, PARTS, {"mode": "PERMISSIVE"})
    # The points or lines of a multi-part type have come out as members of one part.
    return (F.when(F.col("type") == "MultiPoint", F.transform(F.get(F.get(parts, F.lit(0)), F.lit(0)), lambda v: F.array(F.array(v))))
            .when(F.col("type") == "MultiLineString", F.transform(F.get(parts, F.lit(0)), lambda line: F.array(line))).otherwise(parts))


def parse_collections(files: DataFrame) -> DataFrame:
    """Every feature of the files (`source`, `value`): `source`, `feature_no` (from
    1), `id`, `props`, `geom` and `reason`, null for a usable feature.

    A file that is not exactly one FeatureCollection gives one row with a reason
    and no `feature_no`. A feature is refused without a geometry (`no_geometry`),
    with one of another type (`unsupported_geometry`), with missing numbers or a line
    under two vertices (`bad_coordinates`), or outside lon -180..180 and lat -90..90
    (`out_of_range`). A third coordinate is dropped, as are properties that are null.
    """
    text = F.concat(F.lit("["), strip_bom(F.col("value")), F.lit(',{"last":true}]'))
    docs = files.select("source", F.from_json(text, WRAPPED, {"allowNonNumericNumbers": "false"}).alias("doc"))
    first, last = F.get("doc", F.lit(0)), F.get("doc", F.lit(1))
    whole = F.coalesce((F.size("doc") == 2) & last["last"] & (first["type"] == "FeatureCollection")
                       & first["features"].isNotNull(), F.lit(False))
    # Features leave the file's document behind before they become rows. A refused file keeps one row.
    listed = docs.select("source", whole.alias("whole"), F.when(whole, first["features"]).alias("features"))
    rows = listed.select("source", "whole", F.posexplode_outer("features").alias("at", "feature"))
    rows = rows.where("not whole or at is not null").select("source", "whole", (F.col("at") + 1).alias("feature_no"), "feature.id",
                                                            "feature.properties", "feature.geometry.*")
    rows = rows.withColumn("parts", _parts())
    vertices = F.flatten(F.flatten("parts"))
    sound = (F.size("parts") > 0) & F.forall("parts", lambda p: (F.size(p) > 0) & F.forall(p, lambda ring: F.size(ring) > 0)) & F.forall(
        vertices, lambda v: F.get(v, F.lit(0)).isNotNull() & F.get(v, F.lit(1)).isNotNull())
    long_enough = (_by_type(lambda kind, _: F.lit(kind)) != "line") | F.forall(F.flatten("parts"), lambda line: F.size(line) >= 2)
    inside = F.forall(vertices, lambda v: F.get(v, F.lit(0)).between(-180, 180) & F.get(v, F.lit(1)).between(-90, 90))
    yes = lambda c: F.coalesce(c, F.lit(False))
    reason = (F.when(~F.col("whole"), "not_one_collection").when(F.col("type").isNull(), "no_geometry")
              .when(~F.col("type").isin(*KINDS), "unsupported_geometry").when(~yes(sound & long_enough), "bad_coordinates")
              .when(~yes(inside), "out_of_range"))
    shape = F.transform("parts", lambda part: F.transform(part, lambda ring: F.transform(
        ring, lambda v: F.struct(F.get(v, F.lit(0)).alias("x"), F.get(v, F.lit(1)).alias("y")))))
    return rows.select("source", "feature_no", "id", F.map_filter("properties", lambda _, v: v.isNotNull()).alias("props"),
                       F.struct(_by_type(lambda kind, _: F.lit(kind)).alias("kind"), shape.alias("parts")).alias("geom"), reason.alias("reason"))


def read_collections(spark: SparkSession, path: str, glob: str | None = "*.geojson") -> DataFrame:
    """The parsed features of every file below `path`, refused ones included."""
    reader = spark.read.option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return parse_collections(reader.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("source"), "value"))


def write_collections_as_layer(spark: SparkSession, folders: Mapping[str, str], out: str, name_keys: Mapping[str, str] | None = None,
                               glob: str | None = "*.geojson") -> None:
    """Load a folder of files for each layer into one table at `out`/layer, and what was
    refused, with layer, file, feature and reason, into `out`/rejects.

    `name_keys` gives the property that holds the name of a layer's features; it
    moves to the column `name`. Other layers keep theirs under name, Name or NAME
    and have it in `name` as well, null if it is blank. Files are parsed once.
    """
    name_keys = name_keys or {}

    def layer(name: str, folder: str) -> DataFrame:
        key = name_keys.get(name)
        held = [F.try_element_at("props", F.lit(k)) for k in ([key] if key else NAME_KEYS)]
        props = F.map_filter("props", lambda k, _: k != key) if key else F.col("props")
        return read_collections(spark, folder, glob).select(
            F.lit(name).alias("layer"), "source", "feature_no", "id", trimmed_or_null(F.coalesce(*held, F.lit(None))).alias("name"),
            props.alias("props"), "geom", "reason")
    parsed = stored(reduce(DataFrame.unionByName, (layer(*item) for item in folders.items())), "features")
    parsed.where("reason is null").withColumnRenamed("id", "feature_id").select(*LAYER_COLUMNS).write.parquet(f"{out}/layer")
    parsed.where("reason is not null").select("layer", F.col("source").alias("file"), F.col("feature_no").alias("feature"), "id", "reason").write.parquet(f"{out}/rejects")


def ingest_collections(spark: SparkSession, folders: Mapping[str, str], name_keys: Mapping[str, str] | None = None,
                       glob: str | None = "*.geojson") -> DataFrame:
    """`layer`, `feature_id`, `name`, `props`, `geom` of the usable features of all
    layers. The table and its rejects are written to a new shared folder."""
    out = new_shared_folder(spark, "geojson")
    write_collections_as_layer(spark, folders, out, name_keys, glob)
    return spark.read.parquet(f"{out}/layer")
