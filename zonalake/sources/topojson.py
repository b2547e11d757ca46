"""TopoJSON: polygons and lines stored as references to shared arcs.

A topology file holds one list of arcs and objects whose geometries name the
arcs they are made of; a negative reference `i` means arc `-i - 1` walked
backwards. In a quantised topology the arc positions are integers, delta
coded along each arc, and `transform` gives the scale and translation back to
coordinates.

Each file is read whole (one row), parsed with `from_json`, and exploded into
an arc-point table and a ring-reference table. Delta decoding is a running
sum over each arc (a window partitioned by file and arc), and rings are
rebuilt by an equi-join of references to arcs, so the work spreads over all
arcs and geometries of all files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GEOMETRY = "type: string, id: string, properties: map<string, string>, arcs: string, coordinates: string"
TOPOLOGY_SCHEMA = (
    "type string, transform struct<scale: array<double>, translate: array<double>>, "
    f"objects map<string, struct<{GEOMETRY}, geometries: array<struct<{GEOMETRY}>>>>, arcs array<array<array<double>>>"
)
_KIND = {"Polygon": "polygon", "MultiPolygon": "polygon", "LineString": "line", "MultiLineString": "line"}
_POINTS = ("Point", "MultiPoint")


def read_topology_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """source, doc: every file under `path` parsed as a topology."""
    reader = spark.read.option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    text = reader.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("source"), "value")
    return text.select("source", F.from_json("value", TOPOLOGY_SCHEMA).alias("doc"))


def decode_arcs(docs: DataFrame) -> DataFrame:
    """source, arc_id, pts: every arc as absolute coordinates."""
    a = docs.select("source", F.col("doc.transform").alias("t"), F.posexplode("doc.arcs").alias("arc_id", "_pts"))
    p = a.select("source", "t", "arc_id", F.posexplode("_pts").alias("pos", "_q"))
    arc = Window.partitionBy("source", "arc_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    quantised = F.col("t").isNotNull()
    qx = F.when(quantised, F.sum(F.col("_q")[0]).over(arc)).otherwise(F.col("_q")[0])
    qy = F.when(quantised, F.sum(F.col("_q")[1]).over(arc)).otherwise(F.col("_q")[1])
    p = p.select("source", "arc_id", "pos", "t", qx.alias("_qx"), qy.alias("_qy"))
    x = F.when(quantised, F.col("_qx") * F.col("t.scale")[0] + F.col("t.translate")[0]).otherwise(F.col("_qx"))
    y = F.when(quantised, F.col("_qy") * F.col("t.scale")[1] + F.col("t.translate")[1]).otherwise(F.col("_qy"))
    p = p.select("source", "arc_id", "pos", x.alias("x"), y.alias("y"))
    return p.groupBy("source", "arc_id").agg(F.array_sort(F.collect_list(F.struct("pos", "x", "y"))).alias("_p")).select(
        "source", "arc_id", F.expr("transform(_p, _v -> named_struct('x', _v.x, 'y', _v.y))").alias("pts"))


def geometries(docs: DataFrame) -> DataFrame:
    """source, t, object, geom_no, _g: every geometry of every object, which
    is a collection of geometries or a single one."""
    fields = F.struct(*[F.col(f"_o.{name}") for name in ("type", "id", "properties", "arcs", "coordinates")])
    objs = docs.select("source", F.col("doc.transform").alias("t"), F.explode("doc.objects").alias("object", "_o"))
    members = F.when(F.col("_o.type") == "GeometryCollection", F.col("_o.geometries")).otherwise(F.array(fields))
    return objs.select("source", "t", "object", F.posexplode(members).alias("geom_no", "_g"))


def _feature_id() -> Column:
    return F.coalesce(F.col("_g.id"), F.col("geom_no").cast("string")).alias("feature_id")


def point_features(docs: DataFrame) -> DataFrame:
    """Points and sets of points, which hold their own coordinates, one part per point."""
    g = geometries(docs).where(F.col("_g.type").isin(*_POINTS))
    pts = F.when(F.col("_g.type") == "Point", F.array(F.from_json("_g.coordinates", "array<double>"))).otherwise(
        F.from_json("_g.coordinates", "array<array<double>>"))

    def placed(p: Column, axis: int) -> Column:
        return F.coalesce(p[axis] * F.col("t.scale")[axis] + F.col("t.translate")[axis], p[axis])
    parts = F.transform(pts, lambda p: F.array(F.array(F.struct(placed(p, 0).alias("x"), placed(p, 1).alias("y")))))
    return g.select("source", "object", _feature_id(), F.col("_g.properties").alias("props"),
                    F.struct(F.lit("point").alias("kind"), parts.alias("parts")).alias("geom"))


def geometry_refs(docs: DataFrame) -> DataFrame:
    """One row per arc reference: source, object, geom_no, feature_id, props,
    kind, part, ring, k, ref."""
    g = geometries(docs).where(F.col("_g.type").isin(*_KIND))
    nested = (F.when(F.col("_g.type") == "Polygon", F.array(F.from_json("_g.arcs", "array<array<long>>")))
              .when(F.col("_g.type") == "MultiPolygon", F.from_json("_g.arcs", "array<array<array<long>>>"))
              .when(F.col("_g.type") == "LineString", F.array(F.array(F.from_json("_g.arcs", "array<long>"))))
              .otherwise(F.transform(F.from_json("_g.arcs", "array<array<long>>"), lambda line: F.array(line))))
    kind = F.create_map(*[F.lit(v) for kv in _KIND.items() for v in kv])[F.col("_g.type")]
    g = g.select("source", "object", "geom_no", _feature_id(),
                 F.col("_g.properties").alias("props"), kind.alias("kind"), nested.alias("_parts"))
    r = g.select("source", "object", "geom_no", F.posexplode("_parts").alias("part", "_rings"))
    r = r.select("source", "object", "geom_no", "part", F.posexplode("_rings").alias("ring", "_refs"))
    return r.select("source", "object", "geom_no", "part", "ring", F.posexplode("_refs").alias("k", "ref")), g.drop("_parts")


def read_topojson(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """source, object, feature_id, props, geom: the geometries of every
    topology file under `path`, rebuilt from their arcs."""
    docs = read_topology_files(spark, path, glob).where(F.col("doc.type") == "Topology")
    arcs = decode_arcs(docs)
    refs, feats = geometry_refs(docs)
    refs = refs.withColumn("arc_id", F.when(F.col("ref") >= 0, F.col("ref")).otherwise(-F.col("ref") - 1).cast("int"))
    j = refs.join(arcs, ["source", "arc_id"])
    j = j.select("source", "object", "geom_no", "part", "ring", "k",
                 F.when(F.col("ref") < 0, F.reverse("pts")).otherwise(F.col("pts")).alias("_a"))
    # Consecutive arcs of a ring share an end point; keep it once.
    rings = j.groupBy("source", "object", "geom_no", "part", "ring").agg(
        F.array_sort(F.collect_list(F.struct("k", "_a"))).alias("_arcs"))
    rings = rings.select("source", "object", "geom_no", "part", "ring", F.expr(
        "flatten(transform(_arcs, (_c, _i) -> CASE WHEN _i = 0 THEN _c._a ELSE slice(_c._a, 2, size(_c._a)) END))"
    ).alias("_ring"))
    geoms = rings.groupBy("source", "object", "geom_no").agg(
        F.array_sort(F.collect_list(F.struct("part", "ring", "_ring"))).alias("_rs"))
    parts = F.expr("transform(array_distinct(transform(_rs, _q -> _q.part)), "
                   "_p -> transform(filter(_rs, _q -> _q.part = _p), _q -> _q._ring))")
    geoms = geoms.select("source", "object", "geom_no", parts.alias("_parts"))
    return feats.join(geoms, ["source", "object", "geom_no"]).select(
        "source", "object", "feature_id", "props", F.struct(F.col("kind"), F.col("_parts").alias("parts")).alias("geom")
    ).unionByName(point_features(docs))


def topojson_rejects(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """source, error of every file under `path` that is not a topology, and of
    every geometry of a type that `read_topojson` does not return."""
    docs = read_topology_files(spark, path, glob)
    known = F.coalesce(F.col("_g.type").isin(*_KIND, *_POINTS), F.lit(False))
    others = geometries(docs.where(F.col("doc.type") == "Topology")).where(~known).select("source", F.format_string(
        "geometry %d of %s has the type %s", "geom_no", "object", F.coalesce("_g.type", F.lit("null"))).alias("error"))
    return docs.where(F.col("doc").isNull() | (F.col("doc.type") != "Topology") | F.col("doc.type").isNull()).select(
        "source", F.lit("not a TopoJSON topology").alias("error")).unionByName(others)
