"""Road network measures per district."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalake.functions import geometry as G
from zonalake.operators.zones import assign_points
from zonalake.plans.common import table, zones_of


def _cells(xmin, ymin, xmax, ymax, cell: float):
    c = repr(cell)
    return F.expr(
        f"flatten(transform(sequence(cast(floor({xmin} / {c}) as int), cast(floor({xmax} / {c}) as int)), _cx -> "
        f"transform(sequence(cast(floor({ymin} / {c}) as int), cast(floor({ymax} / {c}) as int)), _cy -> "
        f"named_struct('cx', _cx, 'cy', _cy))))")


def road_pieces(spark: SparkSession, root: str) -> DataFrame:
    """segment_id, road_class (lower-case), idx and the straight piece
    (ax, ay) -> (bx, by) between consecutive vertices of lines with two or
    more vertices."""
    r = table(spark, root, "road_segments").where(F.size("coords") >= 2)
    p = r.select("segment_id", F.lower("road_class").alias("road_class"),
                 F.posexplode(F.expr("slice(coords, 1, size(coords) - 1)")).alias("idx", "a"), "coords")
    return p.select("segment_id", "road_class", "idx", F.col("a.x").alias("ax"), F.col("a.y").alias("ay"),
                    F.expr("coords[idx + 1].x").alias("bx"), F.expr("coords[idx + 1].y").alias("by"))


def network_length_by_zone(spark: SparkSession, root: str, cell: float = 0.25) -> DataFrame:
    """Kilometres of road per 2011 district and road class.

    Pieces are cut where they cross district borders: pieces and border
    edges meet by an equi-join on the grid cells their boxes cover, the
    crossing positions along each piece are gathered (a short set per
    piece), and each cut piece is measured by haversine and given to the
    district containing its midpoint.
    """
    zones = zones_of(spark, root).select("zone_uid", "geom")
    edges = zones.select(F.explode(F.expr(G.edges_sql("geom"))).alias("e")).select("e.*").distinct()
    edges = edges.select("*", F.explode(_cells("least(x1, x2)", "y1", "greatest(x1, x2)", "y2", cell)).alias("_c"))
    pieces = road_pieces(spark, root)
    pc = pieces.select("*", F.explode(_cells("least(ax, bx)", "least(ay, by)", "greatest(ax, bx)", "greatest(ay, by)",
                                             cell)).alias("_c"))
    # Only border edges whose box meets that of the piece can cross it.
    j = pc.join(edges, "_c").where(
        (F.least("x1", "x2") <= F.greatest("ax", "bx")) & (F.greatest("x1", "x2") >= F.least("ax", "bx"))
        & (F.col("y1") <= F.greatest("ay", "by")) & (F.col("y2") >= F.least("ay", "by")))
    d = (F.col("bx") - F.col("ax")) * (F.col("y2") - F.col("y1")) - (F.col("by") - F.col("ay")) * (F.col("x2") - F.col("x1"))
    t = ((F.col("x1") - F.col("ax")) * (F.col("y2") - F.col("y1")) - (F.col("y1") - F.col("ay")) * (F.col("x2") - F.col("x1"))) / d
    u = ((F.col("x1") - F.col("ax")) * (F.col("by") - F.col("ay")) - (F.col("y1") - F.col("ay")) * (F.col("bx") - F.col("ax"))) / d
    cuts = j.where(d != 0).select("segment_id", "idx", t.alias("t"), u.alias("u")).where(
        (F.col("t") > 0) & (F.col("t") < 1) & (F.col("u") >= 0) & (F.col("u") <= 1)).groupBy("segment_id", "idx").agg(
        F.collect_set("t").alias("ts"))
    withcuts = pieces.join(cuts, ["segment_id", "idx"], "left")
    bounds = F.array_sort(F.array_distinct(F.concat(F.array(F.lit(0.0), F.lit(1.0)),
                                                    F.coalesce("ts", F.array().cast("array<double>")))))
    sub = withcuts.select("segment_id", "road_class", "ax", "ay", "bx", "by", bounds.alias("_b")).select(
        "*", F.explode(F.expr("transform(sequence(0, size(_b) - 2), _j -> named_struct('t0', _b[_j], 't1', _b[_j + 1]))"))
        .alias("_s"))
    sub = sub.select("segment_id", "road_class",
                     (F.col("ax") + F.col("_s.t0") * (F.col("bx") - F.col("ax"))).alias("x0"),
                     (F.col("ay") + F.col("_s.t0") * (F.col("by") - F.col("ay"))).alias("y0"),
                     (F.col("ax") + F.col("_s.t1") * (F.col("bx") - F.col("ax"))).alias("x1"),
                     (F.col("ay") + F.col("_s.t1") * (F.col("by") - F.col("ay"))).alias("y1"))
    sub = sub.select("segment_id", "road_class", F.expr(G.haversine_sql("x0", "y0", "x1", "y1")).alias("km"),
                     ((F.col("x0") + F.col("x1")) / 2).alias("mx"), ((F.col("y0") + F.col("y1")) / 2).alias("my"))
    placed = assign_points(sub, zones, "mx", "my", how="inner")
    per_seg = placed.groupBy("zone_uid", "road_class", "segment_id").agg(F.sum("km").alias("km"))
    return per_seg.groupBy("zone_uid", "road_class").agg(
        F.sum("km").alias("km"), F.count("*").alias("segments")).where(F.col("km") > 0)
