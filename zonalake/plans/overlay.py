"""Boundary-change jobs: area crosswalks between census vintages,
populations moved onto new boundaries, and districts dissolved into states."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalake.functions import geometry as G
from zonalake.operators.overlay import directed_edges_sql, overlay_areas
from zonalake.plans.common import CURRENT_VINTAGE, PREVIOUS_VINTAGE, zones_of
from zonalake.session import materialize


def overlay_weights(spark: SparkSession, root: str) -> DataFrame:
    """Shared planar area of every overlapping (2001, 2011) district pair and
    its share of each side."""
    old = zones_of(spark, root, PREVIOUS_VINTAGE).select("zone_uid", "geom")
    new = zones_of(spark, root, CURRENT_VINTAGE).select("zone_uid", "geom")
    a = overlay_areas(old, new)
    return a.select(F.col("l_uid").alias("old_uid"), F.col("r_uid").alias("new_uid"), "shared_area",
                    (F.col("shared_area") / F.col("l_area")).alias("share_of_old"),
                    (F.col("shared_area") / F.col("r_area")).alias("share_of_new"))


def vintage_adjusted_population(spark: SparkSession, root: str) -> DataFrame:
    """2001 populations moved onto 2011 districts in proportion to shared area."""
    w = overlay_weights(spark, root)
    old = zones_of(spark, root, PREVIOUS_VINTAGE).select(F.col("zone_uid").alias("old_uid"),
                                                         F.coalesce("population", F.lit(0)).alias("_p01"))
    moved = w.join(old, "old_uid").groupBy("new_uid").agg(F.sum(F.col("_p01") * F.col("share_of_old")).alias("pop_2001"))
    new = zones_of(spark, root, CURRENT_VINTAGE).select("zone_uid", F.col("population").alias("pop_2011"))
    j = new.join(moved, new["zone_uid"] == moved["new_uid"], "left")
    p01 = F.coalesce("pop_2001", F.lit(0.0))
    return j.select("zone_uid", p01.alias("pop_2001"), "pop_2011",
                    F.when((p01 != 0) & F.col("pop_2011").isNotNull(), F.col("pop_2011") / p01 - 1).alias("growth"))


def _boundary_edges(zones: DataFrame, by: str) -> DataFrame:
    """Directed boundary edges of the union of each group's polygons: an edge
    met in both directions inside a group (a shared border, or an enclave's
    hole filled by a member) cancels."""
    e = zones.select(by, "zone_uid", F.explode(F.expr(directed_edges_sql("geom"))).alias("e")).select(
        by, "zone_uid", "e.ax", "e.ay", "e.bx", "e.by").where((F.col("ax") != F.col("bx")) | (F.col("ay") != F.col("by")))
    fwd = F.struct("ax", "ay", "bx", "by")
    rev = F.struct(F.col("bx").alias("ax"), F.col("by").alias("ay"), F.col("ax").alias("bx"), F.col("ay").alias("by"))
    key = F.least(fwd, rev)
    counted = e.withColumn("_k", key).withColumn("_fwd", fwd == key)
    both = counted.groupBy(by, "_k").agg(F.count_if("_fwd").alias("_f"), F.count_if(~F.col("_fwd")).alias("_r"))
    cancel = both.where((F.col("_f") > 0) & (F.col("_r") > 0)).select(by, "_k")
    return counted.join(cancel, [by, "_k"], "left_anti").drop("_k", "_fwd")


def _ring_labels(edges: DataFrame, by: str) -> DataFrame:
    """Add `eid`, `nxt`, the edge that follows, and `label`, the smallest edge id of the loop.

    The interior lies left of every edge. Where several edges leave a vertex,
    the first one clockwise from the edge just walked encloses the same
    interior, so areas that only touch in a corner stay apart. Pointer
    doubling takes the minimum over 1, 2, 4, ... edges ahead, so a loop of n
    edges is labelled in about log2(n) rounds of joins, each stored.
    """
    e = edges.select(by, "ax", "ay", "bx", "by").distinct().withColumn("eid", F.xxhash64(by, "ax", "ay", "bx", "by"))
    leaving = e.select(by, F.col("ax").alias("bx"), F.col("ay").alias("by"), F.col("eid").alias("_n"),
                       F.atan2(F.col("by") - F.col("ay"), F.col("bx") - F.col("ax")).alias("_out"))
    back = F.atan2(F.col("ay") - F.col("by"), F.col("ax") - F.col("bx"))
    turn = F.pmod(back - F.col("_out"), F.lit(2 * math.pi))
    e = materialize(e.join(leaving, [by, "bx", "by"], "left").groupBy(by, "ax", "ay", "bx", "by", "eid").agg(
        F.coalesce(F.min_by("_n", F.struct(turn, "_n")), "eid").alias("nxt")))
    cur = e.select("eid", "nxt", F.col("eid").alias("label"))
    changed = True
    while changed:
        ahead = cur.select(F.col("eid").alias("nxt"), F.col("nxt").alias("_nn"), F.col("label").alias("_nl"))
        step = materialize(cur.join(ahead, "nxt").select(
            "eid", F.col("_nn").alias("nxt"), F.least("label", "_nl").alias("label"), (F.col("_nl") < F.col("label")).alias("_changed")))
        changed = step.where("_changed").limit(1).count() > 0
        cur = step.drop("_changed")
    return materialize(e.join(cur.select("eid", "label"), "eid"))


def _union_measures(labelled: DataFrame, by: str) -> DataFrame:
    """`rings` and `area_deg2` of each union. A loop that meets a vertex again
    closes one more ring there, such as a hole that touches the outer ring."""
    loops = labelled.groupBy(by, "label", "ax", "ay").agg(
        F.count("*").alias("_visits"), F.sum(F.col("ax") * F.col("by") - F.col("bx") * F.col("ay")).alias("_area"))
    return loops.groupBy(by).agg((F.countDistinct("label") + F.sum(F.col("_visits") - 1)).cast("int").alias("rings"),
                                 (F.sum("_area") / 2.0).alias("area_deg2"))


def _state_edges(zones: DataFrame) -> DataFrame:
    return _ring_labels(_boundary_edges(zones, "state_code"), "state_code")


def dissolved(zones: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Polygons (`state_code`, `zone_uid`, `geom`) merged per state: members,
    rings of the union and its planar area (the shoelace sum of its boundary)."""
    members = zones.groupBy("state_code").agg(F.count("*").alias("members"))
    labelled = _state_edges(zones) if labelled is None else labelled
    return members.join(_union_measures(labelled, "state_code"), "state_code").select("state_code", "members", "rings", "area_deg2")


def dissolve_layer(spark: SparkSession, root: str) -> DataFrame:
    """2011 districts merged into one polygon per state."""
    return dissolved(zones_of(spark, root, CURRENT_VINTAGE).select("state_code", "zone_uid", "geom"))


def _rings_of_loop(loop: pd.DataFrame) -> pd.DataFrame:
    """Cut one loop of edges into rings that meet no vertex twice. A loop that
    does not close, as overlapping input can leave, gives one open ring."""
    edges = {r.eid: (r.nxt, {"x": r.ax, "y": r.ay}) for r in loop.itertuples()}
    start = at = min(edges)
    path, place, rings, left = [], {}, [], len(edges)
    while left and at in edges:
        at, point = edges[at]
        corner, left = (point["x"], point["y"]), left - 1
        if corner in place:
            ring, path = path[place[corner]:], path[:place[corner]]
            rings.append(ring)
            for p in ring:
                del place[p["x"], p["y"]]
        place[corner] = len(path)
        path.append(point)
        if at == start:
            break
    closed = not left and at == start
    rings = [*rings, path]
    return pd.DataFrame({"state_code": loop["state_code"].iloc[0], "label": int(loop["label"].iloc[0]), "no": range(len(rings)),
                         "ring": [[*ring, ring[0]] for ring in rings], "closed": closed})


def union_polygons(labelled: DataFrame) -> DataFrame:
    """`state_code` and `geom`, the union as polygons with holes, and `open_rings`,
    the number of rings that did not close and are left out."""
    rings = materialize(labelled.groupBy("state_code", "label").applyInPandas(
        _rings_of_loop, "state_code string, label long, no int, ring array<struct<x: double, y: double>>, closed boolean"
    ).withColumn("area", F.expr(G.ring_signed_area_sql("ring"))))
    outer = rings.where("closed AND area > 0").select("state_code", F.struct("label", "no").alias("part"), "area", "ring", F.struct(
        F.lit("polygon").alias("kind"), F.array(F.array("ring")).alias("parts")).alias("geom"))
    holes = rings.where("closed AND area < 0").select("state_code", F.struct("label", "no").alias("hole"), F.col("ring").alias("inner"))
    inside = holes.join(outer, "state_code").where(F.expr(G.contains_sql(
        f"({G.edges_sql('geom')})", "((inner[0].x + inner[1].x) / 2)", "((inner[0].y + inner[1].y) / 2)")))
    placed = inside.groupBy("state_code", "hole").agg(F.min_by(F.struct("part", "inner"), "area").alias("_h")).groupBy(
        "state_code", "_h.part").agg(F.array_sort(F.collect_list("_h.inner")).alias("holes"))
    parts = outer.join(placed, ["state_code", "part"], "left").select("state_code", "part", F.concat(
        F.array("ring"), F.coalesce("holes", F.array().cast("array<array<struct<x: double, y: double>>>"))).alias("rings"))
    geoms = parts.groupBy("state_code").agg(F.array_sort(F.collect_list(F.struct("part", "rings"))).alias("_p")).select(
        "state_code", F.struct(F.lit("polygon").alias("kind"), F.col("_p.rings").alias("parts")).alias("geom"))
    return rings.groupBy("state_code").agg(F.count_if(~F.col("closed")).alias("open_rings")).join(geoms, "state_code", "left")


def write_dissolved_layer(spark: SparkSession, root: str, out: str) -> None:
    """Write the states as polygons with their members, rings and area."""
    zones = zones_of(spark, root, CURRENT_VINTAGE).select("state_code", "zone_uid", "geom")
    labelled = _state_edges(zones)
    dissolved(zones, labelled).join(union_polygons(labelled), "state_code").write.parquet(f"{out}/layer")
