"""Polygon overlay, dissolve and population transfer: laws and hand-computed cases."""

import pytest
from pyspark.sql import functions as F

from zonalake.functions import geometry as G
from zonalake.operators.overlay import overlay_areas
from zonalake.plans import floods, overlay

GEOM = "struct<kind: string, parts: array<array<array<struct<x: double, y: double>>>>>"


def _poly(*rings):
    return {"kind": "polygon", "parts": [[[{"x": float(x), "y": float(y)} for x, y in r] for r in rings]]}


def test_overlay_of_hand_made_squares(spark):
    # Clockwise outer rings, as the layers store them; A has a hole.
    a = _poly([(0, 0), (0, 1), (1, 1), (1, 0), (0, 0)], [(0.2, 0.2), (0.4, 0.2), (0.4, 0.4), (0.2, 0.4), (0.2, 0.2)])
    b = _poly([(0.5, 0), (0.5, 1), (1.5, 1), (1.5, 0), (0.5, 0)])
    c = _poly([(0.1, 0.1), (0.1, 0.5), (0.5, 0.5), (0.5, 0.1), (0.1, 0.1)])
    left = spark.createDataFrame([(1, a)], f"zone_uid long, geom {GEOM}")
    right = spark.createDataFrame([(10, b), (11, c)], f"zone_uid long, geom {GEOM}")
    got = {(r.l_uid, r.r_uid): (r.shared_area, r.l_area) for r in overlay_areas(left, right).collect()}
    assert got[(1, 10)][0] == pytest.approx(0.5, abs=1e-12)
    assert got[(1, 11)][0] == pytest.approx(0.16 - 0.04, abs=1e-12)
    assert got[(1, 10)][1] == pytest.approx(0.96, abs=1e-12)


def test_crosswalk_shares_sum_to_one(spark, data_root):
    w = overlay.overlay_weights(spark, data_root)
    old = w.groupBy("old_uid").agg(F.sum("share_of_old").alias("s"))
    new = w.groupBy("new_uid").agg(F.sum("share_of_new").alias("s"))
    assert old.where(F.abs(F.col("s") - 1) > 1e-6).count() == 0
    assert new.where(F.abs(F.col("s") - 1) > 1e-6).count() == 0
    assert w.select("old_uid", "new_uid").distinct().count() == w.count()


def test_dissolve_keeps_area(spark, data_root):
    z = spark.read.parquet(f"{data_root}/zones.parquet").where("vintage = 2011")
    member_area = z.groupBy("state_code").agg(F.sum(F.expr(G.planar_area_sql("geom"))).alias("want"))
    got = overlay.dissolve_layer(spark, data_root).join(member_area, "state_code")
    assert got.count() == member_area.count()
    assert got.where(F.abs(F.col("area_deg2") - F.col("want")) > 1e-9 * F.greatest(F.lit(1.0), F.col("want"))).count() == 0


def test_population_transfer_and_allocation_keep_totals(spark, data_root):
    z = spark.read.parquet(f"{data_root}/zones.parquet")
    old_total = z.where("vintage = 2001").agg(F.sum("population")).first()[0]
    moved = overlay.vintage_adjusted_population(spark, data_root).agg(F.sum("pop_2001")).first()[0]
    assert moved == pytest.approx(old_total, rel=1e-9)
    alloc = floods.dasymetric_allocate(spark, data_root).groupBy("zone_uid").agg(F.sum("people").alias("p"))
    pops = z.where("vintage = 2011").select("zone_uid", "population")
    bad = alloc.join(pops, "zone_uid").where(F.abs(F.col("p") - F.col("population")) > 1e-6 * F.col("population"))
    assert bad.count() == 0


def test_overlay_edge_cases(spark):
    sq = [(0, 0), (0, 2), (2, 2), (2, 0), (0, 0)]
    hole = [(0.5, 0.5), (1.5, 0.5), (1.5, 1.5), (0.5, 1.5), (0.5, 0.5)]
    city = [(0.5, 0.5), (0.5, 1.5), (1.5, 1.5), (1.5, 0.5), (0.5, 0.5)]
    east = [(2, 0), (2, 2), (4, 2), (4, 0), (2, 0)]
    left = spark.createDataFrame([(1, _poly(sq)), (2, _poly(sq, hole))], f"zone_uid long, geom {GEOM}")
    right = spark.createDataFrame([(10, _poly(sq)), (11, _poly(city)), (12, _poly(east))], f"zone_uid long, geom {GEOM}")
    got = {(r.l_uid, r.r_uid): r.shared_area for r in overlay_areas(left, right).collect()}
    assert got[(1, 10)] == pytest.approx(4.0, abs=1e-12)
    assert got[(1, 11)] == pytest.approx(1.0, abs=1e-12)
    assert got[(2, 10)] == pytest.approx(3.0, abs=1e-12)
    assert (2, 11) not in got and (1, 12) not in got and (2, 12) not in got


def test_dissolved_rings_where_corners_touch(spark):
    def squares(state, corners):
        return [(state, i, _poly([(x, y), (x, y + 1), (x + 1, y + 1), (x + 1, y), (x, y)])) for i, (x, y) in enumerate(corners)]
    # b: a hole in the middle whose corner touches the notch in the outer ring.
    notched = [(x, y) for x in range(3) for y in range(3) if (x, y) not in ((1, 1), (2, 2))]
    zones = spark.createDataFrame(squares("a", [(0, 0), (1, 1)]) + squares("b", notched), f"state_code string, zone_uid long, geom {GEOM}")
    labelled = overlay._state_edges(zones)
    got = {r.state_code: tuple(r)[1:] for r in overlay.dissolved(zones, labelled).collect()}
    assert got == {"a": (2, 2, 2.0), "b": (7, 2, 7.0)}
    layer = overlay.union_polygons(labelled).withColumn("area", F.expr(G.planar_area_sql("geom")))
    shapes = {r.state_code: ([len(p) for p in r.geom.parts], r.area, r.open_rings) for r in layer.collect()}
    assert shapes == {"a": ([1, 1], 2.0, 0), "b": ([2], 7.0, 0)}


def test_small_overlaps_are_kept(spark):
    def square(x, y, size):
        return _poly([(x, y), (x, y + size), (x + size, y + size), (x + size, y), (x, y)])
    left = spark.createDataFrame([(1, square(77.5, 13.0, 1e-5))], f"zone_uid long, geom {GEOM}")
    right = spark.createDataFrame([(10, square(77.5 + 9.9e-6, 13.0 + 9.9e-6, 1e-5)), (11, square(77.5 - 1e-5, 13.0, 1e-5))],
                                  f"zone_uid long, geom {GEOM}")
    got = {r.r_uid: r.shared_area for r in overlay_areas(left, right).collect()}
    assert set(got) == {10} and got[10] == pytest.approx(1e-14, rel=1e-3)
