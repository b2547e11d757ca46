"""Small lakes made by hand, with the rows that the district jobs must give for them."""

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import ZONE_SCHEMA, make_root, square
from zonalake.operators.panel_regression import two_way_effect
from zonalake.plans import constant_areas, floods, raster
from zonalake.plans.filesets import incomplete_file_sets
from zonalake.sources.statistics import load_statistics


def test_incomplete_file_sets(spark):
    at = dt.datetime(2024, 1, 1)
    lake = ["a/roads.shp", "a/ROADS.SHX", "a/Roads.dbf", "a/roads.prj", "b/roads.shp", "b/roads.shp", "b/roads.cpg", "only.cpg", "a/x.7z.002", "a/x.7z.004",
            "a/x.7z.004", "a/whole.7z.001", "a/whole.7z.002", "a/plain.7z", "a/late.7z.0001", "c/A/y.7z.002", "c/a/y.7z.001", "readme"]
    files = spark.createDataFrame([(p, 0, at) for p in lake], "path string, bytes long, modified_at timestamp")
    assets = "listing_id long, host string, fetched_at timestamp, tag_name string, assets array<struct<name string, url string, size long, id long>>"
    listed = lambda *names: [(n, "u", 1, 1) for n in names]
    listings = spark.createDataFrame([
        (1, "source", at, "v1", listed("z.7z.002")), (2, "source", at, "v1", listed("z.7z.001", "Z.7z.003", "s.dbf")),
        (3, "mirror", at, "v2", listed("z.7z.002")), (4, "source", at, None, listed("z.7z.002")), (5, "source", at, "v3", [])], assets)
    got = incomplete_file_sets(spark, make_root(spark, {"lake_files": files, "release_listings": listings})).collect()
    assert sorted(map(tuple, got)) == [
        ("lake", "", "shapefile", "only", ["dbf", "prj", "shp", "shx"]), ("lake", "a", "archive", "x", ["001", "003"]),
        ("lake", "b", "shapefile", "roads", ["dbf", "prj", "shx"]), ("lake", "c/A", "archive", "y", ["001"]),
        ("release", "v1", "archive", "z", ["002"]), ("release", "v1", "shapefile", "s", ["prj", "shp", "shx"])]


def test_statistics_files(spark, tmp_path):
    for name in ("made", "renamed", "risk"):
        (tmp_path / name).mkdir()
    (tmp_path / "made" / "a.csv").write_text('state_ut,decade,year,old_districts,new_district,\nGoa,1971-1981,1974.0,"A, ""B""\r\nand C",  New \t,\n,,,,,\n'
                                             'Goa,1971-1981,1974.0,"A, ""B""\r\nand C",  New \t,\n', newline="")
    (tmp_path / "made" / "b.csv").write_text("state_ut,decade,year,old_districts,new_district,\nGOA,1971 to 81,soon,,X,\n")
    (tmp_path / "renamed" / "a.csv").write_text("new_name,old_name,change_type,decade,state_ut,unnamed_5\nNew,Old,Rename,1961-1971,Goa,\n,,,,,dropped\n")
    (tmp_path / "risk" / "a.json").write_text(json.dumps([{"unit_id": 7, "unit_kind": "state", "hazard": 0.1 + 0.2}, {"exposure": 1}, {}], indent=1))
    got = load_statistics(spark, {"made": str(tmp_path / "made"), "renamed": str(tmp_path / "renamed")}, {"risk": str(tmp_path / "risk")})
    known = [{k: v for k, v in r.asDict().items() if v is not None} for r in got.collect()]
    new = {"source": "made", "state_ut": "Goa", "decade_from": 1971, "decade_to": 1981, "year": 1974, "old_districts": 'A, "B"\r\nand C', "new_district": "New"}
    assert sorted(known, key=str) == sorted([
        new, new, {"source": "made", "state_ut": "GOA", "new_district": "X"},
        {"source": "renamed", "state_ut": "Goa", "decade_from": 1961, "decade_to": 1971, "change_type": "Rename", "old_name": "Old", "new_name": "New"},
        {"source": "risk", "unit_id": 7, "unit_kind": "state", "hazard": 0.1 + 0.2}, {"source": "risk", "exposure": 1.0}], key=str)


def test_constant_units(spark):
    """Old zones: two squares and one that was lost. New ones: the first square cut in two,
    a sliver of the second moved, a new zone that nothing overlaps."""
    zones = lambda rows: spark.createDataFrame([(i, {"kind": "polygon", "parts": [r]}) for i, r in rows], "zone_uid long, " + ZONE_SCHEMA.split("population long, ")[1].split(", props")[0])

    def box(x0, y0, x1, y1):
        return [[{"x": float(x), "y": float(y)} for x, y in ((x0, y0), (x0, y1), (x1, y1), (x1, y0), (x0, y0))]]
    old = zones([(1, box(0, 0, 2, 2)), (2, box(2, 0, 4, 2)), (3, box(8, 8, 9, 9))])
    new = zones([(11, box(0, 0, 1, 2)), (12, box(1, 0, 2.0005, 2)), (13, box(2.0005, 0, 4, 2)), (14, box(5, 5, 6, 6))])
    got = {tuple(r) for r in constant_areas.constant_units(old, new).collect()}
    assert got == {(1, False, 11), (11, True, 11), (12, True, 11), (2, False, 13), (13, True, 13), (14, True, 14)}
    merged = {tuple(r) for r in constant_areas.constant_units(old, new, least_share=0.0001).collect()}
    assert merged == {(1, False, 11), (2, False, 11), (11, True, 11), (12, True, 11), (13, True, 11), (14, True, 14)}


def test_constant_area_panel(spark, small_root):
    """Every current district lies in one unit, and units hold all annual pixel values."""
    panel = constant_areas.constant_area_panel(spark, small_root).toPandas()
    districts = raster.radiance_panel(spark, small_root).toPandas()
    assert not panel.duplicated(["unit_id", "year"]).any()
    assert panel["pixels"].sum() == districts["valid_pixel_count"].sum()
    assert panel["light_sum"].sum() == pytest.approx(districts["sum"].sum())
    zones = spark.read.parquet(f"{small_root}/zones.parquet")
    old, new = (zones.where(F.col("vintage") == v).select("zone_uid", "geom") for v in (2001, 2011))
    units = constant_areas.constant_units(old, new).where("current")
    assert units.count() == units.select("zone_uid").distinct().count() == new.count()


def _dense(rows):
    """The same regression with a column for every constant."""
    units, periods = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    design = np.array([[r[2], *(r[0] == u for u in units), *(r[1] == p for p in periods)] for r in rows], float)
    y = np.array([r[3] for r in rows])
    fit = np.linalg.lstsq(design, y, rcond=None)[0]
    freedom = len(rows) - np.linalg.matrix_rank(design)
    variance = ((y - design @ fit) ** 2).sum() / freedom * np.linalg.pinv(design.T @ design)[0, 0]
    return fit[0], np.sqrt(variance)


def _effect(spark, rows):
    return tuple(two_way_effect(spark.createDataFrame(rows, "zone long, year int, x double, y double"), "y", "x", "zone", "year").first())


def test_two_way_effect(spark):
    random = np.random.default_rng(2)
    rows = [(z, t, float(random.random() * 50), float(random.standard_normal())) for z in range(12) for t in range(2012, 2018) if random.random() < 0.6]
    apart = [(100 + z, 2030 + t, float(random.random()), float(random.random())) for z in range(3) for t in range(2)]  # shares no year with the rest
    for panel in (rows, rows + apart):
        effect, error, n, zones, years = _effect(spark, panel)
        assert (effect, error) == pytest.approx(_dense(panel), rel=1e-9)
        assert (n, zones, years) == (len(panel), len({r[0] for r in panel}), len({r[1] for r in panel}))
    effect, error = _effect(spark, rows)[:2]
    shifted = [(z, t, x, y + 7 * (z == 3) - 5 * (t == 2014)) for z, t, x, y in rows]
    assert _effect(spark, shifted)[:2] == pytest.approx((effect, error))
    assert _effect(spark, [*rows, (50, 2013, 99.0, 99.0)])[:2] == pytest.approx((effect, error))


def test_effect_that_cannot_be_told(spark):
    explained = [(z, t, 3.0 * z + 0.1 * t, float(z * t)) for z in range(4) for t in range(2012, 2016)]
    assert _effect(spark, explained) == (None, None, 16, 4, 4)
    assert _effect(spark, [(1, 1, 0.0, 1.0), (1, 2, 1.0, 2.0), (2, 1, 0.0, 0.0), (2, 2, 3.0, 5.0)]) == (pytest.approx(2.0), None, 4, 2, 2)
    assert _effect(spark, []) == (None, None, 0, 0, 0)


def test_rain_before(spark):
    day = lambda n: dt.date(2020, 1, 1) + dt.timedelta(n)
    rain = [(1, day(0), 10.0), (1, day(1), 0.0), (1, day(29), 5.0), (1, day(30), 100.0), (1, day(31), 2.0), (2, day(5), 8.0)]
    events = [(7, 1, day(30)), (8, 1, day(31)), (9, 1, day(31)), (7, 2, day(30)), (5, 2, day(5)), (5, 3, day(5))]
    got = floods.rain_before(spark.createDataFrame(events, "event_id long, zone_uid long, start_date date"),
                             spark.createDataFrame(rain, "zone_uid long, date date, mm double"), 30)
    usual = pytest.approx(117 / 5)
    assert sorted(map(tuple, got.collect())) == [
        (5, 2, 0, None, None, 8.0), (5, 3, 0, None, None, None), (7, 1, 3, 5.0, 10.0, usual), (7, 2, 1, 8.0, 8.0, 8.0),
        (8, 1, 3, 35.0, 100.0, usual), (9, 1, 3, 35.0, 100.0, usual)]
