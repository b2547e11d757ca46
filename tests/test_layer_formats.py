"""Layer readers, projections and simplification on small hand-made inputs."""

import json
import math
import os
import struct

import pytest

from zonalake.functions import projection as P
from zonalake.operators import topology
from zonalake.sources.geoparquet import read_geoparquet
from zonalake.sources.geotiff import read_geotiff
from zonalake.sources.kml import read_kml
from zonalake.sources.topojson import read_topojson
from zonalake.functions.grid import Grid

GEOM = "struct<kind: string, parts: array<array<array<struct<x: double, y: double>>>>>"


def _poly(*rings):
    return {"kind": "polygon", "parts": [[[{"x": float(x), "y": float(y)} for x, y in r] for r in rings]]}


def _one_point(spark, crs, x, y):
    df = spark.createDataFrame([("p", crs, {"kind": "point", "parts": [[[{"x": x, "y": y}]]]})],
                               f"id string, crs string, geom {GEOM}")
    return df


def test_lambert_conic_matches_published_example(spark):
    # Worked example of the ellipsoidal Lambert conformal conic (Clarke 1866,
    # parallels 33 and 45 N, origin 23 N 96 W): 35 N 75 W maps to
    # x = 1,894,410.9 m, y = 1,564,649.5 m.
    clarke = P.Crs("ex", P.LAMBERT_CONIC, lon0=-96.0, lat0=23.0, lat1=33.0, lat2=45.0,
                   a=6378206.4, f=1 / 294.978698214)
    crs = P.crs_table(spark, [clarke])
    fwd = P.from_geographic(_one_point(spark, "ex", -75.0, 35.0), crs=crs).first().geom.parts[0][0][0]
    assert fwd.x == pytest.approx(1894410.9, abs=0.5) and fwd.y == pytest.approx(1564649.5, abs=0.5)
    back = P.to_geographic(_one_point(spark, "ex", fwd.x, fwd.y), crs=crs).first().geom.parts[0][0][0]
    assert back.x == pytest.approx(-75.0, abs=1e-10) and back.y == pytest.approx(35.0, abs=1e-10)


def test_web_mercator_and_unknown_crs(spark):
    a = P.WGS84_A
    x, y = a * math.radians(80.0), a * math.log(math.tan(math.pi / 4 + math.radians(24.0) / 2))
    got = P.to_geographic(_one_point(spark, "EPSG:3857", x, y)).first().geom.parts[0][0][0]
    assert got.x == pytest.approx(80.0, abs=1e-10) and got.y == pytest.approx(24.0, abs=1e-10)
    lcc = P.from_geographic(_one_point(spark, "LCC_WGS84", 80.0, 24.0)).first().geom.parts[0][0][0]
    assert lcc.x == pytest.approx(4000000.0, abs=1e-6) and lcc.y == pytest.approx(4000000.0, abs=1e-6)
    assert P.to_geographic(_one_point(spark, "EPSG:9999", 1.0, 2.0)).first().geom is None


def test_simplify_keeps_shared_border_identical(spark):
    # Two squares share a wiggly border x ~ 1 with small bumps; a third ring
    # is an island with no neighbour.
    border = [(1, 0), (1.001, 0.25), (1, 0.5), (1.3, 0.75), (1, 1)]
    left = [(0, 0)] + border + [(0, 1), (0, 0)]
    right = list(reversed(border)) + [(2, 1), (2, 0), (1, 0)]
    island = [(5, 5), (5.0005, 5.5), (5, 6), (6, 6), (6, 5), (5, 5)]
    rows = [(1, _poly(left[::-1])), (2, _poly(right[::-1])), (3, _poly(island))]
    layer = spark.createDataFrame(rows, f"id int, geom {GEOM}")
    out = {r.id: r.geom for r in topology.simplify_layer(layer, "id", 0.01).collect()}

    def pts(g):
        return [(v.x, v.y) for v in g.parts[0][0]]
    a, b = pts(out[1]), pts(out[2])
    shared_a = {p for p in a if p[0] >= 1 and p[0] < 2}
    shared_b = {p for p in b if p[0] <= 1.3 and p[0] >= 1 and p not in {(2, 1), (2, 0)}}
    assert shared_a == shared_b == {(1, 0), (1, 0.5), (1.3, 0.75), (1, 1)}
    assert (1.001, 0.25) not in a and a[0] == a[-1] and b[0] == b[-1]
    assert len(pts(out[3])) >= 4 and (5.0005, 5.5) not in pts(out[3])


def _wkb_polygon_be(rings):
    out = struct.pack(">BII", 0, 3, len(rings))
    for r in rings:
        out += struct.pack(">I", len(r)) + b"".join(struct.pack(">dd", x, y) for x, y in r)
    return out


def test_geoparquet_decodes_wkb_variants(spark, tmp_path):
    sq = [(0, 0), (0, 4), (4, 4), (4, 0), (0, 0)]
    hole = [(1, 1), (2, 1), (2, 2), (1, 1)]
    point_le = struct.pack("<BIdd", 1, 1, 10.0, 20.0)
    line_z = struct.pack("<BII", 1, 1002, 2) + struct.pack("<6d", 0, 0, 9, 1, 1, 9)
    ewkb_srid = struct.pack("<BIIdd", 1, 0x20000001, 4326, 3.0, 4.0)
    multi = struct.pack("<BII", 1, 6, 2) + _wkb_polygon_be([sq]) + _wkb_polygon_be([sq, hole])
    rows = [(1, point_le, (10.0, 20.0, 10.0, 20.0)), (2, line_z, (0.0, 0.0, 1.0, 1.0)),
            (3, ewkb_srid, (3.0, 4.0, 3.0, 4.0)), (4, multi, (0.0, 0.0, 4.0, 4.0)),
            (5, b"\x01\x63", (0.0, 0.0, 0.0, 0.0)), (6, None, (50.0, 50.0, 50.0, 50.0))]
    df = spark.createDataFrame(rows, "id int, geometry binary, bbox struct<xmin: double, ymin: double, "
                                     "xmax: double, ymax: double>")
    df.write.parquet(str(tmp_path / "layer"))
    got = {r.id: r.geom for r in read_geoparquet(spark, str(tmp_path / "layer")).collect()}
    assert got[1].kind == "point" and (got[1].parts[0][0][0].x, got[1].parts[0][0][0].y) == (10.0, 20.0)
    assert got[2].kind == "line" and [(v.x, v.y) for v in got[2].parts[0][0]] == [(0, 0), (1, 1)]
    assert (got[3].parts[0][0][0].x, got[3].parts[0][0][0].y) == (3.0, 4.0)
    assert got[4].kind == "polygon" and len(got[4].parts) == 2 and len(got[4].parts[1]) == 2
    assert [(v.x, v.y) for v in got[4].parts[1][1]] == hole
    assert got[5] is None and got[6] is None
    boxed = read_geoparquet(spark, str(tmp_path / "layer"), bbox=(2.0, 2.0, 5.0, 5.0))
    assert sorted(r.id for r in boxed.collect()) == [3, 4]


def test_kml_placemarks(spark, tmp_path):
    # Made-up placemarks in the two attribute styles KML files use.
    doc = """<?xml version="1.0" encoding="UTF-8"?>
<kml xmlns="http://www.opengis.net/kml/2.2"><Document><Folder>
<Placemark id="a"><name> Ward 1 </name><ExtendedData><Data name="ward"><value>Ward-81</value></Data>
<Data name="ward"><value>other</value></Data></ExtendedData>
<Polygon><outerBoundaryIs><LinearRing><coordinates>0,0,0 0,4,0 4,4,0 4,0,0 0,0,0</coordinates></LinearRing>
</outerBoundaryIs><innerBoundaryIs><LinearRing><coordinates>1,1 2,1 2,2 1,1</coordinates></LinearRing>
</innerBoundaryIs></Polygon></Placemark>
<Placemark><name>B</name><ExtendedData><SchemaData schemaUrl="#s"><SimpleData name="zone">North</SimpleData>
</SchemaData></ExtendedData><MultiGeometry><Polygon><outerBoundaryIs><LinearRing><coordinates>
5,5 5,6 6,6 5,5</coordinates></LinearRing></outerBoundaryIs></Polygon><Polygon><outerBoundaryIs><LinearRing>
<coordinates>7,7 7,8 8,8 7,7</coordinates></LinearRing></outerBoundaryIs></Polygon></MultiGeometry></Placemark>
<Placemark><name>P</name><Point><coordinates>77.5,12.9,900</coordinates></Point></Placemark>
</Folder></Document></kml>"""
    os.makedirs(tmp_path / "city")
    (tmp_path / "city" / "wards.kml").write_text(doc)
    got = {r.name: r for r in read_kml(spark, str(tmp_path)).collect()}
    a = got["Ward 1"]
    assert a.feature_id == "a" and a.props == {"ward": "Ward-81"}
    assert len(a.geom.parts[0]) == 2 and [(v.x, v.y) for v in a.geom.parts[0][1]] == [(1, 1), (2, 1), (2, 2), (1, 1)]
    assert got["B"].props == {"zone": "North"} and len(got["B"].geom.parts) == 2
    p = got["P"].geom
    assert p.kind == "point" and (p.parts[0][0][0].x, p.parts[0][0][0].y) == (77.5, 12.9)


def test_topojson_shared_arcs(spark, tmp_path):
    # Two unit squares sharing the edge x = 1, quantised with step 0.5 and
    # translate (10, 20); arc 0 is the shared edge, walked backwards by B.
    doc = ('{"type":"Topology","transform":{"scale":[0.5,0.5],"translate":[10,20]},'
           '"objects":{"d":{"type":"GeometryCollection","geometries":['
           '{"type":"Polygon","id":"A","properties":{"n":1},"arcs":[[0,1]]},'
           '{"type":"MultiPolygon","properties":{"n":"two"},"arcs":[[[-1,2]]]}]}},'
           '"arcs":[[[2,0],[0,2]],[[2,2],[-2,0],[0,-2],[2,0]],[[2,0],[2,0],[0,2],[-2,0]]]}')
    (tmp_path / "t.topo.json").write_text(doc)
    got = {r.feature_id: r for r in read_topojson(spark, str(tmp_path)).collect()}
    a = [(v.x, v.y) for v in got["A"].geom.parts[0][0]]
    b = [(v.x, v.y) for v in got["1"].geom.parts[0][0]]
    assert a == [(11, 20), (11, 21), (10, 21), (10, 20), (11, 20)]
    assert b == [(11, 21), (11, 20), (12, 20), (12, 21), (11, 21)]
    assert got["A"].props == {"n": "1"} and got["1"].props == {"n": "two"}


def _tiny_tiff(values, x0, y_top, step, nodata):
    """Little-endian, one uncompressed float32 strip, with georeferencing."""
    h, w = len(values), len(values[0])
    data = struct.pack(f"<{w * h}f", *[v for row in values for v in row])
    entries = [(256, 3, 1, struct.pack("<H", w)), (257, 3, 1, struct.pack("<H", h)), (258, 3, 1, struct.pack("<H", 32)),
               (259, 3, 1, struct.pack("<H", 1)), (273, 4, 1, struct.pack("<I", 8)),
               (277, 3, 1, struct.pack("<H", 1)), (278, 3, 1, struct.pack("<H", h)),
               (279, 4, 1, struct.pack("<I", len(data))), (339, 3, 1, struct.pack("<H", 3)),
               (33550, 12, 3, struct.pack("<3d", step, step, 0)),
               (33922, 12, 6, struct.pack("<6d", 0, 0, 0, x0, y_top, 0)),
               (42113, 2, len(nodata) + 1, nodata.encode() + b"\0")]
    ifd_at = 8 + len(data)
    extra_at = ifd_at + 2 + 12 * len(entries) + 4
    table, extra = b"", b""
    for tag, typ, count, raw in entries:
        if len(raw) <= 4:
            table += struct.pack("<HHI", tag, typ, count) + raw.ljust(4, b"\0")
        else:
            table += struct.pack("<HHII", tag, typ, count, extra_at + len(extra))
            extra += raw
    return b"II" + struct.pack("<HI", 42, ifd_at) + data + struct.pack("<H", len(entries)) + table + b"\0" * 4 + extra


def test_geotiff_pixels_on_grid(spark, tmp_path):
    grid = Grid(68.0, 8.0, 0.05, 0.05, 640, 400)
    nan = float("nan")
    tif = _tiny_tiff([[1.5, -9999.0], [nan, 4.0]], 68.0, 8.1, 0.05, "-9999")
    (tmp_path / "a.tif").write_bytes(tif)
    got = sorted((r.px, r.py, r.value) for r in read_geotiff(spark, str(tmp_path), grid).collect())
    assert got == [(0, 1, 1.5), (1, 0, 4.0)]
    boxed = read_geotiff(spark, str(tmp_path), grid, bbox=(68.06, 8.0, 68.2, 8.05))
    assert [(r.px, r.py) for r in boxed.collect()] == [(1, 0)]


def test_bad_files_go_to_rejects(spark, tmp_path):
    from zonalake.sources.geotiff import geotiff_rejects
    from zonalake.sources.kml import kml_rejects
    from zonalake.sources.shapefile import read_shapefiles, shapefile_rejects
    from zonalake.sources.topojson import topojson_rejects
    grid = Grid(68.0, 8.0, 0.05, 0.05, 640, 400)
    # Made-up damaged files: a truncated TIFF, a shapefile whose record runs
    # past the end, a topology that is not JSON and a placemark left open.
    good = _tiny_tiff([[1.0]], 68.0, 8.05, 0.05, "-9999")
    (tmp_path / "ok.tif").write_bytes(good)
    (tmp_path / "cut.tif").write_bytes(good[:12])
    assert [r.value for r in read_geotiff(spark, str(tmp_path), grid).collect()] == [1.0]
    assert [r.path.rsplit("/", 1)[1] for r in geotiff_rejects(spark, str(tmp_path)).collect()] == ["cut.tif"]
    shp = struct.pack(">7i", 9994, 0, 0, 0, 0, 0, 60) + struct.pack("<2i", 1000, 5) + b"\0" * 64
    shp += struct.pack(">ii", 1, 100) + struct.pack("<i", 5) + b"\0" * 10
    (tmp_path / "broken.shp").write_bytes(shp)
    assert read_shapefiles(spark, str(tmp_path)).count() == 0
    assert shapefile_rejects(spark, str(tmp_path)).count() == 1
    (tmp_path / "t.topo.json").write_text('{"type":"Topology", "arcs": [')
    assert topojson_rejects(spark, str(tmp_path), "*.json").count() == 1
    (tmp_path / "w.kml").write_text('<kml><Document><Placemark><name>a</name><Point><coordinates>1,2'
                                    '</coordinates></Point></Placemark><Placemark><name>b</name><Point>'
                                    '</Document></kml>')
    assert [r.name for r in read_kml(spark, str(tmp_path)).collect()] == ["a"]
    assert read_kml(spark, str(tmp_path)).count() == 1
    assert kml_rejects(spark, str(tmp_path)).count() == 1


def test_projection_read_from_wkt(spark):
    # The published Clarke 1866 conic example, described as a .prj would describe it.
    wkt = ('PROJCS["example",GEOGCS["GCS_Clarke_1866",DATUM["D_Clarke_1866",SPHEROID["Clarke_1866",6378206.4,'
           '294.978698214]],PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]],'
           'PROJECTION["Lambert_Conformal_Conic"],PARAMETER["False_Easting",0.0],PARAMETER["False_Northing",0.0],'
           'PARAMETER["Central_Meridian",-96.0],PARAMETER["Standard_Parallel_1",33.0],'
           'PARAMETER["Standard_Parallel_2",45.0],PARAMETER["Latitude_Of_Origin",23.0],UNIT["Meter",1.0]]')
    mercator = ('PROJCS["WGS_1984_Web_Mercator_Auxiliary_Sphere",GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984",'
                'SPHEROID["WGS_1984",6378137.0,298.257223563]]],PROJECTION["Mercator_Auxiliary_Sphere"],'
                'PARAMETER["Central_Meridian",0.0]]')
    a = P.WGS84_A
    rows = [("lcc", wkt, {"kind": "point", "parts": [[[{"x": 1894410.9, "y": 1564649.5}]]]}),
            ("merc", mercator, {"kind": "point", "parts": [[[{"x": a * math.radians(80.0),
                                                               "y": a * math.log(math.tan(math.pi / 4 + math.radians(12.0) / 2))}]]]}),
            ("bad", 'PROJCS["x",PROJECTION["Transverse_Mercator"]]', {"kind": "point", "parts": [[[{"x": 1.0, "y": 2.0}]]]})]
    df = spark.createDataFrame(rows, f"id string, crs_wkt string, geom {GEOM}")
    got = {r.id: r.geom for r in P.to_geographic_wkt(df).collect()}
    v = got["lcc"].parts[0][0][0]
    assert v.x == pytest.approx(-75.0, abs=1e-5) and v.y == pytest.approx(35.0, abs=1e-5)
    v = got["merc"].parts[0][0][0]
    assert v.x == pytest.approx(80.0, abs=1e-10) and v.y == pytest.approx(12.0, abs=1e-10)
    assert got["bad"] is None


def test_topojson_points_and_single_objects(spark, tmp_path):
    from zonalake.sources.topojson import topojson_rejects
    (tmp_path / "a.json").write_text(json.dumps({
        "type": "Topology", "transform": {"scale": [0.5, 0.5], "translate": [10, 20]}, "arcs": [[[0, 0], [2, 2]]],
        "objects": {"stops": {"type": "GeometryCollection", "geometries": [
            {"type": "Point", "id": "p", "coordinates": [2, 4]}, {"type": "MultiPoint", "id": "m", "coordinates": [[0, 0], [2, 2]]},
            {"type": None, "id": "none"}]}, "road": {"type": "LineString", "id": "r", "arcs": [0]}}}))
    got = {r.feature_id: (r.geom.kind, [[(v.x, v.y) for v in ring] for part in r.geom.parts for ring in part])
           for r in read_topojson(spark, str(tmp_path)).collect()}
    assert got == {"p": ("point", [[(11.0, 22.0)]]), "m": ("point", [[(10.0, 20.0)], [(11.0, 21.0)]]),
                   "r": ("line", [[(10.0, 20.0), (11.0, 21.0)]])}
    assert [r.error for r in topojson_rejects(spark, str(tmp_path)).collect()] == ["geometry 2 of stops has the type null"]


def test_short_attribute_file_is_an_error():
    from zonalake.sources.shapefile import _dbf_rows
    field = b"name".ljust(11, b"\0") + b"C" + bytes(4) + bytes([4]) + bytes(15)
    whole = struct.pack("<4xIHH20x", 2, 65, 5) + field + b"\r" + b" ab   cd  "
    assert _dbf_rows(whole, "ascii") == [{"name": "ab"}, {"name": "cd"}]
    with pytest.raises(ValueError, match="record 2 of 2"):
        _dbf_rows(whole[:-3], "ascii")
