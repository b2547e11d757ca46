"""FeatureCollection files made by hand: every geometry type, and every reason to refuse one."""

import json

import pytest

from zonalake.sources.geojson import read_collections, write_collections_as_layer

RING, HOLE = [[0, 0], [0, 4], [4, 4], [4, 0], [0, 0]], [[1, 1], [2, 1], [2, 2], [1, 1]]


def _feature(kind, coordinates, **more):
    return {"type": "Feature", "geometry": {"type": kind, "coordinates": coordinates}, **more}


def _file(folder, name, features, after=""):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text(json.dumps({"type": "FeatureCollection", "name": "made up", "features": features}, indent=1) + after)


def _shape(geom):
    return geom["kind"], [[[(v["x"], v["y"]) for v in ring] for ring in part] for part in geom["parts"]]


@pytest.mark.parametrize("kind, coordinates, shape", [
    ("Point", [77.123456789012345, 13, 900], ("point", [[[(77.123456789012345, 13)]]])),
    ("MultiPoint", [[1, 2], [3, 4, 5]], ("point", [[[(1, 2)]], [[(3, 4)]]])),
    ("LineString", [[1, 2], [3, 4]], ("line", [[[(1, 2), (3, 4)]]])),
    ("MultiLineString", [[[1, 2], [3, 4]], [[5, 6], [7, 8], [9, 9]]], ("line", [[[(1, 2), (3, 4)]], [[(5, 6), (7, 8), (9, 9)]]])),
    ("Polygon", [RING, HOLE], ("polygon", [[[tuple(v) for v in RING], [tuple(v) for v in HOLE]]])),
    ("MultiPolygon", [[RING, HOLE], [HOLE]], ("polygon", [[[tuple(v) for v in RING], [tuple(v) for v in HOLE]], [[tuple(v) for v in HOLE]]])),
])
def test_geometry_types(spark, tmp_path, kind, coordinates, shape):
    _file(tmp_path / "a", "x.geojson", [_feature(kind, coordinates, id=5, properties={"a": 1.50, "b": None, "c": [1, {"d": 2}], "e": True})])
    row = read_collections(spark, str(tmp_path / "a")).first()
    assert row["reason"] is None and (row["feature_no"], row["id"]) == (1, "5")
    assert _shape(row["geom"]) == shape
    assert row["props"] == {"a": "1.5", "c": '[1,{"d":2}]', "e": "true"} or row["props"]["a"] == "1.50"


def test_refused_features_and_files(spark, tmp_path):
    good = _feature("Point", [1, 2], properties={"Name": "  Clinic\t"}, id="x1")
    bad = [{"type": "Feature", "geometry": None}, {"type": "Feature", "properties": {}}, _feature("GeometryCollection", []),
           _feature("LineString", [[1, 2]]), _feature("Point", [1]), _feature("Point", []), _feature("Polygon", []), _feature("Polygon", [[]]),
           _feature("Point", ["a", 2]), _feature("LineString", [[1, 2], [1, None]]), _feature("Point", [181, 0]), _feature("Polygon", [[[0, 91], [1, 1], [0, 91]]]),
           _feature("Point", [[1, 2]]), _feature("MultiLineString", [[[1, 2], [3, 4]], [[1, 2]]])]
    _file(tmp_path / "a", "mixed.geojson", [good, *bad])
    _file(tmp_path / "a", "tail.geojson", [good], " </html>")
    _file(tmp_path / "a", "twice.geojson", [good], json.dumps({"type": "FeatureCollection", "features": []}))
    _file(tmp_path / "a", "comma.geojson", [good], ',{"last":true}')
    _file(tmp_path / "a", "empty.geojson", [])
    (tmp_path / "a" / "single.geojson").write_text(json.dumps(good))
    (tmp_path / "a" / "cut.geojson").write_text('{"type":"FeatureCollection","features":[{"type":')
    _file(tmp_path / "b", "b.geojson", [_feature("Point", [3, 4], id=7, properties={"ward": "W", "name": "stays out", "n": 3}),
                                        _feature("Point", [3, 4], properties=None)])
    write_collections_as_layer(spark, {"a": str(tmp_path / "a"), "b": str(tmp_path / "b")}, str(tmp_path / "out"), {"b": "ward"})
    layer = sorted(((r["layer"], r["feature_id"], r["name"], r["props"]) for r in spark.read.parquet(f"{tmp_path}/out/layer").collect()), key=str)
    assert layer == [("a", "x1", "Clinic", {"Name": "  Clinic\t"}), ("b", "7", "W", {"name": "stays out", "n": "3"}), ("b", None, None, None)]
    rejects = spark.read.parquet(f"{tmp_path}/out/rejects").collect()
    assert all(r["layer"] == "a" for r in rejects)
    assert sorted((r["feature"], r["reason"]) for r in rejects if r["file"].endswith("mixed.geojson")) == [
        (2, "no_geometry"), (3, "no_geometry"), (4, "unsupported_geometry"), *((i, "bad_coordinates") for i in range(5, 12)),
        (12, "out_of_range"), (13, "out_of_range"), (14, "bad_coordinates"), (15, "bad_coordinates")]
    whole = {r["file"].rsplit("/", 1)[1]: (r["feature"], r["reason"]) for r in rejects if not r["file"].endswith("mixed.geojson")}
    assert whole == {f"{n}.geojson": (None, "not_one_collection") for n in ("tail", "twice", "comma", "single", "cut")}
