"""A small lake made by hand, with the rows that the layer, feature, road and catalog jobs must give for it."""

import json
import math

import pytest

from tests.helpers import ZONE_SCHEMA, make_root, square, zone_row
from zonalake.plans import catalog, network

R = 6371.0088
LINES = "line_id long, path string, line_no int, text string"


def _feature(kind, coordinates, **props):
    return json.dumps({"type": "Feature", "properties": props, "geometry": {"type": kind, "coordinates": coordinates}})


def _building(x, y, size, **props):
    return _feature("Polygon", [[[x, y], [x, y + size], [x + size, y + size], [x + size, y], [x, y]]], **props)


def _km(x0, y0, x1, y1):
    x0, y0, x1, y1 = map(math.radians, (x0, y0, x1, y1))
    return 2 * R * math.asin(math.sqrt(math.sin((y1 - y0) / 2) ** 2 + math.cos(y0) * math.cos(y1) * math.sin((x1 - x0) / 2) ** 2))


def _box_km2(x0, y0, size):
    return R * R * math.radians(size) * (math.sin(math.radians(y0 + size)) - math.sin(math.radians(y0)))


FEATURES = [
    (1, "a/clinic.geojsonl", 1, _feature("Point", [71, 11], name="One", ward="Ward-81")),
    (2, "a/clinic.geojsonl", 2, _feature("Point", [73.2, 11.2], Name="In a hole", ward="wrad-7")),
    (3, "a/clinic.geojsonl", 3, _feature("Point", [71.01, 10.5], NAME="By the road", ward=" 7 ")),
    (4, "b/school.geojsonl", 1, _feature("Point", [72.1, 10.1], ward="A 7")),
    (5, "b/school.geojsonl", 2, _feature("Point", [80, 20])),
    # The first line, delivered again; a broken line, made up for the test.
    (6, "a/clinic.geojsonl", 1, _feature("Point", [71, 11], name="One", ward="Ward-81")),
    (7, "a/clinic.geojsonl", 4, '{"type": "Feature"'),
    (10, "b/houses.geojsonl", 1, _building(70.5, 10.5, 0.1, confidence=0.5)),
    (11, "b/houses.geojsonl", 2, _building(71.5, 11.5, 0.1)),
    # Shares only its edge with the first district.
    (12, "b/houses.geojsonl", 3, _building(72, 10.2, 0.25, confidence=0.9)),
    (13, "b/houses.geojsonl", 4, _building(75, 10, 0.1, confidence=0.9)),
]


@pytest.fixture(scope="module")
def lake(spark):
    zones = [zone_row(1, "1", 2011, [square(70, 10, 2)], "01"), zone_row(2, "2", 2011, [square(72, 10, 2), square(73, 11, 0.5)], "02"),
             zone_row(4, "1", 2001, [square(70, 10, 2)], "01"), zone_row(5, "2", 2001, [square(72, 10, 2)], "03")]
    at = lambda *points: [{"x": float(x), "y": float(y)} for x, y in points]
    roads = [(1, "State", at((71, 10.5), (73, 10.5))), (2, "state", at((70.5, 11), (70.6, 11), (70.7, 11))), (3, "rural", at((70.5, 11))),
             (4, "rural", at((60, 5), (61, 5))), (5, "rural", [])]
    return make_root(spark, {
        "zones": spark.createDataFrame(zones, ZONE_SCHEMA), "feature_lines": spark.createDataFrame(FEATURES, LINES),
        "road_segments": spark.createDataFrame(roads, "segment_id long, road_class string, coords array<struct<x double, y double>>")})


def _rows(df, key=1):
    return {tuple(r)[:key] if key > 1 else r[0]: tuple(r)[key:] for r in df.collect()}


def test_roads_are_cut_at_borders(spark, lake):
    got = _rows(network.network_length_by_zone(spark, lake), 2)
    half = _km(71, 10.5, 72, 10.5)
    assert got == {(1, "state"): (pytest.approx(half + 2 * _km(70.5, 11, 70.6, 11)), 2), (2, "state"): (pytest.approx(half), 1)}


def test_catalog(spark):
    manifests = [("water/a", {"name": "a", "category": "water", "title": "River 100%", "license": "MIT", "formats": ["csv", "kml"], "storage": {"release_tag": "v1"}}),
                 ("water/b", {"name": "b", "category": "water", "description": "old RIVERS"}), ("x/c", {"name": "c", "category": "Water", "title": "River"}),
                 ("x/d", {"name": "d", "title": "lake"}), ("x/e", {"name": "e", "category": "census"})]
    docs = [(f"data/{p}/metadata.json", json.dumps(m)) for p, m in manifests] + [("data/bad/metadata.json", "{"), ("data/list/metadata.json", "[]")]
    root = make_root(spark, {"manifest_docs": spark.createDataFrame(docs, "path string, body string")})
    names = lambda **query: {r["name"] for r in catalog.search_catalog(spark, root, **query).collect()}
    assert names() == {"a", "b", "c"} and names(category="water", query=" River ") == {"a", "b"}
    assert names(query="0%") == {"a"} and names(query="r_v") == set() and names(query=" ") == set("abcde")
    assert _rows(catalog.catalog_facets(spark, root)) == {"all": (5, 0), "census": (1, 2), "water": (2, 5), "": (1, 16), "Water": (1, 17)}
    records = {r["name"]: r for r in catalog.export_catalog_records(spark, root).collect()}
    assert (records["a"]["keywords"], records["a"]["license"], records["a"]["distribution_url"]) == ("csv, kml", "MIT", catalog.RELEASE_PAGE_URL + "v1")
    assert (records["b"]["keywords"], records["b"]["license"], records["b"]["distribution_url"]) == ("", "", None)
