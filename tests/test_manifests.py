from pyspark.sql import functions as F

from zonalake.sources.manifests import normalize_manifests, parse_manifests, validate_manifests

VALID = ('{"name": "n", "title": "t", "description": "d", "category": "c", "coverage": {"spatial": "x"}, '
         '"sources": [{"name": "a", "url": "u", "authority": "g"}], "license": "CC-BY-4.0", "formats": ["csv"], '
         '"coordinate_system": "EPSG:4326", "storage": "repo"}')


def _docs(spark, bodies):
    return spark.createDataFrame([(f"p{i}/metadata.json", b) for i, b in enumerate(bodies)], "path string, body string")


def _rules(spark, body):
    v = validate_manifests(parse_manifests(_docs(spark, [body])))
    return [(r.rule, r.item) for r in v.orderBy("seq").collect()]


def test_parse_reasons(spark):
    bodies = [VALID, "", "  \t\n", "[1]", VALID + " x", '{"a":1,"a":2}', '{"a": NaN}', "﻿" + VALID,
              VALID.replace(", ", ",\r\n"), '{"a": 1}{"b": 2}', '{"a": 1}, "__end__"']
    p = parse_manifests(_docs(spark, bodies)).orderBy("path").collect()
    got = {r.path: r.reason for r in p}
    assert [got[f"p{i}/metadata.json"] for i in range(len(bodies))] == [
        None, "empty", "empty", "not_object", "invalid", "invalid", "invalid", None, None, "invalid", "invalid"]


def test_validation_rules(spark):
    assert _rules(spark, "{}") == [("missing_key", None)] * 10
    assert _rules(spark, "[]") == [("parse", None)]
    assert _rules(spark, VALID.replace('"name": "n"', '"name": null')) == []
    assert _rules(spark, VALID.replace('{"spatial": "x"}', "null")) == [("coverage", None)]
    assert _rules(spark, VALID.replace('[{"name": "a", "url": "u", "authority": "g"}]', "[{}, 3]")) == [
        ("sources", 0), ("sources", 1)]
    assert _rules(spark, VALID.replace('"storage": "repo"', '"storage": {"repo_files": 1}')) == [("storage", None)]
    assert _rules(spark, VALID.replace('"license": "CC-BY-4.0"', '"license": " \\t"')) == [("license", None)]
    assert _rules(spark, VALID.replace('"formats": ["csv"]', '"formats": []')) == [("formats", None)]


def test_storage_modes_and_tags(spark):
    def doc(storage, files="[]"):
        return VALID.replace('"storage": "repo"', f'"storage": {storage}, "files": {files}')
    bodies = [doc('{"repo_files": true, "release_tag": "t"}'), doc('{"repo_files": false, "release_tag": "t"}'),
              doc('{"repo_files": false, "release_tag": ""}'), doc("null"),
              doc('{"repo_files": false, "release_tag": null}', '[{"name": "f", "storage": "release", "release_tag": "ft"}]'),
              doc('"external"')]
    n = normalize_manifests(parse_manifests(_docs(spark, bodies))).orderBy("path").collect()
    assert [r.storage for r in n] == ["both", "release", "repo", "repo", "release", "external"]
    assert [r.release_tag for r in n] == ["t", "t", None, None, "ft", None]
    assert all(r.license_id == "CC-BY-4.0" for r in n)
    assert n[0].dataset_path == "p0"
    assert F is not None
