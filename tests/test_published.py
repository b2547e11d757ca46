"""Jobs that publish files: what they write, and that they return the same rows."""

import json

import pytest
from pyspark.sql import functions as F

from zonalake.plans import catalog, overlay, raster
from tests.helpers import make_root


def test_manifest_files(spark, small_root, tmp_path):
    catalog.write_manifests(spark, small_root, f"{tmp_path}/m")
    catalog.write_validation(spark, small_root, f"{tmp_path}/v")
    catalog.write_catalog(spark, small_root, f"{tmp_path}/c")
    bad = spark.read.parquet(f"{tmp_path}/m/rejects")
    assert bad.count() == spark.read.json(f"{tmp_path}/m/summary").first()["bad"] > 0
    assert bad.where("reason IS NULL").count() == 0
    summary = spark.read.json(f"{tmp_path}/v/summary").first()
    failed = spark.read.parquet(f"{tmp_path}/v/violations").select("path").distinct().count()
    assert summary["any_failed"] and summary["checked"] == summary["passed"] + summary["failed"] and summary["failed"] >= failed
    assert spark.read.parquet(f"{tmp_path}/c/quarantine").count() == bad.count()
    listed = spark.read.parquet(f"{tmp_path}/c/catalog").where(F.coalesce(F.size("files"), F.lit(0)) != F.col("file_count"))
    assert listed.count() == 0


def test_files_of_nested_datasets(spark):
    docs = spark.createDataFrame([("a/b/metadata.json",), ("a/b/c/d/metadata.json",), ("a/e/metadata.json",)], "path string")
    paths = ["top.csv", "a/loose.csv", "a/b/metadata.json", "a/b/1.csv", "a/b/c/2.csv", "a/b/c/d/3.csv", "a/b/c/d/x/4.csv", "a/bb/5.csv"]
    root = make_root(spark, {"manifest_docs": docs, "lake_files": spark.createDataFrame([(p, 7) for p in paths], "path string, bytes long")})
    files = catalog.inventory_files(spark, root)
    assert sorted(map(tuple, files.collect())) == [
        ("a/b", "1.csv", 7), ("a/b", "c/2.csv", 7), ("a/b", "c/d/3.csv", 7), ("a/b", "c/d/x/4.csv", 7),
        ("a/b/c/d", "3.csv", 7), ("a/b/c/d", "x/4.csv", 7)]
    # Folders are exploded into their ancestors, each once, and not the files in them.
    plan = files._jdf.queryExecution().optimizedPlan().toString().splitlines()
    below = [plan[i + 1] for i, line in enumerate(plan) if "Generate explode" in line]
    assert below and all("Aggregate [folder" in line for line in below)


def test_radiance_files(spark, small_root, tmp_path):
    raster.write_radiance_panel(spark, small_root, f"{tmp_path}/r")
    panel = spark.read.parquet(f"{tmp_path}/r/panel")
    lines = spark.read.text(f"{tmp_path}/r/features")
    assert {r.year: r["count"] for r in lines.groupBy("year").count().collect()} == {r.year: r["count"] for r in panel.groupBy("year").count().collect()}
    feature = json.loads(lines.first().value)
    assert feature["type"] == "Feature" and "median" in feature["properties"] and feature["geometry"]["coordinates"]


def test_dissolved_layer_file(spark, small_root, tmp_path):
    overlay.write_dissolved_layer(spark, small_root, f"{tmp_path}/s")
    layer = spark.read.parquet(f"{tmp_path}/s/layer")
    assert layer.where("open_rings > 0").count() == 0
    written = F.aggregate("geom.parts", F.lit(0), lambda n, part: n + F.size(part))
    assert layer.where(written != F.col("rings")).count() == 0
