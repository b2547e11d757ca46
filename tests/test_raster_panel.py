import re

from pyspark.sql import functions as F
from zonalake.plans import raster


def test_pixel_map_is_a_tiling(spark, data_root):
    from zonalake.plans.common import pixel_map
    m = pixel_map(spark, data_root)
    dup = m.groupBy("px", "py").count().where("count > 1").count()
    assert dup == 0
    # Pixels outside every district may exist at the box edge, but the
    # districts tile the grid box, so nearly all pixels are covered.
    assert m.count() > 0.99 * 640 * 400


def test_panel_plan_has_no_nested_loop_or_python(spark, data_root):
    plan = raster.radiance_panel(spark, data_root)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_temporal_composite_even_count_median(spark):
    # Two months for one pixel: the median is the mean of the two.
    rows = [
        (1, "T0000", "ntl_monthly", 3, 4, "2020-01-01 00:00:00", 1.0, "2020-01-05 00:00:00"),
        (2, "T0000", "ntl_monthly", 3, 4, "2020-02-01 00:00:00", 4.0, "2020-02-05 00:00:00"),
        (3, "T0000", "ntl_monthly", 3, 4, "2020-02-01 00:00:00", 9.0, "2021-02-05 00:00:00"),  # correction
        (4, "T0000", "ntl_monthly", 3, 4, "2020-03-01 00:00:00", float("nan"), "2020-03-05 00:00:00"),
        (5, "T0000", "ntl_monthly", 3, 4, "2020-04-01 00:00:00", -9999.0, "2020-04-05 00:00:00"),
        (6, "T0000", "ntl_monthly", -1, 4, "2020-04-01 00:00:00", 5.0, "2020-04-05 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "obs_id long, tile_id string, product string, px int, py int, ts string, value double, ingested_at string")
    df = df.withColumn("ts", F.to_timestamp("ts")).withColumn("ingested_at", F.to_timestamp("ingested_at"))
    from zonalake.operators.pixels import clean_pixels
    out = clean_pixels(df, "ntl_monthly").groupBy("px", "py").agg(F.median("value").alias("m"), F.count("*").alias("n")).collect()
    assert len(out) == 1 and out[0]["n"] == 2 and out[0]["m"] == 5.0


def test_delivery_audit_deals_rows_out_by_their_number(spark, monkeypatch):
    from tests.helpers import make_root
    from zonalake.operators import sizing
    day = "timestamp'2020-01-01'"
    rows = spark.range(900).selectExpr(
        "id AS obs_id", "'T1' AS tile_id", "'ntl_monthly' AS product", "int(id % 300) AS px", "int(id % 300 - 1) AS py", f"{day} AS ts",
        "IF(id < 3, NULL, IF(id = 3, -9999D, 1D)) AS value", f"IF(id < 5, {day} + INTERVAL 366 DAYS, {day}) AS ingested_at")
    root = make_root(spark, {"pixel_obs": rows.union(rows.where("obs_id < 10"))})
    monkeypatch.setattr(sizing.row_partitions, "__defaults__", (10,))
    audit = raster.delivery_audit(spark, root)
    assert [tuple(r) for r in audit.collect()] == [("ntl_monthly", "T1", 910, 10, 299, 4, 8, 10)]
    plan = audit._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"RepartitionByExpression \[.*\], 91\b", plan)
