"""Raster jobs: composites, zonal statistics and the district radiance panel.

Every job cleans pixel deliveries first (on-grid rows, newest delivery per
product, pixel and time, no-data as null), then meets zones through the
pixel-to-zone map, so polygons are tested once per grid pixel rather than once
per observation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonalake.functions.grid import LAKE_GRID
from zonalake.operators.pixels import NODATA_FILL, valid_value
from zonalake.operators.sizing import bounded_broadcast, row_partitions
from zonalake.operators.stats import observation_stats, ols_slope, zone_year_stats
from zonalake.operators.zones import join_pixel_map
from zonalake.plans.common import clean_product, pixel_map, table, zones_of

MICROS_PER_DAY = 86_400_000_000


def temporal_composite(spark: SparkSession, root: str, product: str = "ntl_monthly", year: int | None = None) -> DataFrame:
    """One exact median per pixel and calendar year (all, or one) of a product's clean values."""
    clean = clean_product(spark, root, product, year=year)
    return clean.groupBy("px", "py", "year").agg(
        F.median("value").alias("median"), F.count("value").alias("n")
    )


def zonal_stats(spark: SparkSession, root: str, product: str = "ndvi_16day") -> DataFrame:
    """Statistics of all clean values of a product per 2011 district and year."""
    clean = clean_product(spark, root, product).select("px", "py", "year", "value")
    zoned = join_pixel_map(clean, pixel_map(spark, root))
    return observation_stats(zoned, ["zone_uid", "year"]).select(
        "zone_uid", "year", "mean", "median", "min", "max", "std", "n"
    )


def annual_pixel_medians(spark: SparkSession, root: str, product: str = "ntl_monthly", year: int | None = None) -> DataFrame:
    """px, py, year, value: the annual median of each pixel's clean values."""
    return temporal_composite(spark, root, product, year).select("px", "py", "year", F.col("median").alias("value"))


def radiance_panel(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Yearly district night-light panel, of all years or of one.

    Monthly radiance is reduced to an annual median per pixel (a shuffle on
    the pixel), the medians meet the pixel-to-zone map, and the statistics are
    taken per district and year (a shuffle on the zone, after map-side
    partial aggregation).
    """
    annual = annual_pixel_medians(spark, root, "ntl_monthly", year)
    zoned = join_pixel_map(annual, pixel_map(spark, root))
    stats = zone_year_stats(zoned, ["zone_uid", "year"])
    codes = zones_of(spark, root).select("zone_uid", "zone_code")
    return stats.join(bounded_broadcast(codes), "zone_uid").select(
        "zone_uid", "zone_code", "year", "mean", "median", "sum", "min", "max", "std",
        F.col("n").alias("valid_pixel_count"),
        F.log1p("mean").alias("log1p_mean"),
        F.log1p("median").alias("log1p_median"),
    )


def _feature_json(zones: DataFrame, stats: DataFrame, stat_cols: list[str]) -> DataFrame:
    coords = "transform(geom.parts, _p -> transform(_p, _r -> transform(_r, _v -> array(_v.x, _v.y))))"
    geometry = F.expr(
        f"CASE WHEN size(geom.parts) = 1 THEN named_struct('type', 'Polygon', 'coordinates', to_json({coords}[0])) "
        f"ELSE named_struct('type', 'MultiPolygon', 'coordinates', to_json({coords})) END"
    )
    props = F.struct("zone_code", "zone_name", *stat_cols)
    joined = stats.join(zones.select("zone_uid", "zone_name", "geom"), "zone_uid")
    # Coordinates are serialised separately and spliced in as raw JSON so the
    # nested arrays keep their numeric form.
    feature = F.format_string(
        '{"type":"Feature","geometry":{"type":"%s","coordinates":%s},"properties":%s}',
        geometry["type"], geometry["coordinates"], F.to_json(props),
    )
    return joined.select("year", "zone_uid", feature.alias("feature_json"))


PANEL_STATS = ["mean", "median", "sum", "min", "max", "std", "valid_pixel_count", "log1p_mean", "log1p_median"]


def export_features(spark: SparkSession, root: str) -> DataFrame:
    """District polygons with their yearly radiance statistics as GeoJSON features."""
    panel = radiance_panel(spark, root)
    return _feature_json(zones_of(spark, root), panel, PANEL_STATS)


def write_features_by_year(features: DataFrame, out: str) -> None:
    """One folder of GeoJSON lines per year (year=YYYY/part-*.txt)."""
    features.select("year", "feature_json").write.partitionBy("year").text(out)


def write_radiance_panel(spark: SparkSession, root: str, out: str) -> None:
    """Publish the panel as Parquet and its GeoJSON lines, one folder per year."""
    radiance_panel(spark, root).write.parquet(f"{out}/panel")
    panel = spark.read.parquet(f"{out}/panel")
    write_features_by_year(_feature_json(zones_of(spark, root), panel, PANEL_STATS), f"{out}/features")


def approx_radiance_panel(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """District-year radiance medians from approximate percentiles.

    Unlike the exact median this sketch merges in constant memory per group,
    so it also suits groups far larger than a district.
    """
    clean = clean_product(spark, root, "ntl_monthly").select("px", "py", "year", "value")
    zoned = join_pixel_map(clean, pixel_map(spark, root))
    return zoned.groupBy("zone_uid", "year").agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", 0.5, accuracy).alias("median_approx"),
    )


def panel_change(spark: SparkSession, root: str) -> DataFrame:
    """Year-on-year change of district mean radiance and its rank within the state."""
    panel = radiance_panel(spark, root).select("zone_uid", "year", "mean")
    states = zones_of(spark, root).select("zone_uid", "state_code")
    p = panel.join(bounded_broadcast(states), "zone_uid")
    w = Window.partitionBy("zone_uid").orderBy("year")
    p = p.withColumn("_prev_year", F.lag("year").over(w)).withColumn("_prev", F.lag("mean").over(w))
    p = p.withColumn("change", F.when(F.col("_prev_year") == F.col("year") - 1, F.col("mean") - F.col("_prev")))
    r = Window.partitionBy("state_code", "year", F.col("change").isNull()).orderBy(F.col("change").desc())
    return p.withColumn("rank", F.when(F.col("change").isNotNull(), F.rank().over(r)).cast("int")).select(
        "zone_uid", "state_code", "year", "mean", "change", "rank"
    )


def panel_coverage(spark: SparkSession, root: str, first_year: int = 2012, last_year: int = 2024) -> DataFrame:
    """Missing and thin zone-years of the radiance panel.

    The full zone-by-year frame comes from exploding each zone's year range,
    not from a cross join.
    """
    clean = clean_product(spark, root, "ntl_monthly").select("px", "py", "year")
    seen = join_pixel_map(clean.distinct(), pixel_map(spark, root))
    counts = seen.groupBy("zone_uid", "year").agg(F.count("*").alias("pixels"))
    frame = zones_of(spark, root).select(
        "zone_uid", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year")
    )
    full = frame.join(counts, ["zone_uid", "year"], "left").fillna(0, ["pixels"])
    top = full.withColumn("_top", F.max("pixels").over(Window.partitionBy("zone_uid")))
    status = F.when(F.col("pixels") == 0, "missing").when(F.col("pixels") < F.col("_top") / 2.0, "thin")
    return top.select(
        "zone_uid", F.col("year").cast("int"), F.col("pixels").cast("long"),
        F.when(F.col("_top") == 0, 0.0).otherwise(F.col("pixels") / F.col("_top")).alias("share"),
        status.alias("status"),
    ).where(F.col("status").isNotNull())


def hierarchy_rollup(spark: SparkSession, root: str, year: int = 2020) -> DataFrame:
    """Population and radiance at district, state and national level.

    District totals are computed once, then one ROLLUP produces every level;
    the per-capita ratio is recomputed from the sums at each level.
    """
    clean = clean_product(spark, root, "ntl_monthly", year=year).select("px", "py", "value")
    radiance = join_pixel_map(clean, pixel_map(spark, root)).groupBy("zone_uid").agg(F.sum("value").alias("radiance"))
    districts = zones_of(spark, root).select("zone_uid", "state_code", "population").join(radiance, "zone_uid", "left")
    rolled = districts.rollup("state_code", "zone_uid").agg(
        F.sum("population").alias("population"), F.sum("radiance").alias("radiance"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "district").when(F.col("_gid") == 1, "state").otherwise("national")
    unit = F.when(F.col("_gid") == 0, F.col("zone_uid").cast("string")).when(
        F.col("_gid") == 1, F.col("state_code")).otherwise(F.lit("all"))
    return rolled.select(
        level.alias("level"), unit.alias("unit"), F.col("population").cast("long"), "radiance",
        F.when(F.col("population") != 0, F.col("radiance") / F.col("population")).alias("radiance_per_capita"),
    )


def link_by_code(spark: SparkSession, root: str, year: int = 2020) -> DataFrame:
    """Full outer join of 2011 districts to that year's panel by census code."""
    left = zones_of(spark, root).select(F.col("zone_code").alias("_lcode"), "zone_uid")
    right = radiance_panel(spark, root, year).select(
        F.col("zone_code").alias("_rcode"), "mean")
    j = left.join(right, left["_lcode"] == right["_rcode"], "full_outer")
    status = F.when(F.col("_lcode").isNotNull() & F.col("_rcode").isNotNull(), "both").when(
        F.col("_lcode").isNotNull(), "left_only").otherwise("right_only")
    return j.select(F.coalesce("_lcode", "_rcode").alias("zone_code"), "zone_uid", "mean", status.alias("status"))


def ndvi_trend(spark: SparkSession, root: str, min_years: int = 3) -> DataFrame:
    """Least-squares slope of yearly mean NDVI per district (per year)."""
    clean = clean_product(spark, root, "ndvi_16day").select("px", "py", "year", "value")
    yearly = join_pixel_map(clean, pixel_map(spark, root)).groupBy("zone_uid", "year").agg(F.avg("value").alias("mean"))
    return yearly.groupBy("zone_uid").agg(
        F.count("*").alias("years"), ols_slope("year", "mean").alias("slope")
    ).where(F.col("years") >= min_years)


def delivery_audit(spark: SparkSession, root: str, late_days: int = 365) -> DataFrame:
    """Data-quality counts of raster deliveries per product and tile.

    Deliveries are dealt out once by pixel and time, then counted per obs_id,
    per pixel and time, and per tile. These keys are fine-grained, so a metro
    tile with a large share of rows does not land in one task. Nearly every
    delivery is a group of its own, so the number of tasks follows the number
    of rows, which bounds the groups that one task holds.
    """
    obs = table(spark, root, "pixel_obs")
    on_grid = LAKE_GRID.on_grid()
    late = (F.unix_micros("ingested_at") - F.unix_micros("ts")) > F.lit(late_days * MICROS_PER_DAY)
    dealt = obs.select("product", "tile_id", "px", "py", "ts", "obs_id", valid_value("value").alias("valid"), late.alias("late"))
    dealt = dealt.repartition(row_partitions(obs), "product", "tile_id", "px", "py", "ts")
    per_obs = dealt.groupBy("product", "tile_id", "px", "py", "ts", "obs_id").agg(
        F.count("*").alias("n"),
        F.count_if(~F.col("valid")).alias("nodata"),
        F.count_if("late").alias("late"),
    )
    per_key = per_obs.groupBy("product", "tile_id", "px", "py", "ts").agg(
        F.sum("n").alias("n"), F.count("*").alias("ids"),
        F.sum("nodata").alias("nodata"), F.sum("late").alias("late"),
    ).withColumn("on_grid", on_grid)
    return per_key.groupBy("product", "tile_id").agg(
        F.sum("n").cast("long").alias("rows"),
        (F.sum("n") - F.sum("ids")).cast("long").alias("repeats"),
        F.count_if(F.col("on_grid") & (F.col("ids") > 1)).cast("long").alias("corrections"),
        F.sum(F.when(~F.col("on_grid"), F.col("n")).otherwise(0)).cast("long").alias("off_grid"),
        F.sum("nodata").cast("long").alias("nodata"),
        F.sum("late").cast("long").alias("late"),
    )


def observation_latency(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate ingestion-delay percentiles (days) per product and year."""
    obs = table(spark, root, "pixel_obs")
    delay = ((F.unix_micros("ingested_at") - F.unix_micros("ts")) / F.lit(float(MICROS_PER_DAY))).alias("delay")
    d = obs.select("product", F.year("ts").cast("int").alias("year"), delay)
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("product", "year").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "product", "year", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_distinct_pixels(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of distinct pixels observed per tile, product and year."""
    obs = table(spark, root, "pixel_obs").where(LAKE_GRID.on_grid() & valid_value("value"))
    key = F.col("px").cast("long") * F.lit(LAKE_GRID.ny) + F.col("py")
    return obs.groupBy("tile_id", "product", F.year("ts").cast("int").alias("year")).agg(
        F.approx_count_distinct(key, rsd).cast("long").alias("pixels_approx")
    )


__all__ = [
    "NODATA_FILL", "temporal_composite", "zonal_stats", "radiance_panel", "export_features",
    "approx_radiance_panel", "panel_change", "panel_coverage", "hierarchy_rollup", "link_by_code",
    "ndvi_trend", "delivery_audit", "observation_latency", "approx_distinct_pixels",
]
