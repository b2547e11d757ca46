"""Rainfall and vegetation anomaly jobs for drought monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonalake.operators.zones import join_pixel_map
from zonalake.plans.common import clean_product, pixel_map


def seasonal_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Standardised anomaly of each district-month's mean daily rainfall
    against the same calendar month of all years."""
    rain = clean_product(spark, root, "rain_daily").select(
        "px", "py", F.trunc("ts", "month").alias("month"), "value")
    zoned = join_pixel_map(rain, pixel_map(spark, root))
    monthly = zoned.groupBy("zone_uid", "month").agg(F.avg("value").alias("monthly"))
    season = Window.partitionBy("zone_uid", F.month("month"))
    m = monthly.withColumn("norm", F.avg("monthly").over(season)).withColumn(
        "sd", F.stddev_pop("monthly").over(season))
    return m.select("zone_uid", "month", "monthly", "norm", "sd",
                    F.when(F.col("sd") != 0, (F.col("monthly") - F.col("norm")) / F.col("sd")).alias("z"))


# Tolerance of the dry-month test. A calendar month observed in only two
# years has z = -1 or +1 exactly, which floating-point means and deviations
# land on either side of; such months count as reaching the threshold.
Z_TOLERANCE = 1e-9


def drought_watch(spark: SparkSession, root: str, threshold: float = -1.0) -> DataFrame:
    """Dry months, longest run of consecutive dry months and lowest anomaly
    per district and year (a missing month breaks a run). A month is dry
    when z <= threshold, within Z_TOLERANCE."""
    a = seasonal_anomaly(spark, root).withColumn("year", F.year("month").cast("int")).withColumn(
        "_m", F.year("month") * 12 + F.month("month"))
    is_dry = F.col("z") <= threshold + Z_TOLERANCE
    dry = a.where(is_dry)
    island = F.col("_m") - F.row_number().over(Window.partitionBy("zone_uid", "year").orderBy("_m"))
    runs = dry.withColumn("_island", island).groupBy("zone_uid", "year", "_island").agg(F.count("*").alias("_len"))
    longest = runs.groupBy("zone_uid", "year").agg(F.max("_len").cast("int").alias("longest_run"))
    per_year = a.groupBy("zone_uid", "year").agg(
        F.count_if(is_dry).alias("dry_months"), F.min("z").alias("min_z"))
    return per_year.join(longest, ["zone_uid", "year"], "left").select(
        "zone_uid", "year", "dry_months", F.coalesce("longest_run", F.lit(0)).alias("longest_run"), "min_z")
