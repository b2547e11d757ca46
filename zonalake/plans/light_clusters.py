"""Districts whose night lights agree with their neighbours', or stand out from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalake.operators.topology import shared_borders
from zonalake.plans.common import zones_of
from zonalake.plans.raster import radiance_panel
from zonalake.session import stored

# Scores this near to the yearly mean are neither bright nor dark.
ZERO = 1e-9


def local_clusters(values: DataFrame, borders: DataFrame) -> DataFrame:
    """Local Moran's I of each value among its neighbours of the same year.

    `values` has `zone_uid`, `year`, `value` (finite); `borders` names each pair of neighbours once, as
    `zone_uid_a`, `zone_uid_b`. Zones without a neighbour observed that year, and years in which
    all values are equal, give no rows.
    """
    year = values.groupBy("year").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("sd"), F.min("value").alias("low"), F.max("value").alias("high"))
    scores = stored(values.join(year.where("low < high"), "year").select("zone_uid", "year", ((F.col("value") - F.col("mean")) / F.col("sd")).alias("z")), "scores")
    links = borders.select(F.explode(F.array(F.struct(F.col("zone_uid_a").alias("zone_uid"), F.col("zone_uid_b").alias("other")),
                                             F.struct(F.col("zone_uid_b").alias("zone_uid"), F.col("zone_uid_a").alias("other")))).alias("link")).select("link.*")
    around = links.join(scores.withColumnRenamed("zone_uid", "other"), "other").groupBy("zone_uid", "year").agg(
        F.count("*").alias("neighbours"), F.avg("z").alias("neighbour_z"))
    z, near = F.col("z"), F.col("neighbour_z")
    cluster = (F.when((F.abs(z) <= ZERO) | (F.abs(near) <= ZERO), None).when((z > 0) & (near > 0), "bright")
               .when((z < 0) & (near < 0), "dark").otherwise("outlier"))
    return scores.join(around, ["zone_uid", "year"]).select(
        "zone_uid", "year", "neighbours", "z", "neighbour_z", (z * near).alias("local_i"), cluster.alias("cluster"))


def light_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Bright and dark clusters of neighbouring districts, and outliers among them, per year."""
    lights = radiance_panel(spark, root).where(F.abs("log1p_median") < float("inf"))
    borders = shared_borders(zones_of(spark, root).select("zone_uid", "geom"), "zone_uid").where("border_deg > 0")
    return local_clusters(lights.select("zone_uid", "year", F.col("log1p_median").alias("value")), borders)
