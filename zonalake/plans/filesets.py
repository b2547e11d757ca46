"""Sets of files that only open together: shapefiles and split archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalake.plans.common import table
from zonalake.sources.listings import latest_listings

# Endings of a shapefile set; .cpg only names the text encoding and may be absent.
SHAPEFILE_NEEDS = ["dbf", "prj", "shp", "shx"]


def incomplete_sets(files: DataFrame) -> DataFrame:
    """Sets that lack a member, from files given as `place`, `location` and `name`.

    A shapefile set is the files of one location with the same stem and an
    ending of the format; a split archive has numbered volumes .7z.001, .7z.002
    and so on, and lacks those below the highest one present. Names are compared
    in lower case. `missing` lists the absent endings in ascending order.
    """
    name = F.lower("name")
    shape, volume = r"(?s)^(.+)\.(shp|shx|dbf|prj|cpg)$", r"(?s)^(.+)\.7z\.(\d{3})$"
    kind = F.when(name.rlike(shape), "shapefile").when(name.rlike(volume), "archive")
    pick = lambda i: F.when(name.rlike(shape), F.regexp_extract(name, shape, i)).otherwise(F.regexp_extract(name, volume, i))
    members = files.where(kind.isNotNull()).select("place", "location", kind.alias("kind"), pick(1).alias("stem"), pick(2).alias("ending"))
    # At most 1000 distinct endings to a set, whatever the number of repeated names.
    sets = members.groupBy("place", "location", "kind", "stem").agg(F.collect_set("ending").alias("present"))
    highest = F.array_max("present").try_cast("int")
    volumes = F.filter(F.transform(F.sequence(F.lit(0), highest), lambda n: F.lpad(n.cast("string"), 3, "0")), lambda v: v > "000")
    needed = F.when(F.col("kind") == "archive", volumes).otherwise(F.array(*map(F.lit, SHAPEFILE_NEEDS)))
    return sets.select("place", "location", "kind", "stem", F.array_sort(F.array_except(needed, "present")).alias("missing")).where(F.size("missing") > 0)


def incomplete_file_sets(spark: SparkSession, root: str) -> DataFrame:
    """Incomplete sets in the folders of the lake and among the assets of its current releases."""
    path = F.col("path")
    folder = F.regexp_extract(path, r"(?s)^(.*)/[^/]*$", 1)
    lake = table(spark, root, "lake_files").select(F.lit("lake").alias("place"), folder.alias("location"), F.substring_index(path, "/", -1).alias("name"))
    assets = latest_listings(table(spark, root, "release_listings"), "source").select(
        F.lit("release").alias("place"), F.col("tag_name").alias("location"), F.explode("assets.name").alias("name"))
    return incomplete_sets(lake.unionByName(assets))
