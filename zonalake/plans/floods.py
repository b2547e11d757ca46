"""Flood and population jobs: flooded area per district, peaks, people
exposed, dasymetric population and the composite risk index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonalake.functions.grid import LAKE_GRID
from zonalake.operators.panel_regression import two_way_effect
from zonalake.operators.sizing import bounded_broadcast
from zonalake.operators.zones import join_pixel_map
from zonalake.plans.common import clean_product, pixel_map, table, zones_of
from zonalake.plans.history import events_in_named_zones
from zonalake.plans.raster import radiance_panel


def flooded_pixel_years(spark: SparkSession, root: str) -> DataFrame:
    """px, py, year, flooded: a pixel is flooded when its largest valid depth
    that year exceeds 0."""
    depth = clean_product(spark, root, "flood_depth")
    return depth.groupBy("px", "py", "year").agg((F.max("value") > 0).alias("flooded"))


def flood_atlas(spark: SparkSession, root: str) -> DataFrame:
    """Flooded and observed area (km2) per district and year, with peak years."""
    pix = join_pixel_map(flooded_pixel_years(spark, root), pixel_map(spark, root)).withColumn(
        "km2", LAKE_GRID.cell_km2("py"))
    yearly = pix.groupBy("zone_uid", "year").agg(
        F.sum(F.when(F.col("flooded"), F.col("km2")).otherwise(0.0)).alias("flooded_km2"),
        F.sum("km2").alias("observed_km2"),
    )
    peak = Window.partitionBy("zone_uid")
    return yearly.select(
        "zone_uid", "year", "flooded_km2", "observed_km2",
        (F.lit(100.0) * F.col("flooded_km2") / F.col("observed_km2")).alias("flooded_pct"),
        (F.col("flooded_km2") == F.max("flooded_km2").over(peak)).alias("is_peak"),
    )


def peak_extent(spark: SparkSession, root: str) -> DataFrame:
    """Largest flooded area and share per district over all years.

    max(struct(area, -year)) picks the largest area and, among ties, the
    earliest year in one map-side-combined aggregate.
    """
    atlas = flood_atlas(spark, root)
    best = F.max(F.struct(F.col("flooded_km2"), (-F.col("year")).alias("neg_year")))
    return atlas.groupBy("zone_uid").agg(
        best.alias("_b"), F.max("flooded_pct").alias("max_pct")
    ).select("zone_uid", F.col("_b.flooded_km2").alias("max_km2"), "max_pct",
             (-F.col("_b.neg_year")).cast("int").alias("peak_year"))


def dasymetric_allocate(spark: SparkSession, root: str) -> DataFrame:
    """Spread each 2011 district's population over its weighted pixels.

    Zone weight totals are a small aggregate joined back on zone_uid (AQE
    broadcasts it from its measured size), not a window over whole zones.
    """
    w = clean_product(spark, root, "pop_weight").where(F.col("value") >= 0).select("px", "py", F.col("value").alias("w"))
    zoned = join_pixel_map(w, pixel_map(spark, root))
    pops = zones_of(spark, root).where(F.col("population").isNotNull()).select("zone_uid", "population")
    zoned = zoned.join(pops, "zone_uid")
    totals = zoned.groupBy("zone_uid").agg(F.sum("w").alias("_wsum"), F.count("*").alias("_npix"))
    j = zoned.join(totals, "zone_uid")
    people = F.when(F.col("_wsum") > 0, F.col("population") * F.col("w") / F.col("_wsum")).otherwise(
        F.col("population") / F.col("_npix"))
    return j.select("px", "py", "zone_uid", people.alias("people")).withColumn(
        "density", F.col("people") / LAKE_GRID.cell_km2("py"))


def flood_exposure(spark: SparkSession, root: str) -> DataFrame:
    """People living in flooded pixels per district and year."""
    people = dasymetric_allocate(spark, root).select("px", "py", "people")
    floods = join_pixel_map(flooded_pixel_years(spark, root), pixel_map(spark, root))
    j = floods.join(people, ["px", "py"], "left")
    exposed = j.groupBy("zone_uid", "year").agg(
        F.coalesce(F.sum(F.when(F.col("flooded"), F.col("people"))), F.lit(0.0)).alias("exposed"))
    pops = zones_of(spark, root).select("zone_uid", "population")
    return exposed.join(pops, "zone_uid", "left").select(
        "zone_uid", "year", "exposed",
        F.when(F.col("population") > 0, F.col("exposed") / F.col("population")).alias("share"),
    )


def risk_index(spark: SparkSession, root: str) -> DataFrame:
    """Vulnerability x hazard x exposure, divided by the largest product of
    the same unit kind, with a rank within the kind (ties share a rank)."""
    f = table(spark, root, "risk_factors").withColumn(
        "_p", F.col("vulnerability") * F.col("hazard") * F.col("exposure"))
    top = f.groupBy("unit_kind").agg(F.max("_p").alias("_max"))
    j = f.join(bounded_broadcast(top), "unit_kind")
    risk = F.when(F.col("_max") == 0, 0.0).otherwise(F.col("_p") / F.col("_max"))
    j = j.withColumn("risk", risk)
    return j.select(
        "unit_id", "unit_kind", "risk",
        F.rank().over(Window.partitionBy("unit_kind").orderBy(F.col("risk").desc())).cast("int").alias("rank"),
    )


def flood_light_regression(spark: SparkSession, root: str) -> DataFrame:
    """How a district's night lights (the log of the median) change with each
    percent of it that is flooded, net of lasting differences between districts
    and of nationwide years."""
    lights = radiance_panel(spark, root).where(F.abs("log1p_median") < float("inf")).select("zone_uid", "year", "log1p_median")
    panel = lights.join(flood_atlas(spark, root).select("zone_uid", "year", "flooded_pct"), ["zone_uid", "year"])
    return two_way_effect(panel, "log1p_median", "flooded_pct", "zone_uid", "year").withColumnsRenamed({"units": "zones", "periods": "years"})


def rain_before(events: DataFrame, rain: DataFrame, days: int) -> DataFrame:
    """Rain of a zone on the `days` dates before an event, which starts on `start_date`.

    `events` has `event_id`, `zone_uid`, `start_date`; `rain` has `zone_uid`, `date`, `mm`,
    one row per zone and date with rain measured. Events are put into the rain series
    of their zone and look back over it, so no pairs of events and dates are built,
    and events that overlap see all of their dates. Returns `event_id`, `zone_uid`, `observed_days`,
    `mean_mm`, `max_mm` and `usual_mm`, the mean over all dates.
    """
    day = lambda c: F.unix_date(c).alias("day")
    series = rain.select("zone_uid", day("date"), "mm", F.lit(None).cast("bigint").alias("event_id"))
    series = series.unionByName(events.select("zone_uid", day("start_date"), F.lit(None).cast("double").alias("mm"), "event_id"))
    before = Window.partitionBy("zone_uid").orderBy("day").rangeBetween(-days, -1)
    found = series.select("event_id", "zone_uid", F.count("mm").over(before).alias("observed_days"), F.avg("mm").over(before).alias("mean_mm"),
                          F.max("mm").over(before).alias("max_mm"), F.avg("mm").over(Window.partitionBy("zone_uid")).alias("usual_mm"))
    return found.where(F.col("event_id").isNotNull())


def flood_antecedent_rain(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Rain on each district that a flood event names, in the days before it began."""
    events = events_in_named_zones(table(spark, root, "flood_events"), zones_of(spark, root), ["event_id", "start_date"])
    pixels = clean_product(spark, root, "rain_daily").select("px", "py", F.to_date("ts").alias("date"), "value")
    rain = join_pixel_map(pixels, pixel_map(spark, root)).groupBy("zone_uid", "date").agg(F.avg("value").alias("mm"))
    return rain_before(events, rain, days)
