"""Cleaning raster deliveries into one current value per product, pixel and time.

Deliveries repeat rows (same obs_id) and correct earlier ones (same product,
pixel and time, a later ingested_at). The newest delivery wins, ties broken
by the larger obs_id. The winner is picked with `max(struct(...))`, a hash
aggregate that combines map-side, rather than a window that would sort every
row of a key in one task; the key includes the pixel and the time, so a hot
tile spreads over many keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonalake.functions.grid import LAKE_GRID, Grid

# Fill value that marks "no data" in delivered rasters.
NODATA_FILL = -9999.0


def valid_value(col: str = "value") -> Column:
    """True for a usable measurement: not null, not NaN, not the fill value."""
    c = F.col(col)
    return c.isNotNull() & ~F.isnan(c) & (c != F.lit(NODATA_FILL))


def nodata_to_null(col: str = "value") -> Column:
    return F.when(valid_value(col), F.col(col))


def latest_deliveries(obs: DataFrame, keys: list[str]) -> DataFrame:
    """Keep, per key, the row with the latest ingested_at, then largest obs_id."""
    payload = [c for c in obs.columns if c not in keys and c not in ("ingested_at", "obs_id")]
    best = F.max(F.struct("ingested_at", "obs_id", *payload)).alias("_best")
    return obs.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in ("obs_id", "ingested_at", *payload)]
    )


def clean_pixels(pixel_obs: DataFrame, products: list[str] | str | None = None,
                 grid: Grid = LAKE_GRID, keep_nodata: bool = False) -> DataFrame:
    """On-grid, de-duplicated, corrected pixel values.

    Returns product, px, py, ts, value, obs_id, ingested_at with one row per
    (product, px, py, ts). No-data values become null; those rows are dropped
    unless `keep_nodata`.
    """
    df = pixel_obs
    if products is not None:
        wanted = [products] if isinstance(products, str) else list(products)
        df = df.where(F.col("product").isin(wanted))
    df = df.where(grid.on_grid()).select("product", "px", "py", "ts", "value", "obs_id", "ingested_at")
    latest = latest_deliveries(df, ["product", "px", "py", "ts"]).withColumn("value", nodata_to_null("value"))
    if not keep_nodata:
        latest = latest.where(F.col("value").isNotNull())
    return latest


def with_year(df: DataFrame, ts: str = "ts") -> DataFrame:
    return df.withColumn("year", F.year(ts).cast("int"))
