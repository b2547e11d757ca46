"""Assigning pixels and points to zone polygons.

Two joins, both planned as equi-joins so Catalyst never falls back to a
nested-loop join between large inputs:

* `zone_pixel_map` rasterises polygons onto a grid with a scanline: for each
  pixel row a zone spans, the sorted edge crossings give the runs of pixel
  centres inside. Its size is bounded by the number of grid pixels, not by
  the number of observations, so it is built once and joined to any product.
* `assign_points` handles arbitrary points: zones are cut into cells carrying
  only the edges of their latitude band, points join on the cell key, and the
  even-odd test runs on that short edge list.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalake.functions import geometry as G
from zonalake.functions.grid import LAKE_GRID, Grid

# Largest grid, in pixels, whose pixel-to-zone map is broadcast to the join.
# A map row is three ints, so 4M pixels stay under about 100 MB.
BROADCAST_MAX_PIXELS = 4_000_000
# Largest zone-cell index, in rows, sent to every task of a point join.
BROADCAST_MAX_CELLS = 200_000


def zone_edges(zones: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """zone_uid, the edge array and the bounding box of each polygon."""
    cols = ["zone_uid", *(extra or [])]
    return zones.select(
        *cols,
        F.expr(G.edges_sql("geom")).alias("edges"),
        F.expr(G.bbox_sql("geom")).alias("bbox"),
    )


def zone_pixel_map(zones: DataFrame, grid: Grid = LAKE_GRID, partitions: int | None = None) -> DataFrame:
    """(px, py, zone_uid) for every grid pixel whose centre lies in a zone.

    Zones are spread round-robin over `partitions` tasks (default: the
    cluster's parallelism) because a boundary layer is a handful of files.
    Per zone, each pixel row it spans yields the sorted edge crossings; each
    run [c0, c1) then yields a range of candidate columns that a plain
    (code-generated) filter on the exact pixel centre trims.
    """
    spark = zones.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    e = zone_edges(zones.select("zone_uid", "geom").repartition(n))
    rows = e.select(
        "zone_uid", "edges",
        F.explode(F.expr(
            f"sequence(greatest(0, cast(floor((bbox.ymin - {grid.y0!r}) / {grid.dy!r} - 0.5) as int) - 1), "
            f"greatest(0, least({grid.ny - 1}, cast(ceil((bbox.ymax - {grid.y0!r}) / {grid.dy!r} - 0.5) as int) + 1)))"
        )).alias("py"),
    ).withColumn("cy", grid.centre_y("py"))
    # Sorted crossings of this pixel row; runs [c0, c1), [c2, c3), ... are inside.
    runs = rows.select("zone_uid", "py", F.expr(G.crossings_sql("edges", "cy")).alias("xs")).where("size(xs) > 1")
    spans = runs.select(
        "zone_uid", "py",
        F.posexplode("xs").alias("_k", "lo"),
        "xs",
    ).where("_k % 2 = 0").select("zone_uid", "py", "lo", F.expr("xs[_k + 1]").alias("hi"))
    cand = spans.select(
        "zone_uid", "py", "lo", "hi",
        F.explode(F.expr(
            f"sequence(greatest(0, cast(floor((lo - {grid.x0!r}) / {grid.dx!r} - 0.5) as int) - 1), "
            f"least({grid.nx - 1}, greatest(0, cast(ceil((hi - {grid.x0!r}) / {grid.dx!r} - 0.5) as int) + 1)))"
        )).alias("px"),
    ).withColumn("cx", grid.centre_x("px"))
    return cand.where((F.col("lo") <= F.col("cx")) & (F.col("cx") < F.col("hi"))).select(
        F.col("px").cast("int"), F.col("py").cast("int"), "zone_uid"
    )


def join_pixel_map(df: DataFrame, pixel_map: DataFrame, grid: Grid = LAKE_GRID,
                   how: str = "inner") -> DataFrame:
    """Attach zone_uid to rows keyed by (px, py).

    The map holds at most one row per grid pixel (a tiling), so its size is
    known from the grid before running anything: broadcast it when the grid
    is small enough, else shuffle both sides on the pixel key.
    """
    right = F.broadcast(pixel_map) if grid.pixels <= BROADCAST_MAX_PIXELS else pixel_map
    return df.join(right, ["px", "py"], how)


def zone_cells(zones: DataFrame, cell: float) -> DataFrame:
    """Index of (_cell_x, _cell_y) cells covered by each zone's box, each with
    the zone's edges whose y-range meets that cell's latitude band."""
    e = zone_edges(zones)
    c = repr(cell)
    exploded = e.select(
        "zone_uid", "bbox", "edges",
        F.explode(F.expr(f"sequence(cast(floor(bbox.xmin / {c}) as int), cast(floor(bbox.xmax / {c}) as int))")).alias("_cell_x"),
    ).select(
        "zone_uid", "bbox", "edges", "_cell_x",
        F.explode(F.expr(f"sequence(cast(floor(bbox.ymin / {c}) as int), cast(floor(bbox.ymax / {c}) as int))")).alias("_cell_y"),
    )
    return exploded.select(
        F.col("zone_uid").alias("_zone_uid"), "_cell_x", "_cell_y", F.col("bbox").alias("_bbox"),
        F.expr(f"filter(edges, _e -> _e.y2 >= _cell_y * {c} AND _e.y1 <= (_cell_y + 1) * {c})").alias("_edges"),
    )


def assign_points(points: DataFrame, zones: DataFrame, x: str = "x", y: str = "y",
                  cell: float = 0.5, how: str = "left") -> DataFrame:
    """Add zone_uid to each point by even-odd point-in-polygon.

    `how='left'` keeps every point (zone_uid null when outside all zones);
    'inner' keeps only points inside a zone. Zones of one vintage tile the
    plane and the half-open crossing rule gives a point on a shared border to
    exactly one neighbour, so each point matches at most one zone.

    The test is part of the join condition. When the zone-cell index is small
    (counted, it is dimension-sized) it is broadcast and the points are never
    shuffled; otherwise both sides shuffle on the cell key and AQE splits a
    hot cell.
    """
    idx = zone_cells(zones, cell)
    if idx.count() <= BROADCAST_MAX_CELLS:
        idx = F.broadcast(idx)
    px, py = points[x], points[y]
    cond = (
        (F.floor(px / F.lit(cell)).cast("int") == idx["_cell_x"])
        & (F.floor(py / F.lit(cell)).cast("int") == idx["_cell_y"])
        & (px >= idx["_bbox.xmin"]) & (px <= idx["_bbox.xmax"])
        & (py >= idx["_bbox.ymin"]) & (py <= idx["_bbox.ymax"])
        & F.expr(G.contains_sql("_edges", f"`{x}`", f"`{y}`"))
    )
    out = points.join(idx, cond, how)
    return out.drop("_cell_x", "_cell_y", "_bbox", "_edges").withColumnRenamed("_zone_uid", "zone_uid")
