"""The nearest target of every point on the globe.

Points and targets are put into cubes of the space around a unit sphere, where
neither poles nor the date line need care. Cubes are compared by their
whole-number places, so rounding drops no pair.

Without a limit of distance, the search starts with the one cube that holds
everything and splits cubes round by round. A pair of a point's cube and a
target's cube is kept while the two could be as near as the nearest target cube
surely is, so few pairs per cube remain, and dense places are never compared
whole.

Within a limit, each point meets the targets of the few cubes that its circle
touches. Where targets crowd, a smaller circle in smaller cubes comes first, and
only points that find nothing there go on to larger ones.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonalake.functions import geometry as G
from zonalake.session import stored

# The smallest cubes have a side of 1 / 2^12 of the radius, about 1.6 km.
DEPTH = 12
# Sides shrink by 2^2 in a round.
STEP = 2
AXES = ("cube_x", "cube_y", "cube_z")
# A limited search starts with smaller cubes while the cube of an average target holds more targets.
CROWD = 64


def _with_places(rows: DataFrame, depth: int) -> DataFrame:
    lon, lat = F.radians("x"), F.radians("y")
    place = lambda c: F.floor((c + 1) * (1 << depth)).cast("int")
    return rows.withColumns(dict(zip(AXES, (place(F.cos(lat) * F.cos(lon)), place(F.cos(lat) * F.sin(lon)), place(F.sin(lat))))))


def _cube(level: int) -> Column:
    return F.struct(*[F.shiftright(a, level).alias(a) for a in AXES])


def _cube_number(level: int, shift: tuple[int, int, int] = (0, 0, 0)) -> Column:
    """One number for the cube at a place moved by `shift`, which takes less room in a join than three."""
    x, y, z = (F.shiftright(F.col(a) + d, level).cast("long") for a, d in zip(AXES, shift))
    return (x * (1 << 20) + y) * (1 << 20) + z


def _nearest(found: DataFrame) -> DataFrame:
    """The nearest target of each point among pairs with the places `px_x`, `px_y` and `x`, `y`."""
    km = F.expr(G.haversine_sql("px_x", "px_y", "x", "y"))
    return found.groupBy("point").agg(F.min(F.struct(km.alias("km"), "target")).alias("best")).select("point", "best.target", "best.km")


def _crowd(targets: DataFrame, level: int) -> float:
    """How many targets the cube of an average target holds."""
    sizes = targets.groupBy(_cube_number(level)).count().select(F.col("count").cast("double").alias("n"))
    return sizes.agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0] or 0.0


def _nearest_within(points: DataFrame, targets: DataFrame, within_km: float, depth: int) -> DataFrame:
    """The nearest target of each point that has one within `within_km`. Both sides have their places."""
    # How many places a circle reaches. Cubes are twice as wide, so the corners of the box around a circle lie in all that it touches.
    reach = int(within_km / G.EARTH_RADIUS_KM * (1 << depth)) + 1
    level = (2 * reach - 1).bit_length()
    circles = [(level, reach, within_km)]
    while level - STEP > 1 and _crowd(targets, level) > CROWD:
        level -= STEP
        reach = 1 << level - 1
        circles.insert(0, (level, reach, (reach - 1) / (1 << depth) * G.EARTH_RADIUS_KM))
    nearest = None
    for level, reach, km in circles:
        touched = F.array_distinct(F.array(*[_cube_number(level, corner) for corner in product((-reach, reach), repeat=3)]))
        around = points.select("point", F.col("x").alias("px_x"), F.col("y").alias("px_y"), F.explode(touched).alias("cube"))
        pairs = around.join(targets.select("target", "x", "y", _cube_number(level).alias("cube")), "cube")
        found = _nearest(pairs.where(F.expr(G.haversine_sql("px_x", "px_y", "x", "y")) <= km))
        if km < within_km:
            found = stored(found, "nearest")
            done = found.select(F.col("point").alias("done"))
            points = stored(points.join(done, F.col("point").eqNullSafe(F.col("done")), "left_anti"), "points")
        nearest = found if nearest is None else nearest.unionByName(found)
    return nearest


def nearest_targets(points: DataFrame, targets: DataFrame, within_km: float | None = None, depth: int = DEPTH) -> DataFrame:
    """`point`, `target`, `km`: the nearest target (haversine) of each point, ties to the smaller one.

    `points` has `point`, `x`, `y` (degrees) and `targets` has `target`, `x`, `y`; coordinates are not
    null, and a target may have several places. Points with no target within `within_km` have no row. The
    smallest cubes have a side of 1 / 2^`depth` of the radius: choose more where points and targets crowd together.
    """
    # Of several targets at one spot only the smallest can be the nearest.
    targets = stored(_with_places(targets.groupBy("x", "y").agg(F.min("target").alias("target")), depth), "targets")
    points = _with_places(points.select("point", "x", "y"), depth)
    if within_km is not None:
        return _nearest_within(points, targets, within_km, depth)
    points = stored(points, "points")
    # At this level all places fall into one cube.
    top = -(-(depth + 2) // STEP) * STEP
    pairs = points.select(_cube(top).alias("near")).distinct().withColumn("far", F.col("near"))
    for level in range(top - STEP, -1, -STEP):
        def split(rows: DataFrame, name: str) -> DataFrame:
            return rows.select(_cube(level + STEP).alias(name), _cube(level).alias(f"{name}_part")).distinct()
        pairs = pairs.join(split(points, "near"), "near").join(split(targets, "far"), "far").select(
            F.col("near_part").alias("near"), F.col("far_part").alias("far"))
        apart = [F.abs(F.col(f"near.{a}") - F.col(f"far.{a}")).cast("long") for a in AXES]
        least = sum((F.greatest(d - 1, F.lit(0)) * F.greatest(d - 1, F.lit(0)) for d in apart), F.lit(0))
        most = sum(((d + 1) * (d + 1) for d in apart), F.lit(0))
        sure = F.min(most).over(Window.partitionBy("near"))
        pairs = pairs.select("near", "far", least.alias("least"), sure.alias("sure")).where("least <= sure").select("near", "far")
    points = points.select("point", F.col("x").alias("px_x"), F.col("y").alias("px_y"), _cube(0).alias("near"))
    return _nearest(pairs.join(points, "near").join(targets.select("target", "x", "y", _cube(0).alias("far")), "far"))
