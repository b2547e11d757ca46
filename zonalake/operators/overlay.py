"""Polygon overlay without a geometry library.

The area of A ∩ B is the line integral of (x dy - y dx) / 2 around its
boundary, which consists of the pieces of A's boundary inside B, the pieces
of B's boundary inside A, and the border the two share with the same
orientation. Rings are oriented first (outer rings counter-clockwise, holes
clockwise, decided by ring position), every edge is split where it crosses
the other polygon's edges or touches its vertices, and each piece counts
when its midpoint lies inside the other polygon. Pieces that run along the
other boundary (shared borders, whole or in part) count once when both run
the same way and not at all when they run opposite ways.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalake.functions import geometry as G
from zonalake.operators.sizing import cpu_partitions


def directed_edges_sql(geom: str = "geom") -> str:
    """array<struct<ax, ay, bx, by>>: ring edges with outer rings turned
    counter-clockwise and holes clockwise."""
    ring_edges = (
        "transform(filter(sequence(0, greatest(size(_r) - 1, 0)), _i -> _i < size(_r) - 1 OR "
        "(_i = size(_r) - 1 AND (_r[0].x != _r[_i].x OR _r[0].y != _r[_i].y))), _i -> "
        "CASE WHEN _flip THEN named_struct('ax', _r[(_i + 1) % size(_r)].x, 'ay', _r[(_i + 1) % size(_r)].y, "
        "'bx', _r[_i].x, 'by', _r[_i].y) "
        "ELSE named_struct('ax', _r[_i].x, 'ay', _r[_i].y, 'bx', _r[(_i + 1) % size(_r)].x, "
        "'by', _r[(_i + 1) % size(_r)].y) END)"
    )
    signed = G.ring_signed_area_sql("_r")
    per_ring = (f"transform(sequence(1, size(_p)), _k -> "
                f"aggregate(array(element_at(_p, _k)), cast(null as array<struct<ax:double,ay:double,bx:double,by:double>>), "
                f"(_n, _r) -> aggregate(array((_k = 1 AND {signed} < 0) OR (_k > 1 AND {signed} > 0)), _n, "
                f"(_m, _flip) -> {ring_edges})))")
    return f"flatten(flatten(transform({geom}.parts, _p -> {per_ring})))"


def _inside_sql(edges_norm: str, x: str, y: str) -> str:
    return G.contains_sql(edges_norm, x, y)


def _boundary_inside_sql(mine: str, theirs: str, theirs_norm: str, count_same: bool,
                         origin: tuple[str, str]) -> str:
    """Integral of (x dy - y dx)/2 over pieces of `mine` inside the other polygon.

    `mine`/`theirs` are directed edge arrays; `theirs_norm` the other's edges
    in the lower-end-first form used by the even-odd test. Each edge is cut
    where the other boundary crosses it and where the other's vertices lie on
    it. A piece that runs along the other boundary (collinear, within a
    relative 1e-9) counts only when both run the same way and `count_same`;
    any other piece counts when its midpoint is inside the other polygon.
    The integral is taken from `origin`, a point near the polygons, so that
    small areas are not lost in the rounding of large coordinates.
    """
    cross = ("(({e}.bx - {e}.ax) * (_o.by - _o.ay) - ({e}.by - {e}.ay) * (_o.bx - _o.ax))")
    t_num = ("((_o.ax - {e}.ax) * (_o.by - _o.ay) - (_o.ay - {e}.ay) * (_o.bx - _o.ax))")
    u_num = ("((_o.ax - {e}.ax) * ({e}.by - {e}.ay) - (_o.ay - {e}.ay) * ({e}.bx - {e}.ax))")
    d = cross.format(e="_de")
    t = f"({t_num.format(e='_de')} / {d})"
    u = f"({u_num.format(e='_de')} / {d})"
    dx, dy = "(_de.bx - _de.ax)", "(_de.by - _de.ay)"
    len2 = f"({dx} * {dx} + {dy} * {dy})"

    def on_line(px: str, py: str) -> str:
        # the point lies on the infinite line of _de (sine of the angle <= 1e-9)
        c = f"({dx} * ({py} - _de.ay) - {dy} * ({px} - _de.ax))"
        r2 = f"(({px} - _de.ax) * ({px} - _de.ax) + ({py} - _de.ay) * ({py} - _de.ay))"
        return f"({c} * {c} <= 1e-18 * {len2} * {r2})"

    def param(px: str, py: str) -> str:
        return f"((({px} - _de.ax) * {dx} + ({py} - _de.ay) * {dy}) / {len2})"

    crossings = f"transform(filter(_nb, _o -> {d} != 0 AND {t} > 0 AND {t} < 1 AND {u} >= 0 AND {u} <= 1), _o -> {t})"
    touching = (f"flatten(transform(_nb, _o -> filter(array({param('_o.ax', '_o.ay')}, {param('_o.bx', '_o.by')}), "
                f"_w -> _w > 0 AND _w < 1 AND {on_line('_de.ax + _w * ' + dx, '_de.ay + _w * ' + dy)})))")
    ts = f"array_sort(array_distinct(concat(array(0D, 1D), {crossings}, {touching})))"
    px = "(_de.ax + {t} * (_de.bx - _de.ax))"
    py = "(_de.ay + {t} * (_de.by - _de.ay))"
    mx = px.format(t="(_ts[_j] + _ts[_j + 1]) / 2D")
    my = py.format(t="(_ts[_j] + _ts[_j + 1]) / 2D")
    # the other edge _o is collinear with _de and the piece's midpoint lies strictly within it
    along = (f"({on_line('_o.ax', '_o.ay')} AND {on_line('_o.bx', '_o.by')} AND "
             f"((({mx}) - _o.ax) * (_o.bx - _o.ax) + (({my}) - _o.ay) * (_o.by - _o.ay)) > 0 AND "
             f"((({mx}) - _o.bx) * (_o.ax - _o.bx) + (({my}) - _o.by) * (_o.ay - _o.by)) > 0)")
    same_way = f"({dx} * (_o.bx - _o.ax) + {dy} * (_o.by - _o.ay) > 0)"
    ox, oy = origin
    term = (f"(({px.format(t='_ts[_j]')} - {ox}) * ({py.format(t='_ts[_j + 1]')} - {oy}) - "
            f"({px.format(t='_ts[_j + 1]')} - {ox}) * ({py.format(t='_ts[_j]')} - {oy})) / 2D")
    shared = term if count_same else "0D"
    piece = (f"CASE WHEN exists(_nb, _o -> {along} AND {same_way}) THEN {shared} "
             f"WHEN exists(_nb, _o -> {along}) THEN 0D "
             f"WHEN {_inside_sql(theirs_norm, mx, my)} THEN {term} ELSE 0D END")
    pieces = (f"aggregate(array({ts}), 0D, (_z, _ts) -> aggregate(sequence(0, size(_ts) - 2), 0D, "
              f"(_sum, _j) -> _sum + {piece}))")
    # Only the other's edges whose boxes meet this edge can cross it, touch
    # it or run along it; they are bound once per edge as _nb.
    near = ("(least(_o.ax, _o.bx) <= greatest(_de.ax, _de.bx) AND greatest(_o.ax, _o.bx) >= least(_de.ax, _de.bx) "
            "AND least(_o.ay, _o.by) <= greatest(_de.ay, _de.by) AND greatest(_o.ay, _o.by) >= least(_de.ay, _de.by))")
    per_edge = f"aggregate(array(filter({theirs}, _o -> {near})), 0D, (_z0, _nb) -> {pieces})"
    return f"aggregate(filter({mine}, _de -> {len2} > 0), 0D, (_s, _de) -> _s + {per_edge})"


def intersection_area_sql(a_dir: str, b_dir: str, a_norm: str, b_norm: str, origin: tuple[str, str]) -> str:
    """Planar area of A ∩ B from directed and normalised edge arrays."""
    return (f"({_boundary_inside_sql(a_dir, b_dir, b_norm, True, origin)} + "
            f"{_boundary_inside_sql(b_dir, a_dir, a_norm, False, origin)})")


def candidate_pairs(left: DataFrame, right: DataFrame, cell: float = 0.5) -> DataFrame:
    """Pairs (left, right) whose bounding boxes overlap, by an equi-join on
    grid cells; each pair is kept in the single cell holding the lower-left
    corner of the boxes' overlap, so no pair repeats."""
    c = repr(cell)

    def cells(df, p):
        return df.select("*", F.explode(F.expr(
            f"flatten(transform(sequence(cast(floor({p}bbox.xmin / {c}) as int), cast(floor({p}bbox.xmax / {c}) as int)), _cx -> "
            f"transform(sequence(cast(floor({p}bbox.ymin / {c}) as int), cast(floor({p}bbox.ymax / {c}) as int)), _cy -> "
            f"named_struct('cx', _cx, 'cy', _cy))))")).alias(f"{p}cell"))
    lc, rc = cells(left, "l_"), cells(right, "r_")
    j = lc.join(rc, (lc["l_cell"] == rc["r_cell"]))
    box = (F.col("l_bbox.xmin") <= F.col("r_bbox.xmax")) & (F.col("r_bbox.xmin") <= F.col("l_bbox.xmax")) \
        & (F.col("l_bbox.ymin") <= F.col("r_bbox.ymax")) & (F.col("r_bbox.ymin") <= F.col("l_bbox.ymax"))
    home = F.expr(f"l_cell.cx = cast(floor(greatest(l_bbox.xmin, r_bbox.xmin) / {c}) as int) AND "
                  f"l_cell.cy = cast(floor(greatest(l_bbox.ymin, r_bbox.ymin) / {c}) as int)")
    return j.where(box & home).drop("l_cell", "r_cell")


def prepare(zones: DataFrame, prefix: str) -> DataFrame:
    """uid, bbox, directed and normalised edges and planar area of polygons."""
    return zones.select(
        F.col("zone_uid").alias(f"{prefix}uid"),
        F.expr(G.bbox_sql("geom")).alias(f"{prefix}bbox"),
        F.expr(directed_edges_sql("geom")).alias(f"{prefix}dir"),
        F.expr(G.edges_sql("geom")).alias(f"{prefix}norm"),
        F.expr(G.planar_area_sql("geom")).alias(f"{prefix}area"),
    )


def overlay_areas(left: DataFrame, right: DataFrame, cell: float = 0.5) -> DataFrame:
    """l_uid, r_uid, shared_area, l_area, r_area for every pair of polygons
    (from two layers) overlapping with positive area.

    Polygons that only touch can get a tiny area from rounded coordinates; it
    is at most the rounding error times the length of the border, which
    depends on the size of the polygons, so small ones lose no overlap.
    """
    pairs = candidate_pairs(prepare(left, "l_"), prepare(right, "r_"), cell)
    # Pair rows are few bytes but much CPU each, and AQE would coalesce them
    # by bytes into a task or two; an explicit count keeps every core busy.
    pairs = pairs.repartition(cpu_partitions(pairs.sparkSession))
    area = F.expr(intersection_area_sql("l_dir", "r_dir", "l_norm", "r_norm", ("l_bbox.xmin", "l_bbox.ymin")))
    noise = F.expr(f"{2.0 ** -50!r} * greatest(abs(l_bbox.xmin), abs(l_bbox.xmax), abs(l_bbox.ymin), abs(l_bbox.ymax)) * least("
                   "l_bbox.xmax - l_bbox.xmin + l_bbox.ymax - l_bbox.ymin, r_bbox.xmax - r_bbox.xmin + r_bbox.ymax - r_bbox.ymin)")
    # Each pair is one row, so the aggregate only fixes where the area is
    # computed: in the spread-out partitions, once. A filter on a plain
    # projection would be copied below the repartition and compute it twice.
    out = pairs.groupBy("l_uid", "r_uid").agg(
        F.sum(area).alias("shared_area"), F.max("l_area").alias("l_area"), F.max("r_area").alias("r_area"), F.max(noise).alias("_noise"))
    return out.where(F.col("shared_area") > F.col("_noise")).drop("_noise")
