"""Geometry as nested arrays, and the planar and spherical measures on them.

A geometry column is struct<kind, parts: array<array<array<struct<x, y>>>>>:
parts, then rings (the first is the outer ring, later ones are holes), then
vertices. Every builder returns Spark SQL text, so the work stays in the JVM
inside whole-stage code generation; lambdas use names starting with an
underscore so they never shadow a column.

Point-in-polygon is even-odd over all rings: a horizontal ray to +x counts
the edges it crosses. Each edge is stored with its lower end first, so two
neighbours that share an edge compute the very same crossing and a point on
a shared border falls in exactly one of them (half-open rule).
"""

from __future__ import annotations

# Mean Earth radius in kilometres used for spherical measures.
EARTH_RADIUS_KM = 6371.0088


def rings_sql(geom: str = "geom") -> str:
    """All rings of all parts, flattened into one array of vertex arrays."""
    return f"flatten({geom}.parts)"


def _ring_edges(ring: str) -> str:
    # Consecutive vertex pairs; the pair (last, first) closes an open ring and
    # has zero length for a closed one, which no ray crosses.
    n = f"size({ring})"
    a = f"{ring}[_i]"
    b = f"{ring}[(_i + 1) % {n}]"
    return (
        f"transform(filter(sequence(0, greatest({n} - 1, 0)), _i -> _i < {n}), _i -> named_struct("
        f"'x1', CASE WHEN {a}.y <= {b}.y THEN {a}.x ELSE {b}.x END, "
        f"'y1', least({a}.y, {b}.y), "
        f"'x2', CASE WHEN {a}.y <= {b}.y THEN {b}.x ELSE {a}.x END, "
        f"'y2', greatest({a}.y, {b}.y)))"
    )


def edges_sql(geom: str = "geom") -> str:
    """array<struct<x1, y1, x2, y2>> of all ring edges, lower end first."""
    return f"flatten(transform({rings_sql(geom)}, _r -> {_ring_edges('_r')}))"


def xcross_sql(edge: str, y: str) -> str:
    """x where the horizontal line at y meets the (non-horizontal) edge."""
    return f"({edge}.x1 + ({y} - {edge}.y1) * ({edge}.x2 - {edge}.x1) / ({edge}.y2 - {edge}.y1))"


def spans_sql(edge: str, y: str) -> str:
    """True when the half-open edge [y1, y2) spans the line at y."""
    return f"({edge}.y1 <= {y} AND {y} < {edge}.y2)"


def contains_sql(edges: str, x: str, y: str) -> str:
    """Even-odd point-in-polygon over an edge array."""
    return (
        f"aggregate({edges}, false, (_acc, _e) -> _acc != "
        f"(CASE WHEN {spans_sql('_e', y)} THEN {x} < {xcross_sql('_e', y)} ELSE false END))"
    )


def crossings_sql(edges: str, y: str) -> str:
    """Sorted x positions where the line at y crosses the edges.

    A point (x, y) is inside exactly when crossings[2k] <= x < crossings[2k+1]
    for some k, which equals the even-odd count of crossings right of x.
    """
    return f"array_sort(transform(filter({edges}, _e -> {spans_sql('_e', y)}), _e -> {xcross_sql('_e', y)}))"


def bbox_sql(geom: str = "geom") -> str:
    """struct<xmin, ymin, xmax, ymax> over every vertex."""
    verts = f"flatten({rings_sql(geom)})"
    return (
        f"named_struct('xmin', array_min(transform({verts}, _v -> _v.x)), "
        f"'ymin', array_min(transform({verts}, _v -> _v.y)), "
        f"'xmax', array_max(transform({verts}, _v -> _v.x)), "
        f"'ymax', array_max(transform({verts}, _v -> _v.y)))"
    )


def ring_sum_sql(ring: str, term: str) -> str:
    """Sum over a ring's consecutive vertex pairs of `term`, written with
    `{a}` and `{b}` for the two vertices (closing pair included)."""
    n = f"size({ring})"
    a = f"{ring}[_i]"
    b = f"{ring}[(_i + 1) % {n}]"
    return (
        f"aggregate(filter(sequence(0, greatest({n} - 1, 0)), _i -> _i < {n}), 0D, "
        f"(_s, _i) -> _s + ({term.format(a=a, b=b)}))"
    )


def ring_signed_area_sql(ring: str) -> str:
    """Shoelace signed area in squared degrees (negative when clockwise)."""
    return f"({ring_sum_sql(ring, '{a}.x * {b}.y - {b}.x * {a}.y')} / 2D)"


def ring_length_sql(ring: str) -> str:
    """Euclidean length in degrees."""
    return ring_sum_sql(ring, "sqrt(pow({b}.x - {a}.x, 2) + pow({b}.y - {a}.y, 2))")


def haversine_sql(x1: str, y1: str, x2: str, y2: str) -> str:
    """Great-circle distance in km between two lon/lat points."""
    return (
        f"(2D * {EARTH_RADIUS_KM!r} * asin(sqrt(pow(sin(radians({y2} - {y1}) / 2D), 2) + "
        f"cos(radians({y1})) * cos(radians({y2})) * pow(sin(radians({x2} - {x1}) / 2D), 2))))"
    )


def ring_haversine_length_sql(ring: str) -> str:
    return ring_sum_sql(ring, haversine_sql("{a}.x", "{a}.y", "{b}.x", "{b}.y"))


def ring_spherical_area_sql(ring: str) -> str:
    """Unsigned area in km2 of a ring on the sphere.

    Uses the line-integral form sum((lon2 - lon1) * (2 + sin(lat1) + sin(lat2))) * R^2 / 2,
    exact for rings whose edges follow the lon/lat grid and very close for
    the short edges of boundary layers.
    """
    term = "radians({b}.x - {a}.x) * (2D + sin(radians({a}.y)) + sin(radians({b}.y)))"
    return f"abs({ring_sum_sql(ring, term)} * {EARTH_RADIUS_KM!r} * {EARTH_RADIUS_KM!r} / 2D)"


def polygon_measure_sql(geom: str, ring_measure, holes_subtract: bool) -> str:
    """Sum a per-ring measure over every part: outer rings add; later rings
    (holes) subtract when `holes_subtract`, else add. Ring position decides,
    never winding."""
    sign = "-" if holes_subtract else "+"
    return (
        f"aggregate({geom}.parts, 0D, (_t, _p) -> _t + aggregate(sequence(1, greatest(size(_p), 1)), 0D, "
        f"(_u, _k) -> _u + CASE WHEN _k > size(_p) THEN 0D WHEN _k = 1 THEN {ring_measure('element_at(_p, _k)')} "
        f"ELSE {sign}{ring_measure('element_at(_p, _k)')} END))"
    )


def planar_area_sql(geom: str = "geom") -> str:
    """Shoelace area in squared degrees, outer rings minus holes."""
    return polygon_measure_sql(geom, lambda r: f"abs({ring_signed_area_sql(r)})", True)


def spherical_area_sql(geom: str = "geom") -> str:
    """Area in km2 on the sphere, outer rings minus holes."""
    return polygon_measure_sql(geom, ring_spherical_area_sql, True)


def planar_perimeter_sql(geom: str = "geom") -> str:
    return polygon_measure_sql(geom, ring_length_sql, False)


def haversine_perimeter_sql(geom: str = "geom") -> str:
    return polygon_measure_sql(geom, ring_haversine_length_sql, False)


def segments_touch_sql(e1: str, e2: str) -> str:
    """True when two segments (struct x1, y1, x2, y2) share at least one point,
    touching and collinear overlap included."""
    def orient(ax, ay, bx, by, cx, cy):
        return f"signum(({bx} - {ax}) * ({cy} - {ay}) - ({by} - {ay}) * ({cx} - {ax}))"
    a = (f"{e1}.x1", f"{e1}.y1", f"{e1}.x2", f"{e1}.y2")
    c = (f"{e2}.x1", f"{e2}.y1", f"{e2}.x2", f"{e2}.y2")
    o1 = orient(a[0], a[1], a[2], a[3], c[0], c[1])
    o2 = orient(a[0], a[1], a[2], a[3], c[2], c[3])
    o3 = orient(c[0], c[1], c[2], c[3], a[0], a[1])
    o4 = orient(c[0], c[1], c[2], c[3], a[2], a[3])
    boxes = (f"greatest(least({a[0]}, {a[2]}), least({c[0]}, {c[2]})) <= least(greatest({a[0]}, {a[2]}), greatest({c[0]}, {c[2]})) "
             f"AND greatest(least({a[1]}, {a[3]}), least({c[1]}, {c[3]})) <= least(greatest({a[1]}, {a[3]}), greatest({c[1]}, {c[3]}))")
    return f"(({o1}) * ({o2}) <= 0 AND ({o3}) * ({o4}) <= 0 AND {boxes})"


def polygons_share_point_sql(edges_a: str, edges_b: str, first_a: str, first_b: str) -> str:
    """True when two polygons, given as edge arrays and a first vertex each,
    share a point: their boundaries touch or cross, or one lies inside the other."""
    return (f"(exists({edges_a}, _ea -> exists({edges_b}, _eb -> {segments_touch_sql('_ea', '_eb')})) "
            f"OR {contains_sql(edges_b, first_a + '.x', first_a + '.y')} "
            f"OR {contains_sql(edges_a, first_b + '.x', first_b + '.y')})")
