"""Shared-border topology of a polygon layer, and simplification that keeps
shared borders identical.

Neighbouring polygons store their common border twice, once in each ring.
Cutting every ring at its junctions (vertices where three or more borders
meet, found by grouping all ring vertices by position) turns the layer into
arcs: each border between two junctions appears in both rings with the same
vertices, possibly in opposite order. Writing every arc in a canonical
direction makes both copies equal, so any deterministic per-arc operation,
such as Douglas-Peucker simplification, gives both neighbours exactly the
same new border, with no shuffle by arc.

Rings that meet no other border (islands, holes filled by one polygon) get
their lowest vertex as a junction, which both copies of a shared hole agree
on.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, IntegerType

from zonalake.functions import geometry as G

_RING_KEYS = ["part", "ring"]


def ring_vertices(layer: DataFrame, key: str, by: list[str] | None = None, geom: str = "geom") -> DataFrame:
    """One row per vertex of every open ring (closing copy dropped):
    by..., key, part, ring, n, pos, x, y and the neighbouring vertices."""
    by = by or []
    parts = layer.select(*by, key, F.posexplode(f"{geom}.parts").alias("part", "_rings"))
    rings = parts.select(*by, key, "part", F.posexplode("_rings").alias("ring", "_v0"))
    rings = rings.select(*by, key, "part", "ring", F.expr(
        "CASE WHEN size(_v0) > 1 AND _v0[0] = _v0[size(_v0) - 1] THEN slice(_v0, 1, size(_v0) - 1) ELSE _v0 END"
    ).alias("_v")).where(F.size("_v") > 0)
    verts = rings.select(*by, key, "part", "ring", F.size("_v").alias("n"), F.inline(F.expr(
        "transform(_v, (_p, _i) -> named_struct('pos', _i, 'x', _p.x, 'y', _p.y, "
        "'prev', _v[(_i - 1 + size(_v)) % size(_v)], 'next', _v[(_i + 1) % size(_v)]))")))
    return verts


def junction_flags(verts: DataFrame, by: list[str]) -> DataFrame:
    """by..., x, y, junction: a vertex is a junction when its incident edges
    lead to more than two distinct neighbours over all rings."""
    nb = verts.select(*by, "x", "y", F.explode(F.array("prev", "next")).alias("_nb"))
    return nb.groupBy(*by, "x", "y").agg((F.count_distinct("_nb.x", "_nb.y") > 2).alias("junction"))


def ring_arcs(layer: DataFrame, key: str, by: list[str] | None = None, geom: str = "geom") -> DataFrame:
    """The layer cut into arcs: one row per (key, part, ring, arc_no) with the
    arc's vertices in canonical direction (`verts`) and whether the ring runs
    it backwards (`reversed`). Consecutive arcs of a ring share an end."""
    by = by or []
    verts = ring_vertices(layer, key, by, geom)
    flags = junction_flags(verts, by)
    v = verts.join(flags, [*by, "x", "y"])
    ring = Window.partitionBy(*by, key, *_RING_KEYS)
    lowest = F.min(F.struct("x", "y", "pos")).over(ring)
    v = v.withColumn("_any", F.max(F.col("junction").cast("int")).over(ring))
    v = v.withColumn("junction", F.col("junction") | ((F.col("_any") == 0) & (lowest["pos"] == F.col("pos"))))
    v = v.withColumn("_j0", F.min(F.when(F.col("junction"), F.col("pos"))).over(ring))
    v = v.withColumn("_s", F.pmod(F.col("pos") - F.col("_j0"), F.col("n")))
    v = v.withColumn("_arcs", F.sum(F.col("junction").cast("int")).over(ring))
    v = v.withColumn("arc_no", F.sum(F.col("junction").cast("int")).over(
        ring.orderBy("_s").rowsBetween(Window.unboundedPreceding, 0)))
    # A junction both starts its arc and ends the previous one; the first
    # junction also closes the ring as the end of the last arc.
    ends = F.when(F.col("junction") & (F.col("_s") == 0), F.array(
        F.struct(F.col("arc_no"), F.col("_s").alias("o")), F.struct(F.col("_arcs").alias("arc_no"), F.col("n").alias("o")))
    ).when(F.col("junction"), F.array(
        F.struct(F.col("arc_no"), F.col("_s").alias("o")), F.struct((F.col("arc_no") - 1).alias("arc_no"), F.col("_s").alias("o")))
    ).otherwise(F.array(F.struct(F.col("arc_no"), F.col("_s").alias("o"))))
    pts = v.select(*by, key, *_RING_KEYS, "x", "y", F.inline(ends))
    arcs = pts.groupBy(*by, key, *_RING_KEYS, "arc_no").agg(
        F.array_sort(F.collect_list(F.struct("o", "x", "y"))).alias("_pts"))
    arcs = arcs.select(*by, key, *_RING_KEYS, "arc_no", F.expr("transform(_pts, _q -> named_struct('x', _q.x, 'y', _q.y))").alias("_a"))
    first, last = F.col("_a")[0], F.element_at("_a", -1)
    second, second_last = F.col("_a")[1], F.element_at("_a", -2)
    backwards = (first > last) | ((first == last) & (F.size("_a") > 2) & (second > second_last))
    return arcs.select(*by, key, *_RING_KEYS, "arc_no", backwards.alias("reversed"),
                       F.when(backwards, F.reverse("_a")).otherwise(F.col("_a")).alias("verts"))


def _dp_keep(x: np.ndarray, y: np.ndarray, tol: float) -> np.ndarray:
    """Indices Douglas-Peucker keeps; the ends and, for arcs of three or more
    vertices, at least the farthest interior vertex (so rings cannot fold
    flat). A closed arc is first split at its vertex farthest from the start."""
    n = len(x)
    if n <= 2:
        return np.arange(n, dtype=np.int32)
    keep = np.zeros(n, dtype=bool)
    keep[0] = keep[-1] = True
    spans = []
    if x[0] == x[-1] and y[0] == y[-1]:
        m = int(np.argmax(np.hypot(x - x[0], y - y[0])))
        if 0 < m < n - 1:
            keep[m] = True
            spans = [(0, m, True), (m, n - 1, True)]
    else:
        spans = [(0, n - 1, True)]
    while spans:
        a, b, force = spans.pop()
        if b - a < 2:
            continue
        xs, ys = x[a + 1:b], y[a + 1:b]
        dx, dy = x[b] - x[a], y[b] - y[a]
        norm = np.hypot(dx, dy)
        if norm == 0:
            d = np.hypot(xs - x[a], ys - y[a])
        else:
            d = np.abs(dy * (xs - x[a]) - dx * (ys - y[a])) / norm
        k = int(np.argmax(d))
        if d[k] > tol or force:
            i = a + 1 + k
            keep[i] = True
            spans.append((a, i, False))
            spans.append((i, b, False))
    return np.nonzero(keep)[0].astype(np.int32)


def _keep_udf(tol: float):
    @pandas_udf(ArrayType(IntegerType()))
    def keep(xs: pd.Series, ys: pd.Series) -> pd.Series:
        return pd.Series([_dp_keep(np.asarray(a, dtype=float), np.asarray(b, dtype=float), tol)
                          for a, b in zip(xs, ys)])
    return keep


def simplify_arcs(arcs: DataFrame, tolerance: float) -> DataFrame:
    """Douglas-Peucker on every canonical arc (Arrow-batched). Both copies of
    a shared arc are equal, so both get the same result."""
    kept = _keep_udf(tolerance)(F.expr("transform(verts, _q -> _q.x)"), F.expr("transform(verts, _q -> _q.y)"))
    return arcs.withColumn("_keep", kept).withColumn("verts", F.expr("transform(_keep, _i -> verts[_i])")).drop("_keep")


def assemble_rings(arcs: DataFrame, key: str, by: list[str] | None = None) -> DataFrame:
    """by..., key, geom: polygons rebuilt from their arcs (closed rings)."""
    by = by or []
    oriented = arcs.select(*by, key, *_RING_KEYS, "arc_no",
                           F.when(F.col("reversed"), F.reverse("verts")).otherwise(F.col("verts")).alias("_a"))
    rings = oriented.groupBy(*by, key, *_RING_KEYS).agg(
        F.array_sort(F.collect_list(F.struct("arc_no", "_a"))).alias("_arcs"))
    rings = rings.select(*by, key, *_RING_KEYS, F.expr(
        "flatten(transform(_arcs, _c -> slice(_c._a, 1, size(_c._a) - 1)))").alias("_open"))
    rings = rings.select(*by, key, *_RING_KEYS, F.concat("_open", F.array(F.col("_open")[0])).alias("_ring"))
    polys = rings.groupBy(*by, key).agg(F.array_sort(F.collect_list(F.struct(*_RING_KEYS, "_ring"))).alias("_rs"))
    parts = F.expr("transform(array_distinct(transform(_rs, _q -> _q.part)), "
                   "_p -> transform(filter(_rs, _q -> _q.part = _p), _q -> _q._ring))")
    return polys.select(*by, key, F.struct(F.lit("polygon").alias("kind"), parts.alias("parts")).alias("geom"))


def shared_borders(layer: DataFrame, key: str, by: list[str] | None = None, geom: str = "geom") -> DataFrame:
    """by..., key_a, key_b, border_km, border_deg: every pair of
    polygons (key_a < key_b) that share at least one arc, with the summed
    length of the arcs they share.

    Both copies of a shared arc are equal in canonical form, so grouping by
    the arc finds its owners; an arc has at most a few owners (two in a
    tiling), so no group grows with the layer.
    """
    by = by or []
    arcs = ring_arcs(layer, key, by, geom).select(*by, key, "verts")
    owners = arcs.groupBy(*by, "verts").agg(F.array_sort(F.collect_set(key)).alias("_k"))
    pairs = owners.where(F.size("_k") > 1).select(
        *by, "verts", F.explode(F.expr("flatten(transform(sequence(0, size(_k) - 2), _i -> "
                                       "transform(slice(_k, _i + 2, size(_k)), _j -> named_struct('a', _k[_i], 'b', _j))))"
                                       )).alias("_p"))
    seg = "sequence(0, size(verts) - 2)"
    km = (f"aggregate({seg}, 0D, (_acc, _i) -> _acc + "
          f"{G.haversine_sql('verts[_i].x', 'verts[_i].y', 'verts[_i + 1].x', 'verts[_i + 1].y')})")
    deg = (f"aggregate({seg}, 0D, (_acc, _i) -> _acc + "
           "sqrt(pow(verts[_i + 1].x - verts[_i].x, 2) + pow(verts[_i + 1].y - verts[_i].y, 2)))")
    return pairs.groupBy(*by, F.col("_p.a").alias(f"{key}_a"), F.col("_p.b").alias(f"{key}_b")).agg(
        F.sum(F.expr(km)).alias("border_km"), F.sum(F.expr(deg)).alias("border_deg"))


def vertex_count(geom: str = "geom") -> Column:
    return F.expr(f"aggregate(flatten({geom}.parts), 0, (_acc, _r) -> _acc + size(_r))")


def simplify_layer(layer: DataFrame, key: str, tolerance: float, by: list[str] | None = None,
                   geom: str = "geom") -> DataFrame:
    """by..., key, geom: every polygon simplified within `tolerance` (layer
    units), borders shared by neighbours (within the same `by` group) kept
    identical in both."""
    arcs = ring_arcs(layer, key, by, geom)
    return assemble_rings(simplify_arcs(arcs, tolerance), key, by)
