"""GeoParquet layers: geometry as WKB plus a bounding-box covering column.

A layer is one Parquet file or a folder of parts. Each row stores its
geometry as well-known binary (`geometry`) and its box as a struct
`bbox<xmin, ymin, xmax, ymax>`. A box query becomes four comparisons on the
bbox fields; Spark pushes them into the Parquet scan, where row-group
statistics skip parts that lie elsewhere, and WKB is decoded only for the
rows that pass.

WKB is decoded and encoded in `mapInArrow`: each Arrow batch is converted in
one Python loop with `struct` and NumPy, and the nested geometry column is
built from offsets, so no row travels alone between the JVM and Python.
Z and M values (ISO or EWKB flags) are dropped.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from zonalake.functions import geometry as G

GEOM_DDL = "struct<kind: string, parts: array<array<array<struct<x: double, y: double>>>>>"
_POINT, _LINE, _POLYGON, _MPOINT, _MLINE, _MPOLYGON = 1, 2, 3, 4, 5, 6


def _geom_type() -> pa.DataType:
    v = pa.struct([("x", pa.float64()), ("y", pa.float64())])
    return pa.struct([("kind", pa.string()), ("parts", pa.list_(pa.list_(pa.list_(v))))])


class _Builder:
    """Collects decoded geometries of one batch as flat offset arrays."""

    def __init__(self):
        self.kinds, self.valid = [], []
        self.part_off, self.ring_off, self.vert_off = [0], [0], [0]
        self.xs, self.ys = [], []

    def ring(self, coords: np.ndarray):
        self.xs.append(coords[:, 0])
        self.ys.append(coords[:, 1])
        self.vert_off.append(self.vert_off[-1] + len(coords))

    def end_part(self):
        self.ring_off.append(len(self.vert_off) - 1)

    def end_geom(self, kind: str | None):
        self.kinds.append(kind)
        self.valid.append(kind is not None)
        self.part_off.append(len(self.ring_off) - 1)

    def array(self) -> pa.Array:
        xs = np.concatenate(self.xs) if self.xs else np.zeros(0)
        ys = np.concatenate(self.ys) if self.ys else np.zeros(0)
        verts = pa.StructArray.from_arrays([pa.array(xs), pa.array(ys)], names=["x", "y"])
        rings = pa.ListArray.from_arrays(pa.array(self.vert_off, pa.int32()), verts)
        parts = pa.ListArray.from_arrays(pa.array(self.ring_off, pa.int32()), rings)
        geoms = pa.ListArray.from_arrays(pa.array(self.part_off, pa.int32()), parts)
        mask = pa.array([not v for v in self.valid])
        return pa.StructArray.from_arrays([pa.array(self.kinds, pa.string()), geoms], names=["kind", "parts"], mask=mask)


def _decode(buf: bytes, off: int, b: _Builder, top: bool) -> tuple[int, str | None]:
    """Decode one WKB geometry at `off` into `b`; returns the new offset and kind."""
    order = "<" if buf[off] == 1 else ">"
    (code,) = struct.unpack_from(order + "I", buf, off + 1)
    off += 5
    dims = 2
    if code & 0x80000000:
        dims += 1
    if code & 0x40000000:
        dims += 1
    if code & 0x20000000:
        off += 4
    code &= 0x0FFFFFFF
    iso = code // 1000
    code %= 1000
    dims += {1: 1, 2: 1, 3: 2}.get(iso, 0)
    dt = np.dtype(order + "f8")

    def coords(n, at):
        a = np.frombuffer(buf, dtype=dt, count=n * dims, offset=at).reshape(n, dims)[:, :2]
        return a.astype(np.float64), at + 8 * n * dims

    def count(at):
        return struct.unpack_from(order + "I", buf, at)[0], at + 4

    if code == _POINT:
        c, off = coords(1, off)
        if not np.isnan(c).all():
            b.ring(c)
            b.end_part()
        return off, "point"
    if code == _LINE:
        n, off = count(off)
        c, off = coords(n, off)
        b.ring(c)
        b.end_part()
        return off, "line"
    if code == _POLYGON:
        nr, off = count(off)
        for _ in range(nr):
            n, off = count(off)
            c, off = coords(n, off)
            b.ring(c)
        b.end_part()
        return off, "polygon"
    if code in (_MPOINT, _MLINE, _MPOLYGON):
        ng, off = count(off)
        kind = None
        for _ in range(ng):
            off, kind = _decode(buf, off, b, False)
        return off, kind or {_MPOINT: "point", _MLINE: "line", _MPOLYGON: "polygon"}[code]
    raise ValueError(f"unsupported WKB geometry type {code}")


def _decode_batches(batches: Iterator[pa.RecordBatch], column: str, keep: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        b = _Builder()
        for value in batch.column(column).to_pylist():
            kind = None
            if value is not None:
                try:
                    _, kind = _decode(value, 0, b, True)
                except (ValueError, struct.error):
                    # Unreadable WKB gives a null geometry; drop what it added.
                    kind = None
                    b.ring_off = b.ring_off[: b.part_off[-1] + 1]
                    b.vert_off = b.vert_off[: b.ring_off[-1] + 1]
                    b.xs = b.xs[: len(b.vert_off) - 1]
                    b.ys = b.ys[: len(b.vert_off) - 1]
            b.end_geom(kind)
        cols = [batch.column(k) for k in keep] + [b.array()]
        yield pa.RecordBatch.from_arrays(cols, names=keep + ["geom"])


def decode_wkb(df: DataFrame, column: str = "geometry") -> DataFrame:
    """Replace the WKB `column` by the nested `geom` column."""
    keep = [c for c in df.columns if c != column]
    schema = StructType([f for f in df.schema.fields if f.name != column]
                        + [StructField("geom", StructType.fromDDL(GEOM_DDL), True)])
    return df.mapInArrow(lambda it: _decode_batches(it, column, keep), schema)


def _encode_one(g: dict | None) -> bytes | None:
    if g is None or g["parts"] is None:
        return None
    parts, kind = g["parts"], g["kind"]
    out = bytearray()

    def ring_bytes(ring):
        a = np.array([(v["x"], v["y"]) for v in ring], dtype="<f8")
        return struct.pack("<I", len(ring)) + a.tobytes()

    def one(part):
        if kind == "point":
            v = part[0][0]
            return struct.pack("<BIdd", 1, _POINT, v["x"], v["y"])
        if kind == "line":
            return struct.pack("<BI", 1, _LINE) + ring_bytes(part[0])
        return struct.pack("<BI", 1, _POLYGON) + struct.pack("<I", len(part)) + b"".join(ring_bytes(r) for r in part)

    if len(parts) == 1:
        out += one(parts[0])
    else:
        multi = {"point": _MPOINT, "line": _MLINE}.get(kind, _MPOLYGON)
        out += struct.pack("<BII", 1, multi, len(parts)) + b"".join(one(p) for p in parts)
    return bytes(out)


def _encode_batches(batches: Iterator[pa.RecordBatch], column: str, keep: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        wkb = pa.array([_encode_one(g) for g in batch.column(column).to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(k) for k in keep] + [wkb], names=keep + ["geometry"])


def encode_wkb(df: DataFrame, column: str = "geom") -> DataFrame:
    """Add the bbox covering struct and replace `column` by WKB `geometry`."""
    with_box = df.withColumn("bbox", F.expr(G.bbox_sql(column)))
    keep = [c for c in with_box.columns if c != column]
    schema = StructType([f for f in with_box.schema.fields if f.name != column]
                        + [StructField("geometry", BinaryType(), True)])
    return with_box.mapInArrow(lambda it: _encode_batches(it, column, keep), schema)


def write_geoparquet(layer: DataFrame, path: str, rows_per_file: int | None = None,
                     partition_by: list[str] | None = None) -> None:
    """Write `layer` as a GeoParquet layer (one or more part files)."""
    w = encode_wkb(layer).write
    if rows_per_file:
        w = w.option("maxRecordsPerFile", rows_per_file)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def bbox_filter(xmin: float, ymin: float, xmax: float, ymax: float, column: str = "bbox"):
    """Rows whose box meets the query box; plain comparisons that the Parquet
    scan receives as pushed filters."""
    c = F.col(column)
    return (c["xmin"] <= xmax) & (c["xmax"] >= xmin) & (c["ymin"] <= ymax) & (c["ymax"] >= ymin)


def read_geoparquet(spark: SparkSession, path: str, bbox: tuple[float, float, float, float] | None = None,
                    columns: list[str] | None = None) -> DataFrame:
    """Load a single or split GeoParquet layer, optionally only the rows whose
    box meets `bbox` = (xmin, ymin, xmax, ymax), with `geom` decoded."""
    df = spark.read.parquet(path)
    if bbox is not None:
        df = df.where(bbox_filter(*bbox))
    if columns is not None:
        df = df.select(*[c for c in columns if c not in ("geometry", "bbox")], "bbox", "geometry")
    return decode_wkb(df)
