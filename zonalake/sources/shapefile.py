"""ESRI shapefile sets, loose or zipped, into one layer.

A set is the `.shp` geometry file with its `.dbf` attribute table and the
`.prj` (CRS as WKT) and `.cpg` (text encoding) sidecars, all sharing one stem;
extensions may be in any case. Sets may also sit inside `.zip` archives,
whose members are listed from the central directory. Only file names are
listed and grouped by set (a small shuffle of strings); each set is then
decoded in one task, which reads its files through Arrow's file systems
(ESRI Shapefile Technical Description, 1998; dBASE III table layout).

Polygon rings are grouped into parts by winding: a clockwise ring starts a
part (an outer ring), a counter-clockwise ring is a hole of the part before
it. Z and M values are dropped. Every attribute comes back as a trimmed
string in `props`; the set's CRS is returned as its WKT and as a known CRS
id, so the layer can be brought to geographic coordinates afterwards.
"""

from __future__ import annotations

import struct
import zipfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalake.functions.projection import crs_from_wkt
from zonalake.sources.geoparquet import _Builder

SIDECARS = ("shp", "dbf", "prj", "cpg", "shx")
_NULL, _POINT, _LINE, _POLYGON, _MPOINT = 0, 1, 3, 5, 8
FEATURE_SCHEMA = (
    "source string, record_no int, crs_wkt string, props map<string, string>, "
    "geom struct<kind: string, parts: array<array<array<struct<x: double, y: double>>>>>, error string"
)
_NAMES = ["source", "record_no", "crs_wkt", "props", "geom", "error"]


def _open(path: str):
    import pyarrow.fs as pafs
    fs, inner = pafs.FileSystem.from_uri(path)
    return fs.open_input_file(inner)


def _zip_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Loose files pass through; a zip archive becomes one row per member,
    named `<archive>!/<member>`, read from its central directory only."""
    for batch in batches:
        paths = []
        for path in batch.column("path").to_pylist():
            if path.lower().endswith(".zip"):
                try:
                    with _open(path) as fh, zipfile.ZipFile(fh) as zf:
                        paths.extend(f"{path}!/{info.filename}" for info in zf.infolist() if not info.is_dir())
                except (OSError, zipfile.BadZipFile, ValueError):
                    # An unreadable archive stands as its own set, rejected on decode.
                    paths.append(f"{path}!/unreadable.shp")
            else:
                paths.append(path)
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], names=["path"])


def _read_member(path: str) -> bytes:
    """Bytes of a loose file or of a zip member (`<archive>!/<member>`)."""
    if "!/" in path:
        archive, member = path.split("!/", 1)
        with _open(archive) as fh, zipfile.ZipFile(fh) as zf:
            return zf.read(member)
    with _open(path) as fh:
        return fh.read()


def shapefile_members(spark: SparkSession, path: str) -> DataFrame:
    """set_key, ext, path of every shapefile part under `path`, zipped ones
    included; only names are listed, no file is read."""
    ext_re = r"\.([^./!]+)$"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path", "length")
    files = files.where(F.lower(F.regexp_extract("path", ext_re, 1)).isin(*SIDECARS, "zip")).select("path")
    files = files.mapInArrow(_zip_members, "path string")
    ext = F.lower(F.regexp_extract("path", ext_re, 1))
    stem = F.regexp_replace("path", ext_re, "")
    return files.select(F.lower(stem).alias("set_key"), ext.alias("ext"), "path").where(F.col("ext").isin(*SIDECARS))


def shapefile_sets(spark: SparkSession, path: str) -> DataFrame:
    """One row per set: the paths of its .shp, .dbf, .prj and .cpg files.
    Only names are shuffled; the decoding task reads the bytes itself."""
    m = shapefile_members(spark, path)

    def part(e):
        return F.max(F.when(F.col("ext") == e, F.col("path")))
    return m.groupBy("set_key").agg(
        part("shp").alias("source"), part("dbf").alias("dbf"), part("prj").alias("prj"), part("cpg").alias("cpg"),
    ).where(F.col("source").isNotNull())


def _dbf_rows(buf: bytes | None, encoding: str) -> list[dict]:
    if not buf:
        return []
    nrec, hlen, rlen = struct.unpack_from("<IHH", buf, 4)
    fields, off = [], 32
    while off < hlen - 1 and buf[off] != 0x0D:
        name = buf[off:off + 11].split(b"\0")[0].decode("latin-1").strip()
        fields.append((name, buf[off + 16]))
        off += 32
    rows = []
    for r in range(nrec):
        at = hlen + r * rlen
        if at + rlen > len(buf):
            raise ValueError(f"the .dbf file ends in record {r + 1} of {nrec}")
        rec, pos = {}, at + 1
        for name, length in fields:
            text = buf[pos:pos + length].decode(encoding, errors="replace").strip()
            rec[name] = text if text else None
            pos += length
        rows.append(rec)
    return rows


def _ring_area2(c: np.ndarray) -> float:
    x, y = c[:, 0], c[:, 1]
    return float(np.dot(x[:-1], y[1:]) - np.dot(x[1:], y[:-1]))


def _shp_records(buf: bytes, b: _Builder) -> list[int]:
    """Decode every record into `b`; returns the record numbers."""
    nums, off, end = [], 100, len(buf)
    while off + 8 <= end:
        num, words = struct.unpack_from(">ii", buf, off)
        content = off + 8
        off = content + 2 * words
        (typ,) = struct.unpack_from("<i", buf, content)
        base = typ % 10 if typ >= 10 else typ
        nums.append(num)
        if typ == _NULL:
            b.end_geom(None)
            continue
        if base == _POINT:
            c = np.frombuffer(buf, "<f8", 2, content + 4).reshape(1, 2)
            b.ring(c)
            b.end_part()
            b.end_geom("point")
            continue
        if base == _MPOINT:
            (n,) = struct.unpack_from("<i", buf, content + 36)
            pts = np.frombuffer(buf, "<f8", 2 * n, content + 40).reshape(n, 2)
            for p in pts:
                b.ring(p.reshape(1, 2))
                b.end_part()
            b.end_geom("point")
            continue
        nparts, npts = struct.unpack_from("<ii", buf, content + 36)
        starts = list(struct.unpack_from(f"<{nparts}i", buf, content + 44)) + [npts]
        pts = np.frombuffer(buf, "<f8", 2 * npts, content + 44 + 4 * nparts).reshape(npts, 2)
        rings = [pts[starts[k]:starts[k + 1]] for k in range(nparts)]
        if base == _LINE:
            for r in rings:
                b.ring(r)
                b.end_part()
            b.end_geom("line")
            continue
        opened = False
        for r in rings:
            if _ring_area2(r) <= 0 or not opened:
                if opened:
                    b.end_part()
                opened = True
            b.ring(r)
        if opened:
            b.end_part()
        b.end_geom("polygon")
    return nums


def _decode_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cols = {k: batch.column(k).to_pylist() for k in ("source", "dbf", "prj", "cpg")}
        for source, dbf_path, prj_path, cpg_path in zip(*cols.values()):
            b = _Builder()
            try:
                shp = _read_member(source)
                dbf = _read_member(dbf_path) if dbf_path else None
                prj = _read_member(prj_path) if prj_path else None
                cpg = _read_member(cpg_path) if cpg_path else None
                encoding = (cpg or b"latin-1").decode("ascii", errors="ignore").strip() or "latin-1"
                try:
                    "".encode(encoding)
                except LookupError:
                    encoding = "latin-1"
                nums = _shp_records(shp, b)
                attrs = _dbf_rows(dbf, encoding)
                if dbf and len(attrs) != len(nums):
                    raise ValueError(f"{len(nums)} shapes, but {len(attrs)} attribute records")
            except (ValueError, IndexError, KeyError, OSError, zipfile.BadZipFile, struct.error) as exc:
                # A set whose files cannot be decoded becomes one reject row.
                empty = _Builder()
                empty.end_geom(None)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([source]), pa.array([None], pa.int32()), pa.array([None], pa.string()),
                     pa.array([None], pa.map_(pa.string(), pa.string())), empty.array(),
                     pa.array([f"{type(exc).__name__}: {exc}"])], names=_NAMES)
                continue
            props = [list(attrs[i].items()) if i < len(attrs) else None for i in range(len(nums))]
            wkt = prj.decode("latin-1").strip() if prj else None
            n = len(nums)
            yield pa.RecordBatch.from_arrays(
                [pa.array([source] * n, pa.string()), pa.array(nums, pa.int32()), pa.array([wkt] * n, pa.string()),
                 pa.array(props, pa.map_(pa.string(), pa.string())), b.array(), pa.nulls(n, pa.string())],
                names=_NAMES)


def decode_shapefiles(spark: SparkSession, path: str) -> DataFrame:
    """Records and rejects of every shapefile set under `path`: record rows
    have a null `error`; a set that cannot be decoded gives one row with it."""
    return shapefile_sets(spark, path).mapInArrow(_decode_sets, FEATURE_SCHEMA)


def read_shapefiles(spark: SparkSession, path: str) -> DataFrame:
    """source, record_no, crs_wkt, crs, props, geom for every record of every
    readable shapefile set (loose or zipped) under `path`, in its own CRS."""
    feats = decode_shapefiles(spark, path).where(F.col("error").isNull())
    return feats.select("source", "record_no", "crs_wkt", crs_from_wkt(F.col("crs_wkt")).alias("crs"), "props", "geom")


def shapefile_rejects(spark: SparkSession, path: str) -> DataFrame:
    """source, error of every shapefile set under `path` that cannot be decoded."""
    return decode_shapefiles(spark, path).where(F.col("error").isNotNull()).select("source", "error")
