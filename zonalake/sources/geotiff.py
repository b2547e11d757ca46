"""GeoTIFF collections into the pixel table.

Reading follows the TIFF 6.0 and GeoTIFF 1.1 specifications: classic (not
Big) TIFF, either byte order, one sample per pixel, strips or tiles, no
compression or Deflate, and integer or floating-point samples. Every page
(image file directory) is one raster; its `DateTime` tag, if present, is
returned as the raster's time.

A collection is read in two Spark stages, so neither a file's size nor the
number of its blocks ties it to one task:

1. Files are listed (paths and lengths only) and their headers are read
   with ranged reads into a table of blocks: file, page, offset, length and
   the block's box.
2. Blocks outside the query box are filtered out in Spark, the rest are
   spread over the cluster, and each block is fetched with one ranged read
   and decoded in `mapInArrow`.

Ranged reads go through Arrow's file systems (local, HDFS or object stores,
as the path's scheme says).

Georeferencing comes from ModelTiepoint and ModelPixelScale (north-up
rasters). Each pixel centre is mapped onto the lake grid, so rasters of any
origin land on (px, py). Pixels equal to the GDAL_NODATA value, NaN, or
outside the grid are dropped; blocks that lie wholly outside the optional
query box are not decompressed at all.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalake.functions.grid import LAKE_GRID, Grid
from zonalake.operators.sizing import cpu_partitions
from zonalake.session import materialize

# TIFF and GeoTIFF tag numbers used by the reader and writer.
IMAGE_WIDTH, IMAGE_LENGTH, BITS_PER_SAMPLE, COMPRESSION = 256, 257, 258, 259
STRIP_OFFSETS, SAMPLES_PER_PIXEL, ROWS_PER_STRIP, STRIP_BYTE_COUNTS = 273, 277, 278, 279
DATE_TIME, PREDICTOR, TILE_WIDTH, TILE_LENGTH, TILE_OFFSETS, TILE_BYTE_COUNTS = 306, 317, 322, 323, 324, 325
SAMPLE_FORMAT, MODEL_PIXEL_SCALE, MODEL_TIEPOINT, GDAL_NODATA = 339, 33550, 33922, 42113
# Field types: byte, ascii, short, long, rational, sbyte, undefined, sshort,
# slong, srational, float, double.
_TYPES = {1: "B", 2: "s", 3: "H", 4: "I", 5: "II", 6: "b", 7: "B", 8: "h", 9: "i", 10: "ii", 11: "f", 12: "d"}
_SIZES = {1: 1, 2: 1, 3: 2, 4: 4, 5: 8, 6: 1, 7: 1, 8: 2, 9: 4, 10: 8, 11: 4, 12: 8}

PIXEL_SCHEMA = "path string, page int, date_time string, px int, py int, value double, error string"


def _tags(buf: bytes, order: str, off: int) -> tuple[dict, int]:
    (n,) = _unpack_from(order + "H", buf, off)
    tags = {}
    for i in range(n):
        tag, typ, count, raw = _unpack_from(order + "HHI4s", buf, off + 2 + 12 * i)
        if typ not in _TYPES:
            continue
        size = _SIZES[typ] * count
        at = off + 2 + 12 * i + 8 if size <= 4 else struct.unpack_from(order + "I", raw)[0]
        if typ == 2:
            tags[tag] = buf[at:at + count].split(b"\0")[0].decode("latin-1")
        else:
            fmt = _TYPES[typ]
            vals = _unpack_from(order + fmt * count, buf, at)
            if typ in (5, 10):
                vals = tuple(vals[k] / vals[k + 1] if vals[k + 1] else math.nan for k in range(0, len(vals), 2))
            tags[tag] = vals
    (nxt,) = _unpack_from(order + "I", buf, off + 2 + 12 * n)
    return tags, nxt


def _dtype(order: str, fmt: int, bits: int) -> np.dtype:
    kind = {1: "u", 2: "i", 3: "f"}.get(fmt, "u")
    return np.dtype(f"{order}{kind}{bits // 8}")


def _blocks(tags: dict):
    """(col0, row0, width, height, offset, nbytes) of every strip or tile."""
    w, h = tags[IMAGE_WIDTH][0], tags[IMAGE_LENGTH][0]
    if TILE_OFFSETS in tags:
        tw, th = tags[TILE_WIDTH][0], tags[TILE_LENGTH][0]
        across = (w + tw - 1) // tw
        for k, (o, n) in enumerate(zip(tags[TILE_OFFSETS], tags[TILE_BYTE_COUNTS])):
            yield (k % across) * tw, (k // across) * th, tw, th, o, n
    else:
        rps = tags.get(ROWS_PER_STRIP, (h,))[0]
        for k, (o, n) in enumerate(zip(tags[STRIP_OFFSETS], tags[STRIP_BYTE_COUNTS])):
            yield 0, k * rps, w, min(rps, h - k * rps), o, n


_BLOCK_FIELDS = ("page int, date_time string, dtype string, compression int, nodata double, col0 int, "
                 "row0 int, bw int, bh int, w int, h int, offset long, nbytes long, tx double, ty double, "
                 "ti double, tj double, sx double, sy double, xmin double, ymin double, xmax double, ymax double")
# One row per group of up to BLOCKS_PER_ROW consecutive blocks of one file:
# a large raster spans many rows (and tasks), small pages share one.
BLOCKS_PER_ROW = 256
_BLOCK_STRUCT = ", ".join(f"{name}: {typ}" for name, typ in (f.split() for f in _BLOCK_FIELDS.split(", ")))
BLOCK_SCHEMA = ("path string, offset long, xmin double, ymin double, xmax double, ymax double, "
                f"blocks array<struct<{_BLOCK_STRUCT}>>, error string")
# Bytes fetched at once while walking a header; IFDs and their arrays are small.
_HEAD_CHUNK = 1 << 16


class _RangeReader:
    """Byte ranges of one file through an Arrow file system, with a cache of
    the chunks already fetched (headers are read piecewise)."""

    def __init__(self, path: str):
        import pyarrow.fs as pafs
        fs, inner = pafs.FileSystem.from_uri(path)
        self.f = fs.open_input_file(inner)
        self.size = self.f.size()
        self.chunks: dict[int, bytes] = {}

    def read_span(self, off: int, n: int) -> bytes:
        """`n` bytes at `off` in one read, bypassing the header cache."""
        if off < 0 or off + n > self.size:
            raise ValueError("range outside the file")
        return self.f.read_at(n, off)

    def read(self, off: int, n: int) -> bytes:
        if off < 0 or off + n > self.size:
            raise ValueError("range outside the file")
        out = bytearray()
        while n > 0:
            k = off // _HEAD_CHUNK
            if k not in self.chunks:
                self.chunks[k] = self.f.read_at(min(_HEAD_CHUNK, self.size - k * _HEAD_CHUNK), k * _HEAD_CHUNK)
            chunk = self.chunks[k]
            start = off - k * _HEAD_CHUNK
            piece = chunk[start:start + n]
            out += piece
            off += len(piece)
            n -= len(piece)
        return bytes(out)


class _LazyBuffer:
    """Enough of the bytes interface for the header parser, over ranged reads."""

    def __init__(self, reader: _RangeReader):
        self.r = reader

    def __getitem__(self, key):
        return self.r.read(key.start, key.stop - key.start)

    def __len__(self):
        return self.r.size


def _unpack_from(fmt: str, buf, off: int):
    if isinstance(buf, _LazyBuffer):
        return struct.unpack(fmt, buf[off:off + struct.calcsize(fmt)])
    return struct.unpack_from(fmt, buf, off)


def tiff_blocks(path: str):
    """One dict per block of every page of the file at `path`, read from its
    header only."""
    buf = _LazyBuffer(_RangeReader(path))
    head = buf[0:8]
    order = {b"II": "<", b"MM": ">"}.get(head[:2])
    if order is None or struct.unpack(order + "H", head[2:4])[0] != 42:
        raise ValueError(f"{path}: not a classic TIFF file")
    (off,) = struct.unpack(order + "I", head[4:8])
    page = 0
    while off:
        tags, off = _tags(buf, order, off)
        if tags.get(SAMPLES_PER_PIXEL, (1,))[0] != 1:
            raise ValueError(f"{path}: only single-band rasters are supported")
        comp = tags.get(COMPRESSION, (1,))[0]
        if comp not in (1, 8, 32946) or tags.get(PREDICTOR, (1,))[0] != 1:
            raise ValueError(f"{path}: unsupported compression {comp}")
        dt = _dtype(order, tags.get(SAMPLE_FORMAT, (1,))[0], tags.get(BITS_PER_SAMPLE, (8,))[0])
        sx, sy = tags[MODEL_PIXEL_SCALE][:2]
        ti, tj, _, tx, ty, _ = tags[MODEL_TIEPOINT][:6]
        nodata = float(tags[GDAL_NODATA].strip()) if GDAL_NODATA in tags else None
        w, h = tags[IMAGE_WIDTH][0], tags[IMAGE_LENGTH][0]
        for c0, r0, bw, bh, o, n in _blocks(tags):
            yield dict(path=path, page=page, date_time=tags.get(DATE_TIME), order=order, dtype=dt.str,
                       compression=comp, nodata=nodata, col0=c0, row0=r0, bw=bw, bh=bh, w=w, h=h, offset=o,
                       nbytes=n, tx=tx, ty=ty, ti=ti, tj=tj, sx=sx, sy=sy,
                       xmin=tx + (c0 - ti) * sx, xmax=tx + (c0 + bw - ti) * sx,
                       ymax=ty - (r0 - tj) * sy, ymin=ty - (r0 + bh - tj) * sy, error=None)
        page += 1


def _header_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for path in batch.column("path").to_pylist():
            try:
                blocks = list(tiff_blocks(path))
            except (ValueError, KeyError, IndexError, OSError, struct.error) as exc:
                rows.append({"path": path, "offset": None, "xmin": None, "ymin": None, "xmax": None, "ymax": None,
                             "blocks": None, "error": f"{type(exc).__name__}: {exc}"})
                continue
            blocks.sort(key=lambda b: b["offset"])
            for k in range(0, len(blocks), BLOCKS_PER_ROW):
                group = blocks[k:k + BLOCKS_PER_ROW]
                rows.append({"path": path, "offset": group[0]["offset"],
                             "xmin": min(b["xmin"] for b in group), "ymin": min(b["ymin"] for b in group),
                             "xmax": max(b["xmax"] for b in group), "ymax": max(b["ymax"] for b in group),
                             "blocks": [{k2: v for k2, v in b.items() if k2 not in ("path", "order", "error")}
                                        for b in group], "error": None})
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=_block_arrow_schema())


def _block_arrow_schema() -> pa.Schema:
    types = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "double": pa.float64()}
    fields = [(f.split()[0], types[f.split()[1]]) for f in _BLOCK_FIELDS.split(", ")]
    return pa.schema([("path", pa.string()), ("offset", pa.int64()), ("xmin", pa.float64()), ("ymin", pa.float64()),
                      ("xmax", pa.float64()), ("ymax", pa.float64()), ("blocks", pa.list_(pa.struct(fields))),
                      ("error", pa.string())])


def _block_pixels(b: dict, raw: bytes, grid: Grid, bbox):
    """px, py, value arrays of one block's valid pixels on `grid`."""
    if b["compression"] != 1:
        raw = zlib.decompress(raw)
    bw, bh = b["bw"], b["bh"]
    block = np.frombuffer(raw, dtype=np.dtype(b["dtype"]), count=bw * bh).reshape(bh, bw)
    block = block[: b["h"] - b["row0"], : b["w"] - b["col0"]]
    vals = block.astype(np.float64)
    ok = ~np.isnan(vals)
    if b["nodata"] is not None:
        ok &= vals != b["nodata"]
    rows, cols = np.nonzero(ok)
    v = vals[rows, cols]
    cx = b["tx"] + (b["col0"] + cols + 0.5 - b["ti"]) * b["sx"]
    cy = b["ty"] - (b["row0"] + rows + 0.5 - b["tj"]) * b["sy"]
    px = np.floor((cx - grid.x0) / grid.dx).astype(np.int64)
    py = np.floor((cy - grid.y0) / grid.dy).astype(np.int64)
    keep = (px >= 0) & (px < grid.nx) & (py >= 0) & (py < grid.ny)
    if bbox is not None:
        keep &= (cx >= bbox[0]) & (cx <= bbox[2]) & (cy >= bbox[1]) & (cy <= bbox[3])
    return px[keep].astype(np.int32), py[keep].astype(np.int32), v[keep]


# Adjacent blocks of a file are fetched together when the gap between them
# is at most _GAP bytes and the whole read stays within _SPAN bytes.
_GAP = 1 << 16
_SPAN = 1 << 24


def _runs(blocks: list[dict]):
    """Consecutive blocks of one file close enough to fetch in one read."""
    i = 0
    while i < len(blocks):
        j = i + 1
        start = blocks[i]["offset"]
        while (j < len(blocks) and blocks[j]["path"] == blocks[i]["path"]
               and 0 <= blocks[j]["offset"] - (blocks[j - 1]["offset"] + blocks[j - 1]["nbytes"]) <= _GAP
               and blocks[j]["offset"] + blocks[j]["nbytes"] - start <= _SPAN):
            j += 1
        yield blocks[i:j]
        i = j


def _decode_block_batches(batches: Iterator[pa.RecordBatch], grid: Grid, bbox) -> Iterator[pa.RecordBatch]:
    readers: dict[str, _RangeReader] = {}
    for batch in batches:
        paths, pages, stamps, counts, pxs, pys, vs, errors = [], [], [], [], [], [], [], []

        def reject(b, exc):
            paths.append(b["path"])
            pages.append(b["page"])
            stamps.append(b["date_time"])
            counts.append(1)
            pxs.append(np.array([-1], np.int32))
            pys.append(np.array([-1], np.int32))
            vs.append(np.array([np.nan]))
            errors.append(f"{type(exc).__name__}: {exc}")

        # Block fields are read column by column (converting nested structs
        # row by row costs far more than the decoding itself).
        lists = batch.column("blocks")
        flat = lists.flatten()
        cols = {f.name: flat.field(f.name).to_pylist() for f in flat.type}
        counts_per_row = np.diff(lists.offsets.to_numpy())
        cols["path"] = list(np.repeat(np.array(batch.column("path").to_pylist(), dtype=object), counts_per_row))
        names = list(cols)
        blocks = [dict(zip(names, values)) for values in zip(*cols.values())]
        if bbox is not None:
            blocks = [b for b in blocks if b["xmax"] >= bbox[0] and b["xmin"] <= bbox[2]
                      and b["ymax"] >= bbox[1] and b["ymin"] <= bbox[3]]
        for run in _runs(blocks):
            path, start = run[0]["path"], run[0]["offset"]
            try:
                r = readers.get(path) or readers.setdefault(path, _RangeReader(path))
                end = max(b["offset"] + b["nbytes"] for b in run)
                data = r.read_span(start, end - start)
            except (ValueError, OSError) as exc:
                for b in run:
                    reject(b, exc)
                continue
            for b in run:
                try:
                    at = b["offset"] - start
                    px, py, v = _block_pixels(b, data[at:at + b["nbytes"]], grid, bbox)
                except (ValueError, zlib.error) as exc:
                    reject(b, exc)
                    continue
                if len(v):
                    paths.append(path)
                    pages.append(b["page"])
                    stamps.append(b["date_time"])
                    counts.append(len(v))
                    pxs.append(px)
                    pys.append(py)
                    vs.append(v)
                    errors.append(None)
        if not counts:
            continue
        reps = np.asarray(counts)

        def spread(values, typ):
            return pa.DictionaryArray.from_arrays(pa.array(np.repeat(np.arange(len(values)), reps), pa.int32()),
                                                  pa.array(values, typ)).cast(typ)
        failed = np.repeat(np.array([e is not None for e in errors]), reps)
        px = np.concatenate(pxs)
        py = np.concatenate(pys)
        yield pa.RecordBatch.from_arrays(
            [spread(paths, pa.string()), spread(pages, pa.int32()), spread(stamps, pa.string()),
             pa.array(px, mask=failed), pa.array(py, mask=failed), pa.array(np.concatenate(vs), mask=failed),
             spread(errors, pa.string())], names=_NAMES)


def raster_blocks(spark: SparkSession, path: str, glob: str | None = "*.tif") -> DataFrame:
    """The block table of every GeoTIFF under `path`, from headers only; a
    file whose header cannot be read gives one row with its error."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    # Only path and length are selected, so file contents are not read here.
    files = reader.load(path).select("path", "length")
    return files.select("path").mapInArrow(_header_batches, BLOCK_SCHEMA)


_NAMES = ["path", "page", "date_time", "px", "py", "value", "error"]


def decode_geotiffs(spark: SparkSession, path: str, grid: Grid = LAKE_GRID,
                    bbox: tuple[float, float, float, float] | None = None, glob: str | None = "*.tif") -> DataFrame:
    """Pixels and rejects of every GeoTIFF under `path`: pixel rows have a
    null `error`; a file whose header cannot be read, or a block that cannot
    be decoded, gives one row with its error."""
    # The block table is small (a row per group of blocks); it is stored once
    # so that range partitioning can sample it without re-reading headers.
    blocks = materialize(raster_blocks(spark, path, glob))
    bad = blocks.where(F.col("error").isNotNull()).select(
        "path", F.lit(None).cast("int").alias("page"), F.lit(None).cast("string").alias("date_time"),
        F.lit(None).cast("int").alias("px"), F.lit(None).cast("int").alias("py"),
        F.lit(None).cast("double").alias("value"), "error")
    good = blocks.where(F.col("error").isNull())
    if bbox is not None:
        good = good.where((F.col("xmax") >= bbox[0]) & (F.col("xmin") <= bbox[2])
                          & (F.col("ymax") >= bbox[1]) & (F.col("ymin") <= bbox[3]))
    # Block rows are tiny but each costs a read and a decode. Range
    # partitioning on (path, offset) spreads them over all cores while each
    # task gets runs of adjacent blocks, fetched together; a large file's
    # blocks still span many tasks.
    good = good.repartitionByRange(cpu_partitions(spark), "path", "offset").sortWithinPartitions("path", "offset")
    pixels = good.mapInArrow(lambda it: _decode_block_batches(it, grid, bbox), PIXEL_SCHEMA)
    return pixels.unionByName(bad)


def read_geotiff(spark: SparkSession, path: str, grid: Grid = LAKE_GRID,
                 bbox: tuple[float, float, float, float] | None = None, glob: str | None = "*.tif") -> DataFrame:
    """path, page, date_time, px, py, value: every valid pixel of every
    readable GeoTIFF under `path`, placed on `grid`."""
    return decode_geotiffs(spark, path, grid, bbox, glob).where(F.col("error").isNull()).drop("error")


def geotiff_rejects(spark: SparkSession, path: str, glob: str | None = "*.tif") -> DataFrame:
    """path, error of every GeoTIFF under `path` that cannot be decoded."""
    return decode_geotiffs(spark, path, LAKE_GRID, None, glob).where(F.col("error").isNotNull()).select("path", "error")


def tiff_timestamp(date_time):
    """TIFF DateTime text ("YYYY:MM:DD HH:MM:SS") as a timestamp column."""
    return F.to_timestamp(date_time, "yyyy:MM:dd HH:mm:ss")
