"""Incremental loads with Structured Streaming.

Both loads read their input table as a stream of files with
`trigger(availableNow=True)`: a run processes every file not yet recorded in
the streaming checkpoint and stops. Sinks are logs that batches append to in
`foreachBatch`, without reading what is stored, so a batch costs what it brings
however large the table has grown. Which row of a key counts is decided by the
reader (`feature_table`, `clean_pixel_table`) and does not depend on the order of
arrival, so a batch that is replayed after a failure changes nothing. Only the small
tables of refused rows are looked up before writing, to hold each row once.
"""

from __future__ import annotations

import hashlib
import os
from urllib.parse import unquote, urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalake.functions.grid import LAKE_GRID, Grid
from zonalake.operators.pixels import nodata_to_null
from zonalake.sources.features import parse_features

LAYER_COLUMNS = ["line_id", "path", "kind", "x", "y", "name", "ring_count", "confidence"]
PIXEL_COLUMNS = ["product", "px", "py", "ts", "value", "obs_id", "ingested_at"]
ANY_AGE = "100000d"  # reaches back past 1970, the earliest time most stores give a file


def state_root(spark: SparkSession) -> str:
    """Folder for sinks and streaming checkpoints, the same in every session:
    the configured checkpoint folder, else the session's warehouse folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured and (own := spark.sparkContext.getCheckpointDir()):
        configured = os.path.dirname(own.rstrip("/"))  # Spark adds a random folder per session
    return (configured or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def _is_file(table: DataFrame, path: str) -> bool:
    """Whether the table at `path` is one file, in whatever store Spark reads it from."""
    place = lambda p: unquote(urlsplit(p).path).rstrip("/")
    return [place(f) for f in table.inputFiles()] == [place(path) if "://" in path else os.path.abspath(path.removeprefix("file:"))]


def _stream_source(spark: SparkSession, path: str, max_files: int | None) -> DataFrame:
    table = spark.read.parquet(path)
    # Spark skips files much older than the newest one seen; deliveries may be of any age.
    reader = spark.readStream.schema(table.schema).option("maxFileAge", ANY_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_file(table, path):  # streams take folders only
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _append_unseen(rows: DataFrame, path: str, key: str) -> None:
    """Append the rows whose key the table at `path` does not hold yet, each key once."""
    stored = _table_or_none(rows.sparkSession, path)
    fresh = rows if stored is None else rows.join(stored.select(key), key, "left_anti")
    fresh.dropDuplicates([key]).select(*rows.columns).write.mode("append").parquet(path)


def _line_key() -> Column:
    return F.sha2(F.concat_ws("\u0001", F.col("path"), F.col("line_no").cast("string"), F.col("text")), 256)


def load_features_incrementally(spark: SparkSession, source: str, sink: str, checkpoint: str,
                                max_files: int | None = None) -> None:
    """Stream GeoJSON line files into an append-only feature layer.

    Each batch keeps the first delivery (smallest line_id) of every (path,
    line_no, text) it brings and appends accepted lines to `sink/layer` and bad
    lines to `sink/rejects`, where each bad line stands once. `feature_table`
    reads the smallest line_id of each line, whatever order the files arrived in.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        b = batch.where(~F.col("text").rlike(r"^\s*$")).withColumn("_key", _line_key())
        first = b.groupBy("_key").agg(F.min(F.struct("line_id", "path", "line_no", "text")).alias("_r")).select(
            "_key", "_r.*")
        parsed = parse_features(first, keep=["_key"]).persist()
        parsed.where(F.col("reason").isNull()).select(*LAYER_COLUMNS, "_key").write.mode("append").parquet(
            f"{sink}/layer")
        _append_unseen(parsed.where(F.col("reason").isNotNull()).select("line_id", "path", "line_no", "reason", "_key"), f"{sink}/rejects", "_key")
        parsed.unpersist()

    q = (_stream_source(spark, source, max_files).writeStream.foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def upsert_pixels_incrementally(spark: SparkSession, source: str, sink: str, checkpoint: str,
                                grid: Grid = LAKE_GRID, max_files: int | None = None) -> None:
    """Stream raw pixel deliveries into a clean table keyed by
    (product, px, py, ts), applying corrections whatever their arrival order.

    The table is merge-on-read: each batch appends the newest row of every key
    that it brings to `sink/clean`, and `clean_pixel_table` reads the winner of all
    batches (newest ingested_at, then largest obs_id), so an older row arriving
    late never wins. Off-grid rows go to `sink/quarantine`, each once.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        on = grid.on_grid()
        _append_unseen(batch.where(~on), f"{sink}/quarantine", "obs_id")
        rows = batch.where(on).select(*PIXEL_COLUMNS).withColumn("value", nodata_to_null("value"))
        _newest(rows).write.mode("append").parquet(f"{sink}/clean")

    q = (_stream_source(spark, source, max_files).writeStream.foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def _newest(rows: DataFrame) -> DataFrame:
    """The row of each product, pixel and time that was delivered last."""
    best = rows.groupBy("product", "px", "py", "ts").agg(F.max(F.struct("ingested_at", "obs_id", "value")).alias("_b"))
    return best.select("product", "px", "py", "ts", F.col("_b.value").alias("value"), F.col("_b.obs_id").alias("obs_id"),
                       F.col("_b.ingested_at").alias("ingested_at"))


def clean_pixel_table(spark: SparkSession, sink: str) -> DataFrame:
    """The current row per (product, px, py, ts) of an upserted pixel table."""
    return _newest(spark.read.parquet(f"{sink}/clean"))


def write_compacted_pixels(spark: SparkSession, sink: str, out: str) -> None:
    """Write the current rows to `out`/clean, a sink without superseded rows. Later loads can
    go on there with the same streaming checkpoint; the old sink stays as it is."""
    clean_pixel_table(spark, sink).write.parquet(f"{out}/clean")


def feature_table(spark: SparkSession, sink: str) -> DataFrame:
    """The first delivery of every line of an incrementally loaded layer."""
    layer = spark.read.parquet(f"{sink}/layer")
    return layer.groupBy("_key").agg(F.min(F.struct(*LAYER_COLUMNS)).alias("_first")).select("_first.*")


def _run_folder(spark: SparkSession, job: str, source: str) -> str:
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{state_root(spark)}/zonalake-{job}-{tag}"


def incremental_feature_load(spark: SparkSession, root: str) -> DataFrame:
    """Load new feature files into the layer kept for `root` and return the
    layer. Progress lives in a checkpoint beside it, so a rerun adds nothing."""
    source = f"{root.rstrip('/')}/feature_lines.parquet"
    base = _run_folder(spark, "features", source)
    load_features_incrementally(spark, source, f"{base}/sink", f"{base}/checkpoint")
    return feature_table(spark, f"{base}/sink")


def pixel_upsert_load(spark: SparkSession, root: str) -> DataFrame:
    """Upsert new pixel delivery files into the clean table kept for `root`
    and return its current rows."""
    source = f"{root.rstrip('/')}/pixel_obs.parquet"
    base = _run_folder(spark, "pixels", source)
    upsert_pixels_incrementally(spark, source, f"{base}/sink", f"{base}/checkpoint")
    return clean_pixel_table(spark, f"{base}/sink")
