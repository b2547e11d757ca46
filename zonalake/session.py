"""Session helpers: settings every job in this package expects."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on. Timestamps in the lake are UTC, so calendar
# years and months must be taken in UTC; AQE coalesces the small shuffles of
# dimension-sized tables and splits skewed ones.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "zonalake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    Iterative jobs cut their lineage there. Raises when no folder is set,
    because a machine-local fallback would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; iterative jobs need a shared checkpoint folder")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and return a DataFrame reading the stored result.

    Used for small derived tables that a job reads several times (parsed
    manifests, zone indexes), so their expressions are planned and evaluated
    once. The result is written to the shared checkpoint folder, which cuts
    the lineage and survives lost executors.
    """
    shared_dir(df.sparkSession)
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shared_dir(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`, which the driver and all executors see.

    A local session (one machine, one process) gets a folder of its own when
    the setting is missing. On a cluster a missing setting is an error, since
    executors could not read each other's files.
    """
    sc = spark.sparkContext
    configured = (spark.conf.get("spark.checkpoint.dir", None)
                  or sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir())
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local[") and sc.master != "local":
        raise RuntimeError("spark.checkpoint.dir is not set; this job needs a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="zonalake-"))
    return sc.getCheckpointDir().rstrip("/")


def new_shared_folder(spark: SparkSession, name: str) -> str:
    """A path below the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written as a Parquet table in the shared folder and read back.

    Cuts the lineage: what a lost executor held is read again, not computed
    again. Columnar files take a fraction of the space of a checkpoint. They
    stay until the owner of the shared folder clears it.
    """
    spark = df.sparkSession
    path = new_shared_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
