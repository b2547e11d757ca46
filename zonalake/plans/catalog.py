"""Catalog jobs: parse, validate and index the lake's manifests and files,
then publish a sorted catalog with each dataset's file list.

Prefix relations (which dataset folder holds which file) are turned into
equi-joins by exploding each file path into its ancestor folders, so no job
compares every file with every dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalake.functions.formats import HOUSEKEEPING_FILES, base_name, catalog_format, label_bytes, size_label
from zonalake.plans.common import table
from zonalake.session import materialize
from zonalake.sources.listings import latest_assets
from zonalake.sources.manifests import normalize_manifests, parse_manifests, validate_manifests

# Base of raw file downloads from the lake's repository.
RAW_BASE_URL = "https://raw.example.org/lake/main/"
# Base of release pages; a record's distribution URL is this plus its tag.
RELEASE_PAGE_URL = "https://files.example.org/releases/tag/"
# Base of release asset downloads: <base><tag>/<name>.
RELEASE_DOWNLOAD_URL = "https://files.example.org/"

# Display order of catalog categories; others follow sorted by code point.
CATEGORY_ORDER = ["administrative", "census", "electoral", "infrastructure", "water", "environment",
                  "remote-sensing", "urban", "buildings", "energy", "postal", "survey", "external",
                  "health", "agriculture"]


def parsed_manifests(spark: SparkSession, root: str) -> DataFrame:
    return parse_manifests(table(spark, root, "manifest_docs"))


def read_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Every manifest with whether it is exactly one JSON object, why not,
    and its number of top-level keys."""
    p = parsed_manifests(spark, root)
    keys = F.size(F.try_variant_get("doc", "$", "map<string,variant>"))
    return p.select("path", F.col("reason").isNull().alias("ok"), "reason",
                    F.when(F.col("reason").isNull(), keys).cast("int").alias("keys"))


def write_manifests(spark: SparkSession, root: str, out: str) -> None:
    """Write the verdict on every manifest, the set-aside table of bad ones and their count."""
    read_manifests(spark, root).write.parquet(f"{out}/manifests")
    bad = spark.read.parquet(f"{out}/manifests").where(~F.col("ok")).select("path", "reason")
    bad.write.parquet(f"{out}/rejects")
    bad.agg(F.count("*").alias("bad")).write.json(f"{out}/summary")


def manifest_validation_run(spark: SparkSession, root: str) -> DataFrame:
    """One row per violation per manifest, in rule order."""
    return validate_manifests(parsed_manifests(spark, root))


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    """checked, passed, failed and the overall failure flag, in one row."""
    return _summary(table(spark, root, "manifest_docs"), manifest_validation_run(spark, root))


def _summary(manifests: DataFrame, violations: DataFrame) -> DataFrame:
    docs = manifests.select("path")
    failing = violations.select("path").distinct().withColumn("_bad", F.lit(True))
    per = docs.join(failing, "path", "left")
    return per.agg(
        F.count("*").alias("checked"),
        F.count_if(F.col("_bad").isNull()).alias("passed"),
        F.count_if(F.col("_bad").isNotNull()).alias("failed"),
    ).withColumn("any_failed", F.col("failed") > 0)


def write_validation(spark: SparkSession, root: str, out: str) -> bool:
    """Write violations and the summary; returns True when any manifest fails."""
    manifest_validation_run(spark, root).write.parquet(f"{out}/violations")
    violations = spark.read.parquet(f"{out}/violations")
    _summary(table(spark, root, "manifest_docs"), violations).write.json(f"{out}/summary")
    return bool(spark.read.json(f"{out}/summary").first()["any_failed"])


def catalog_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Normalised usable manifests, materialised once: catalog jobs read this
    dimension-sized table several times."""
    return materialize(normalize_manifests(parsed_manifests(spark, root)))


def catalog_facets(spark: SparkSession, root: str) -> DataFrame:
    """Datasets per category in display order, plus the total as 'all'."""
    ds = catalog_datasets(spark, root)
    counts = ds.rollup("category").agg(F.count("*").alias("datasets"), F.grouping_id().alias("_g"))
    counts = counts.select(F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("category")).alias("category"),
                           "datasets", "_g")
    order = F.create_map(*[x for i, c in enumerate(CATEGORY_ORDER, start=1) for x in (F.lit(c), F.lit(i))])
    fixed = F.element_at(order, F.col("category"))
    # The aggregated table has one row per distinct category, so ranking the
    # remaining categories in a single window is bounded by that count.
    from pyspark.sql import Window
    others = F.dense_rank().over(Window.orderBy(F.when(fixed.isNull() & (F.col("_g") == 0), F.col("category"))))
    ord_ = (F.when(F.col("_g") == 1, F.lit(0)).when(fixed.isNotNull(), fixed)
            .otherwise(F.lit(len(CATEGORY_ORDER)) + others - 1))
    return counts.select("category", "datasets", ord_.cast("int").alias("ord"))


def search_catalog(spark: SparkSession, root: str, category: str = "all", query: str = "river") -> DataFrame:
    """Datasets in a category (or 'all') whose title or description contains
    the trimmed, lower-cased query as a literal substring."""
    q = query.strip().lower()
    ds = catalog_datasets(spark, root)
    cond = F.lit(True) if category == "all" else (F.col("category") == F.lit(category))
    if q:
        cond = cond & (F.lower("title").contains(F.lit(q)) | F.lower("description").contains(F.lit(q)))
    return ds.where(cond).select("path", "name", "category", "title")


def export_catalog_records(spark: SparkSession, root: str, release_page_url: str = RELEASE_PAGE_URL) -> DataFrame:
    """schema.org Dataset records of every usable manifest."""
    ds = catalog_datasets(spark, root)
    tag = F.col("release_tag")
    return ds.select(
        "path", F.lit("Dataset").alias("record_type"), "name", "description",
        F.coalesce(F.array_join("formats", ", "), F.lit("")).alias("keywords"),
        F.col("license_id").alias("license"),
        F.when(tag.isNotNull() & (tag != ""), F.concat(F.lit(release_page_url), tag)).alias("distribution_url"),
    )


def write_catalog_records(spark: SparkSession, root: str, out: str) -> None:
    """The same records as JSON lines and as Parquet."""
    export_catalog_records(spark, root).write.parquet(f"{out}/parquet")
    spark.read.parquet(f"{out}/parquet").write.json(f"{out}/json")


def label_to_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Declared size labels of manifest file entries turned into bytes."""
    ds = catalog_datasets(spark, root).where(F.col("files").isNotNull())
    return ds.select("path", F.posexplode("files").alias("pos", "f")).select(
        "path", F.col("pos").cast("int").alias("pos"),
        F.coalesce("f.filename", "f.name").alias("name"),
        F.col("f.size").alias("size_label"), label_bytes(F.col("f.size")).alias("bytes"))


def _not_housekeeping(path_col: str = "path"):
    return ~base_name(F.col(path_col)).isin(HOUSEKEEPING_FILES)


def dataset_files(spark: SparkSession, root: str, datasets: DataFrame | None = None) -> DataFrame:
    """dataset_path, rel_path, bytes for every lake file under a dataset folder.

    Each distinct folder that holds files is exploded into its ancestors and
    equi-joined to the dataset folders, so nested datasets each list the file.
    Files then meet the datasets above their own folder: top folders, which
    are ancestors of every file, never gather the files themselves in one task.
    """
    if datasets is None:
        datasets = table(spark, root, "manifest_docs").select(
            F.regexp_replace("path", "/metadata\\.json$", "").alias("dataset_path"))
    own_folder = F.when(F.contains("path", F.lit("/")), F.expr(
        "substring(path, 1, length(path) - length(substring_index(path, '/', -1)) - 1)"))
    files = table(spark, root, "lake_files").select("path", "bytes", own_folder.alias("folder")).where(_not_housekeeping())
    above = files.select("folder").where(F.col("folder").isNotNull()).distinct().select("folder", F.explode(F.expr(
        "transform(sequence(1, size(split(folder, '/'))), _i -> array_join(slice(split(folder, '/'), 1, _i), '/'))"
    )).alias("dataset_path")).join(datasets.distinct(), "dataset_path")
    j = files.join(above, "folder")
    rel = F.expr("substring(path, length(dataset_path) + 2)")
    return j.select("dataset_path", rel.alias("rel_path"), "bytes").where(F.col("rel_path") != "metadata.json")


def inventory_files(spark: SparkSession, root: str) -> DataFrame:
    """Files under each dataset folder with relative path and bytes."""
    return dataset_files(spark, root)


def profile_files(spark: SparkSession, root: str, raw_base_url: str = RAW_BASE_URL) -> DataFrame:
    """Format, size label and download URL of every listed lake file."""
    files = table(spark, root, "lake_files")
    return files.select("path", catalog_format(base_name(F.col("path"))).alias("format"), "bytes",
                        size_label(F.col("bytes")).alias("size_label"),
                        F.concat(F.lit(raw_base_url), F.col("path")).alias("download_url"))


def lake_storage_report(spark: SparkSession, root: str) -> DataFrame:
    """Files and bytes per category and format under data/<category>/, with
    one total row per category (format null), from a single ROLLUP."""
    files = table(spark, root, "lake_files").where(_not_housekeeping())
    parts = F.split("path", "/")
    files = files.where((F.try_element_at(parts, F.lit(1)) == "data") & (F.size(parts) >= 3)).select(
        F.try_element_at(parts, F.lit(2)).alias("category"), catalog_format(base_name(F.col("path"))).alias("format"),
        "path", "bytes")
    rolled = files.rollup("category", "format").agg(
        F.count("*").alias("files"), F.sum("bytes").cast("long").alias("bytes"), F.grouping_id().alias("_g"))
    return rolled.where(F.col("_g") < 3).select("category", "format", "files", "bytes")


def file_sources(spark: SparkSession, root: str, datasets: DataFrame) -> DataFrame:
    """Per dataset, which source its files come from: 'declared' (a non-empty
    declared list), else 'scanned' (files under its folder), else 'assets'
    (release assets of its tag), else none; external datasets get none.

    Decided on dataset-level counts, so file rows are never shuffled to pick
    a source; the counts are small aggregates joined to the datasets.
    """
    scanned = dataset_files(spark, root, datasets.select("dataset_path")).groupBy("dataset_path").agg(
        F.count("*").alias("n_scanned"))
    assets = latest_assets(table(spark, root, "release_listings"), "source", first_name_only=False).groupBy(
        "tag").agg(F.count("*").alias("n_assets"))
    ds = datasets.select("dataset_path", "release_tag", "storage",
                         F.coalesce(F.size("files"), F.lit(0)).alias("n_declared"))
    j = ds.join(scanned, "dataset_path", "left").join(assets, ds["release_tag"] == assets["tag"], "left")
    n_s, n_a = F.coalesce("n_scanned", F.lit(0)), F.coalesce("n_assets", F.lit(0))
    source = (F.when(F.col("storage") == "external", None).when(F.col("n_declared") > 0, "declared")
              .when(n_s > 0, "scanned").when(n_a > 0, "assets"))
    count = (F.when(source == "declared", F.col("n_declared")).when(source == "scanned", n_s)
             .when(source == "assets", n_a).otherwise(0))
    return j.select("dataset_path", "release_tag", source.alias("source"), count.cast("long").alias("file_count"))


def resolve_files(spark: SparkSession, root: str, datasets: DataFrame,
                  raw_base_url: str = RAW_BASE_URL, release_download_url: str = RELEASE_DOWNLOAD_URL) -> DataFrame:
    """File entries attached to each dataset by the priority in `file_sources`:
    dataset_path, sort_key, name, format, size (label), storage, download_url."""
    src = materialize(file_sources(spark, root, datasets))
    declared = datasets.join(src.where(F.col("source") == "declared").select("dataset_path"), "dataset_path", "left_semi")
    declared = declared.select("dataset_path", "release_tag", F.posexplode("files").alias("pos", "f")).select(
        "dataset_path",
        F.array(F.lpad(F.col("pos").cast("string"), 10, "0")).alias("sort_key"),
        F.coalesce("f.filename", "f.name").alias("name"),
        F.col("f.format").alias("format"), F.col("f.size").alias("size"),
        F.coalesce("f.storage", F.lit("repo")).alias("storage"),
        F.coalesce("f.release_tag", "release_tag").alias("_tag"))
    declared = declared.withColumn("download_url", F.when(
        F.col("storage") == "release", F.concat_ws("/", F.concat(F.lit(release_download_url), "_tag"), "name")).when(
        F.col("storage") == "repo", F.concat(F.lit(raw_base_url), F.concat_ws("/", "dataset_path", "name")))).drop("_tag")
    scan_ds = src.where(F.col("source") == "scanned").select("dataset_path")
    scanned = dataset_files(spark, root, scan_ds).select(
        "dataset_path",
        # A folder's files sort before its subfolders: tag each level.
        F.expr("transform(split(rel_path, '/'), (_p, _i) -> "
               "concat(CASE WHEN _i = size(split(rel_path, '/')) - 1 THEN '0' ELSE '1' END, _p))").alias("sort_key"),
        F.col("rel_path").alias("name"), catalog_format(base_name(F.col("rel_path"))).alias("format"),
        size_label(F.col("bytes")).alias("size"), F.lit("repo").alias("storage"),
        F.concat(F.lit(raw_base_url), F.concat_ws("/", "dataset_path", "rel_path")).alias("download_url"))
    assets = latest_assets(table(spark, root, "release_listings"), "source", first_name_only=False)
    released = src.where(F.col("source") == "assets").select("dataset_path", F.col("release_tag").alias("tag")).join(
        assets, "tag").select(
        "dataset_path", F.array(F.lpad(F.col("pos").cast("string"), 10, "0")).alias("sort_key"),
        "name", catalog_format(F.col("name")).alias("format"), size_label(F.coalesce("size", F.lit(0))).alias("size"),
        F.lit("release").alias("storage"), F.col("url").alias("download_url"))
    return declared.unionByName(scanned).unionByName(released)


CATALOG_COLUMNS = ["dataset_path", "name", "title", "category", "storage", "release_tag", "license_id", "file_count"]


def catalog_build(spark: SparkSession, root: str) -> DataFrame:
    """One catalog row per usable manifest with its resolved file count."""
    ds = catalog_datasets(spark, root)
    counts = file_sources(spark, root, ds).select("dataset_path", "file_count")
    return ds.join(counts, "dataset_path", "left").select(
        "dataset_path", "name", "title", "category", "storage", "release_tag", "license_id",
        F.coalesce("file_count", F.lit(0)).cast("long").alias("file_count"))


def write_catalog(spark: SparkSession, root: str, out: str) -> None:
    """Publish the quarantine of unparseable manifests and the catalog, sorted
    by category, name and path, with each dataset's ordered file list nested."""
    parsed = parsed_manifests(spark, root)
    parsed.where(F.col("reason").isNotNull()).select("path", "reason").write.parquet(f"{out}/quarantine")
    ds = catalog_datasets(spark, root)
    files = resolve_files(spark, root, ds)
    nested = files.groupBy("dataset_path").agg(F.array_sort(F.collect_list(F.struct(
        "sort_key", "name", "format", "size", "storage", "download_url"))).alias("_files")).select(
        "dataset_path", F.transform("_files", lambda f: f.dropFields("sort_key")).alias("files"))
    cat = ds.drop("files").join(nested, "dataset_path", "left").withColumn(
        "file_count", F.coalesce(F.size("files"), F.lit(0)).cast("long"))
    cat.orderBy("category", "name", "path").write.parquet(f"{out}/catalog")
