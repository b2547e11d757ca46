"""Dataset manifests: strict parsing, validation and normalisation.

A manifest is one `metadata.json` document per dataset folder. Bodies are
parsed to VARIANT, so a JSON null (present) stays distinct from a missing key
and the free-form unions (licence as text or object, storage as text or
object) are inspected by type without a fixed schema. Each step is its own
`select`, so every value is computed once per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonalake.functions.jsondoc import (as_string, field, is_blank, kind_from_schema, object_keys, strip_bom,
                                        wrapped_parse)

# Keys every manifest must have, in the order violations are reported.
REQUIRED_KEYS = ["name", "title", "description", "category", "coverage", "sources",
                 "license", "formats", "coordinate_system", "storage"]
# Accepted storage modes when storage is given as text.
STORAGE_MODES = ["repo", "release", "both", "external"]

FILE_ENTRY = "array<struct<filename:string,name:string,format:string,size:string,storage:string,release_tag:string>>"
RULE_ROWS = "array<struct<rule:string,item:int>>"
# Top-level values examined by validation and normalisation.
SECTIONS = ["coverage", "sources", "license", "formats", "storage"]


def let(value: Column, body) -> Column:
    """Evaluate `body(x)` with x bound to `value`, computed once.

    A one-element transform acts as a local binding: `body` may refer to x
    many times without copying the expression that produced it, which keeps
    plans small when Catalyst pushes filters through projections.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def parse_manifests(docs: DataFrame) -> DataFrame:
    """path, doc (VARIANT object or null), reason (null when usable).

    reason is 'empty' for blank bodies, 'not_object' for a valid document
    whose root is not an object, and 'invalid' for anything else that is not
    exactly one JSON document. One leading byte-order mark is ignored.
    """
    def classify(text):
        def with_wrapped(w):
            one = F.coalesce((F.try_variant_get(w, "$[1]", "string") == F.lit("__end__"))
                             & F.try_variant_get(w, "$[2]", "variant").isNull(), F.lit(False))

            def with_value(v):
                reason = (F.when(is_blank(text), "empty").when(v.isNull(), "invalid")
                          .when(~F.schema_of_variant(v).startswith("OBJECT"), "not_object"))
                return F.struct(F.when(reason.isNull(), v).alias("doc"), reason.alias("reason"))
            return let(F.when(one, F.try_variant_get(w, "$[0]", "variant")), with_value)
        return let(wrapped_parse(text), with_wrapped)

    parsed = docs.select("path", let(strip_bom(F.col("body")), classify).alias("_p"))
    return parsed.select("path", F.col("_p.doc").alias("doc"), F.col("_p.reason").alias("reason"))


def _sections(parsed: DataFrame) -> DataFrame:
    """Adds, per section key, its VARIANT (`v_<k>`), its kind (`k_<k>`) and,
    for object-valued sections, its key map (`m_<k>`)."""
    d = F.col("doc")
    s1 = parsed.select("*", *[field(d, f"$.{k}").alias(f"v_{k}") for k in SECTIONS],
                       object_keys("doc").alias("_keys"))
    s2 = s1.select("*", *[F.schema_of_variant(f"v_{k}").alias(f"s_{k}") for k in SECTIONS])
    return s2.select("*", *[kind_from_schema(f"s_{k}").alias(f"k_{k}") for k in SECTIONS],
                     *[object_keys(f"v_{k}").alias(f"m_{k}") for k in SECTIONS])


def _has_keys(m: str, keys: list[str]) -> Column:
    cond = F.col(m).isNotNull()
    for k in keys:
        cond = cond & F.map_contains_key(F.col(m), F.lit(k))
    return F.coalesce(cond, F.lit(False))


def _rows(rule: str, cond: Column) -> Column:
    one = F.array(F.struct(F.lit(rule).alias("rule"), F.lit(None).cast("int").alias("item")))
    return F.when(cond, one).otherwise(F.array().cast(RULE_ROWS))


def validate_manifests(parsed: DataFrame) -> DataFrame:
    """One row (path, rule, item, seq) per violation; seq counts from 0 per manifest.

    Rules, in order: parse (alone when the body is not one JSON object), one
    missing_key per absent required key, then for present keys: coverage,
    sources (plus one row per bad item, with its index), license, formats,
    storage.
    """
    s = _sections(parsed)
    s = s.select("*",
                 F.try_variant_get("v_sources", "$", "array<variant>").alias("_src"),
                 F.try_variant_get("v_formats", "$", "array<variant>").alias("_fmt"),
                 field(F.col("v_storage"), "$.repo_files").alias("_rf"),
                 field(F.col("v_storage"), "$.release_tag").alias("_rt"),
                 as_string("v_license").alias("_lic"),
                 as_string("v_storage").alias("_sto"))
    s = s.select("*", kind_from_schema_expr("_rf").alias("_rfk"), kind_from_schema_expr("_rt").alias("_rtk"))
    present = {k: F.map_contains_key(F.col("_keys"), F.lit(k)) for k in REQUIRED_KEYS}
    bad_items = F.transform(
        F.filter(F.transform("_src", lambda x, i: F.struct(
            F.coalesce(_item_ok(x), F.lit(False)).alias("ok"), i.alias("i"))), lambda x: ~x["ok"]),
        lambda x: F.struct(F.lit("sources").alias("rule"), x["i"].cast("int").alias("item")))
    lic_ok = F.when(F.col("k_license") == "string", ~is_blank(F.col("_lic"))).otherwise(
        _has_keys("m_license", ["id", "name", "url"]))
    sto_ok = F.when(F.col("k_storage") == "string", F.col("_sto").isin(STORAGE_MODES)).otherwise(
        _has_keys("m_storage", ["repo_files", "release_tag"])
        & F.coalesce(F.col("_rfk") == "boolean", F.lit(False))
        & F.coalesce(F.col("_rtk").isin("string", "null"), F.lit(False)))
    pieces = [_rows("missing_key", ~present[k]) for k in REQUIRED_KEYS]
    pieces += [
        _rows("coverage", present["coverage"] & ~_has_keys("m_coverage", ["spatial"])),
        _rows("sources", present["sources"] & ~F.coalesce(F.size("_src") > 0, F.lit(False))),
        F.when(F.col("_src").isNotNull(), bad_items).otherwise(F.array().cast(RULE_ROWS)),
        _rows("license", present["license"] & ~F.coalesce(lic_ok, F.lit(False))),
        _rows("formats", present["formats"] & ~F.coalesce(F.size("_fmt") > 0, F.lit(False))),
        _rows("storage", present["storage"] & ~F.coalesce(sto_ok, F.lit(False))),
    ]
    rules = F.when(F.col("reason").isNotNull(), _rows("parse", F.lit(True))).otherwise(F.concat(*pieces))
    out = s.select("path", F.posexplode(rules).alias("seq", "r"))
    return out.select("path", F.col("r.rule").alias("rule"), F.col("r.item").alias("item"),
                      F.col("seq").cast("int").alias("seq"))


def kind_from_schema_expr(v: str) -> Column:
    """Kind of a VARIANT column (see kind_from_schema), computed inline."""
    s = F.schema_of_variant(v)
    return (F.when(F.col(v).isNull(), None).when(s.startswith("OBJECT"), "object")
            .when(s.startswith("ARRAY"), "array").when(s == "STRING", "string")
            .when(s == "BOOLEAN", "boolean").when(s == "VOID", "null").otherwise("number"))


def _item_ok(x: Column) -> Column:
    m = F.try_variant_get(x, "$", "map<string,variant>")
    return (m.isNotNull() & F.map_contains_key(m, F.lit("name")) & F.map_contains_key(m, F.lit("url"))
            & F.map_contains_key(m, F.lit("authority")))


def _typed(v: Column, schema: str, target: str) -> Column:
    """The value cast to `target` only when its VARIANT type is `schema`."""
    return F.when(F.schema_of_variant(v) == schema, F.try_variant_get(v, "$", target))


def normalize_manifests(parsed: DataFrame) -> DataFrame:
    """Catalog columns of each usable manifest.

    storage: text passes through; missing or null gives 'repo'; an object
    gives 'both', 'release' or 'repo' from its tag, its repo_files flag and
    the storage marks of declared files. release_tag: the storage tag if
    non-empty, else the first non-empty file tag. license_id: the text, or
    license.id, else ''. Missing or non-text name, title, description and
    category give ''.

    The whole derivation is one let-bound expression per document, so later
    filters that Catalyst pushes down copy it once, not once per use.
    """
    def from_doc(d):
        raw = F.struct(
            *[F.coalesce(_typed(field(d, f"$.{k}"), "STRING", "string"), F.lit("")).alias(k)
              for k in ("name", "title", "description", "category")],
            F.schema_of_variant(field(d, "$.storage")).alias("sto_schema"),
            F.schema_of_variant(field(d, "$.license")).alias("lic_schema"),
            F.try_variant_get(d, "$.storage", "string").alias("sto_text"),
            F.try_variant_get(d, "$.license", "string").alias("lic_text"),
            _typed(field(d, "$.storage.release_tag"), "STRING", "string").alias("own_tag"),
            _typed(field(d, "$.storage.repo_files"), "BOOLEAN", "boolean").alias("repo_flag"),
            _typed(field(d, "$.license.id"), "STRING", "string").alias("lic_id"),
            F.try_variant_get(d, "$.files", FILE_ENTRY).alias("files"),
            F.try_variant_get(d, "$.formats", "array<string>").alias("formats"),
        )

        def derive(r):
            own = r["own_tag"]
            has_own = F.coalesce(own.isNotNull() & (own != ""), F.lit(False))
            rel = has_own | F.coalesce(F.exists(r["files"], lambda f: f["storage"] == "release"), F.lit(False))
            repo = F.coalesce(r["repo_flag"], F.lit(False)) | F.coalesce(
                F.exists(r["files"], lambda f: f["storage"] == "repo"), F.lit(False))
            file_tag = F.try_element_at(F.filter(F.transform(r["files"], lambda f: f["release_tag"]),
                                                 lambda t: t.isNotNull() & (t != "")), F.lit(1))
            sto = r["sto_schema"]
            storage = (F.when(sto == "STRING", r["sto_text"]).when(sto.isNull() | (sto == "VOID"), "repo")
                       .when(rel & repo, "both").when(rel, "release").otherwise("repo"))
            licence = F.coalesce(F.when(r["lic_schema"] == "STRING", r["lic_text"]), r["lic_id"], F.lit(""))
            return F.struct(
                r["name"].alias("name"), r["title"].alias("title"), r["description"].alias("description"),
                r["category"].alias("category"), storage.alias("storage"),
                F.when(has_own, own).otherwise(file_tag).alias("release_tag"),
                licence.alias("license_id"), r["formats"].alias("formats"), r["files"].alias("files"))
        return let(raw, derive)

    n = parsed.where(F.col("reason").isNull()).select(
        "path", F.regexp_replace("path", "/metadata\\.json$", "").alias("dataset_path"),
        let(F.col("doc"), from_doc).alias("_n"))
    return n.select("path", "dataset_path", "_n.*")
