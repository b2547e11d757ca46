"""District history jobs: typed history tables, name validity ranges, as-of
name resolution, ancestry and stable units, and flood events per district.

Graph walks (rename chains, ancestors, connected components) run as loops of
small joins; every step is checkpointed to the shared checkpoint folder so
the lineage stays short, and each loop is bounded by the number of edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonalake.functions.text import decade_years, trimmed, year_number
from zonalake.operators.sizing import bounded_broadcast
from zonalake.plans.common import table, zones_of
from zonalake.session import materialize

LATEST = 2**31 - 1


def new_districts_typed(spark: SparkSession, root: str) -> DataFrame:
    """District creation records: blank rows and the unnamed column dropped,
    text trimmed, years and decades typed."""
    raw = table(spark, root, "new_districts")
    cols = ["state_ut", "decade", "year", "old_districts", "new_district"]
    kept = raw.where(~F.expr(" AND ".join(f"{c} IS NULL" for c in cols)))
    d_from, d_to = decade_years(F.col("decade"))
    return kept.select(trimmed(F.col("state_ut")).alias("state_ut"), d_from.alias("decade_from"),
                       d_to.alias("decade_to"), year_number(F.col("year")).alias("year"),
                       trimmed(F.col("old_districts")).alias("old_districts"),
                       trimmed(F.col("new_district")).alias("new_district"))


def name_changes_typed(spark: SparkSession, root: str) -> DataFrame:
    """Renames: blank rows and the unnamed column dropped, text trimmed,
    change type lower-cased, decades split."""
    raw = table(spark, root, "name_changes")
    cols = ["state_ut", "decade", "change_type", "old_name", "new_name"]
    kept = raw.where(~F.expr(" AND ".join(f"{c} IS NULL" for c in cols)))
    d_from, d_to = decade_years(F.col("decade"))
    return kept.select(trimmed(F.col("state_ut")).alias("state_ut"), d_from.alias("decade_from"),
                       d_to.alias("decade_to"), F.lower(trimmed(F.col("change_type"))).alias("change_type"),
                       trimmed(F.col("old_name")).alias("old_name"), trimmed(F.col("new_name")).alias("new_name"))


def load_attribute_tables(spark: SparkSession, root: str) -> DataFrame:
    """The typed district creation table."""
    return new_districts_typed(spark, root)


def write_attribute_tables(spark: SparkSession, root: str, out: str) -> None:
    new_districts_typed(spark, root).write.parquet(f"{out}/new_districts")
    name_changes_typed(spark, root).write.parquet(f"{out}/name_changes")


def _renames(spark: SparkSession, root: str) -> DataFrame:
    """state key, old and new names (trimmed, with lower-case keys) and the
    year the rename takes effect (end of its decade)."""
    r = name_changes_typed(spark, root).where(F.col("old_name").isNotNull() & F.col("new_name").isNotNull()
                                              & (F.col("old_name") != "") & (F.col("new_name") != ""))
    return r.select("state_ut", F.lower("state_ut").alias("skey"), "decade_from", F.col("decade_to").alias("eff"),
                    "old_name", F.lower("old_name").alias("okey"), "new_name", F.lower("new_name").alias("nkey"))


def _first_written(events: DataFrame) -> DataFrame:
    """skey, key -> name and state as first written (earliest year, then text)."""
    return events.groupBy("skey", "key").agg(F.min(F.struct("at", "name", "state_ut")).alias("_f")).select(
        "skey", "key", F.col("_f.name").alias("name"), F.col("_f.state_ut").alias("state_ut"),
        F.col("_f.at").alias("first_at"))


def _name_events(spark: SparkSession, root: str) -> DataFrame:
    r = _renames(spark, root)
    ends = r.select("skey", "state_ut", F.col("okey").alias("key"), F.col("old_name").alias("name"),
                    F.col("eff").alias("year"), F.lit(1).alias("kind"), F.col("decade_from").alias("at"))
    starts = r.select("skey", "state_ut", F.col("nkey").alias("key"), F.col("new_name").alias("name"),
                      F.col("eff").alias("year"), F.lit(0).alias("kind"), F.col("eff").alias("at"))
    return ends.unionByName(starts)


def name_validity_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Validity ranges of every district name implied by the renames.

    Per name, its events (start as a new name, end as an old name) are
    ordered by year (a start before an end in the same year); an end closes
    the preceding start's range, or an open-start range when none precedes;
    a start not followed by an end stays open.
    """
    ev = _name_events(spark, root)
    names = _first_written(ev)
    w = Window.partitionBy("skey", "key").orderBy("year", "kind")
    # A rename listed twice is one event.
    e = ev.select("skey", "key", "year", "kind").distinct().withColumn("_prev_kind", F.lag("kind").over(w)).withColumn("_prev_year", F.lag("year").over(w)).withColumn(
        "_next_kind", F.lead("kind").over(w))
    closed = e.where(F.col("kind") == 1).select(
        "skey", "key", F.when(F.col("_prev_kind") == 0, F.col("_prev_year")).alias("valid_from"),
        F.col("year").alias("valid_to"))
    open_ = e.where((F.col("kind") == 0) & (F.col("_next_kind").isNull() | (F.col("_next_kind") == 0))).select(
        "skey", "key", F.col("year").alias("valid_from"), F.lit(None).cast("int").alias("valid_to"))
    ranges = closed.unionByName(open_).distinct()
    return ranges.join(names, ["skey", "key"]).select("state_ut", "name", "valid_from", "valid_to")


def resolve_names_asof(spark: SparkSession, root: str, year: int = 2011, max_steps: int | None = None) -> DataFrame:
    """The name in force in `year` for every name in the rename history.

    Starting from a name at its earliest appearance, renames are applied in
    decade order: each step joins the current names to the earliest following
    rename of that name taking effect by `year`. Renames of one decade may form
    a chain too; within a decade no name is taken twice, so cycles end.
    """
    r = materialize(_renames(spark, root).where(F.col("eff") <= year))
    ev = _name_events(spark, root)
    names = _first_written(ev)
    # Earliest appearance: the decade start for a name first seen as renamed
    # away, the effect year for one first seen as a new name.
    frontier = names.select("skey", "key", F.col("key").alias("cur"), F.col("name").alias("cur_name"),
                            (F.col("first_at") - 1).alias("t"), F.array("key").alias("taken"))
    frontier = materialize(frontier)
    steps = max_steps if max_steps is not None else r.count() + 1
    for _ in range(steps):
        nxt = frontier.join(r, (frontier["skey"] == r["skey"]) & (frontier["cur"] == r["okey"])
                            & ((r["eff"] > frontier["t"]) | ((r["eff"] == frontier["t"]) & ~F.array_contains(frontier["taken"], r["nkey"])))) \
            .groupBy(frontier["skey"], frontier["key"]).agg(F.min(F.struct(r["eff"], r["nkey"], r["new_name"])).alias("_n"))
        moved = nxt.select("skey", "key", F.col("_n.nkey").alias("_cur"), F.col("_n.new_name").alias("_cur_name"),
                           F.col("_n.eff").alias("_t"))
        joined = frontier.join(moved, ["skey", "key"], "left")
        if joined.where(F.col("_t").isNotNull()).limit(1).count() == 0:
            break
        frontier = materialize(joined.select(
            "skey", "key", F.coalesce("_cur", "cur").alias("cur"), F.coalesce("_cur_name", "cur_name").alias("cur_name"),
            F.coalesce("_t", "t").alias("t"),
            F.when(F.col("_t") > F.col("t"), F.array("cur", "_cur")).when(F.col("_t") == F.col("t"), F.array_append("taken", F.col("_cur")))
            .otherwise(F.col("taken")).alias("taken")))
    final_names = names.select("skey", F.col("key").alias("cur"), F.col("name").alias("_canon"))
    out = frontier.join(names.select("skey", "key", "state_ut", "name"), ["skey", "key"]).join(
        final_names, ["skey", "cur"], "left")
    return out.select("state_ut", "name", F.coalesce("_canon", "cur_name").alias("name_in_year"))


def _known_names(records: DataFrame) -> DataFrame:
    """Per state, created district names, longest first, for parent parsing."""
    return records.groupBy("skey").agg(F.collect_set("new_district").alias("_names")).select(
        "skey", F.sort_array(F.transform("_names", lambda n: F.struct(
            (-F.length(n)).alias("neg_len"), n.alias("name"))), True).alias("_known"))


def creation_records(spark: SparkSession, root: str) -> DataFrame:
    """Creation records with parsed parent names.

    Parents come from prose such as 'A and B', 'A, B, C.' or 'A, B, and C':
    a trailing '.' is removed, names known in the state (longest first) are
    taken whole, so a name containing 'and' is not split, and the rest is
    split on commas and the word 'and'.
    """
    rec = new_districts_typed(spark, root).where(F.col("new_district").isNotNull() & (F.col("new_district") != ""))
    rec = rec.select("state_ut", F.lower("state_ut").alias("skey"), "new_district",
                     F.lower("new_district").alias("ckey"),
                     F.coalesce("year", "decade_to").alias("year"),
                     F.regexp_replace(F.coalesce("old_districts", F.lit("")), r"\.\s*$", "").alias("_text"))
    known = _known_names(rec)
    j = rec.join(known, "skey", "left")
    sep_before = r"(?i)(^|,|\band\b)\s*"
    sep_after = r"\s*(?=,|\band\b|$)"

    def take(acc, k):
        pat = F.concat(F.lit(sep_before + r"\Q"), k["name"], F.lit(r"\E" + sep_after))
        hit = F.regexp_like(acc["rest"], pat)
        return F.struct(
            F.when(hit, F.regexp_replace(acc["rest"], pat, F.lit("$1 , "))).otherwise(acc["rest"]).alias("rest"),
            F.when(hit, F.array_append(acc["found"], k["name"])).otherwise(acc["found"]).alias("found"))
    start = F.struct(F.col("_text").alias("rest"), F.array().cast("array<string>").alias("found"))
    parsed = j.select("state_ut", "skey", "new_district", "ckey", "year",
                      F.aggregate(F.coalesce("_known", F.array().cast("array<struct<neg_len:int,name:string>>")),
                                  start, take).alias("_p"))
    pieces = F.split(F.col("_p.rest"), r"(?i)\s*,\s*(?:and\s+)?|\s+and\s+")
    rest = F.filter(F.transform(pieces, lambda s: trimmed(s)),
                    lambda s: (s != "") & ~F.lower(s).isin("and"))
    rest = F.transform(rest, lambda s: F.regexp_replace(s, r"(?i)^and\s+", ""))
    return parsed.select("state_ut", "skey", "new_district", "ckey", "year",
                         F.array_distinct(F.concat(F.col("_p.found"), rest)).alias("parents"))


def _parent_edges(spark: SparkSession, root: str) -> DataFrame:
    rec = creation_records(spark, root)
    return rec.select("state_ut", "skey", "new_district", "ckey", "year", F.explode("parents").alias("parent")).select(
        "state_ut", "skey", "new_district", "ckey", "year", "parent", F.lower("parent").alias("pkey"))


def district_history_graph(spark: SparkSession, root: str, max_depth: int | None = None) -> DataFrame:
    """Every (state, district, ancestor) reachable through parent links to
    older creations, with the smallest depth (1 = direct parent).

    A breadth-first walk: each round joins the newest frontier to the
    creations of each node that are older than the record it was reached
    from, and checkpoints. A pair is visited again only when it is reached
    from a later record than before, which opens more of its creations. Depth
    is bounded by the number of records, so cycles end.
    """
    edges = materialize(_parent_edges(spark, root))
    recs = edges.select("skey", "ckey", "year").distinct()
    pair = ["state_ut", "skey", "dkey", "district", "akey"]
    # A record without a year counts as latest: every dated creation is older.
    first = edges.select("state_ut", "skey", F.col("ckey").alias("dkey"), F.col("new_district").alias("district"),
                         F.col("pkey").alias("akey"), F.col("parent").alias("ancestor"), F.lit(1).alias("depth"),
                         F.coalesce("year", F.lit(LATEST)).alias("_y"))
    older = edges.where(F.col("year").isNotNull()).select(
        "skey", F.col("ckey").alias("akey"), F.col("year").alias("_ay"), F.col("pkey").alias("_nkey"), F.col("parent").alias("_nname"))
    seen = materialize(first.groupBy(*pair).agg(
        F.min("ancestor").alias("ancestor"), F.min("depth").alias("depth"), F.max("_y").alias("_y")))
    frontier = seen
    limit = max_depth if max_depth is not None else recs.count() + 1
    for depth in range(2, limit + 1):
        step = frontier.select(*pair, "_y").join(older, ["skey", "akey"]).where(F.col("_ay") < F.col("_y"))
        nxt = step.select("state_ut", "skey", "dkey", "district", F.col("_nkey").alias("akey"),
                          F.col("_nname").alias("ancestor"), F.lit(depth).alias("depth"), F.col("_ay").alias("_y"))
        found = nxt.groupBy(*pair).agg(
            F.min("ancestor").alias("ancestor"), F.min("depth").alias("depth"), F.max("_y").alias("_y"))
        kept = seen.groupBy(*pair).agg(F.max("_y").alias("_kept"))
        new = materialize(found.join(kept, pair, "left").where(
            F.col("_kept").isNull() | (F.col("_y") > F.col("_kept"))).drop("_kept"))
        if new.limit(1).count() == 0:
            break
        seen = materialize(seen.unionByName(new))
        frontier = new
    nearest = seen.where(F.col("dkey") != F.col("akey")).groupBy(*pair).agg(F.min(F.struct("depth", "ancestor")).alias("_n"))
    return nearest.select("state_ut", "district", F.col("_n.ancestor").alias("ancestor"), F.col("_n.depth").cast("int").alias("depth"))


def stable_units(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of districts linked by any split or merge.

    Label propagation: every name starts with its own lower-cased name and
    repeatedly takes the smallest label among its neighbours until nothing
    changes; each round is checkpointed. unit_id is the smallest lower-cased
    name of the component and size its member count.
    """
    e = _parent_edges(spark, root)
    pairs = e.select("skey", F.col("ckey").alias("a"), F.col("pkey").alias("b"))
    und = materialize(pairs.unionByName(pairs.select("skey", F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    nodes_named = e.select("state_ut", "skey", F.col("ckey").alias("key"), F.col("new_district").alias("name")).unionByName(
        e.select("state_ut", "skey", F.col("pkey").alias("key"), F.col("parent").alias("name")))
    nodes = nodes_named.groupBy("skey", "key").agg(F.min("state_ut").alias("state_ut"), F.min("name").alias("district"))
    labels = materialize(nodes.select("skey", "key", F.col("key").alias("label")))
    for _ in range(und.count() + 1):
        prop = und.join(labels.withColumnRenamed("key", "b"), ["skey", "b"]).groupBy("skey", "a").agg(
            F.min("label").alias("_l"))
        upd = labels.join(prop.withColumnRenamed("a", "key"), ["skey", "key"], "left").select(
            "skey", "key", "label", F.least("label", F.coalesce("_l", "label")).alias("_new"))
        upd = materialize(upd)
        if upd.where(F.col("_new") < F.col("label")).limit(1).count() == 0:
            break
        labels = materialize(upd.select("skey", "key", F.col("_new").alias("label")))
    sizes = labels.groupBy("skey", "label").agg(F.count("*").alias("size"))
    return nodes.join(labels, ["skey", "key"]).join(sizes, ["skey", "label"]).select(
        "state_ut", "district", F.col("label").alias("unit_id"), "size")


def events_in_named_zones(events: DataFrame, zones: DataFrame, columns: list[str]) -> DataFrame:
    """`zone_uid` and `columns` of each event for every zone that its text names, once.

    The prose in `districts` is split on commas and 'and', and names are matched
    within the event's state, whatever their case.
    """
    names = events.where(F.col("districts").isNotNull()).select(
        *columns, F.lower(trimmed(F.col("state"))).alias("_st"), F.explode(F.split("districts", r"(?i)\s*,\s*(?:and\s+)?|\s+and\s+")).alias("_d"))
    names = names.select("*", F.lower(trimmed(F.regexp_replace("_d", r"(?i)^and\s+", ""))).alias("_dn")).where(
        F.col("_dn") != "")
    named = zones.select("zone_uid", F.lower(trimmed(F.col("zone_name"))).alias("_dn"), F.lower(trimmed(F.col("state_name"))).alias("_st"))
    return names.join(bounded_broadcast(named), ["_dn", "_st"]).select("zone_uid", *columns).distinct()


def events_by_zone_period(spark: SparkSession, root: str) -> DataFrame:
    """Flood events and flooded days per 2011 district, year and cause.

    Each event is clipped to every calendar year it spans; flooded days are the
    union of the clipped intervals (gaps-and-islands over a running max),
    overlaps counted once.
    """
    ev = table(spark, root, "flood_events").where(F.col("end_date").isNotNull() & (F.col("end_date") >= F.col("start_date")))
    ev = ev.withColumn("cause", F.coalesce(F.lower("main_cause"), F.lit("unknown")))
    hits = events_in_named_zones(ev, zones_of(spark, root), ["event_id", "cause", "start_date", "end_date"])
    years = hits.select("*", F.explode(F.sequence(F.year("start_date"), F.year("end_date"))).alias("year"))
    clipped = years.select(
        "zone_uid", "event_id", "cause", F.col("year").cast("int").alias("year"),
        F.greatest("start_date", F.make_date("year", F.lit(1), F.lit(1))).alias("s"),
        F.least("end_date", F.make_date("year", F.lit(12), F.lit(31))).alias("e"))
    w = Window.partitionBy("zone_uid", "year", "cause").orderBy("s", "e")
    prev_end = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    isl = clipped.withColumn("_new", F.when(prev_end.isNull() | (F.col("s") > prev_end), 1).otherwise(0)).withColumn(
        "_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    spans = isl.groupBy("zone_uid", "year", "cause", "_island").agg(
        (F.datediff(F.max("e"), F.min("s")) + 1).alias("_days"))
    days = spans.groupBy("zone_uid", "year", "cause").agg(F.sum("_days").cast("long").alias("flooded_days"))
    counts = clipped.groupBy("zone_uid", "year", "cause").agg(F.countDistinct("event_id").alias("events"))
    return counts.join(days, ["zone_uid", "year", "cause"]).select("zone_uid", "year", "cause", "events", "flooded_days")
