"""Groups of near-duplicate documents by b-bit MinHash.

Documents with one set of word shingles are one node. Signatures are cut into
bands; nodes with an equal band are candidates, the low bits of the minima tell
most false ones apart, and the full sets decide.

Bands of a large family of copies hold thousands of nodes, and comparing all
of them with each other is out of the question. Copies are close to what they
were copied from, so the hub of a band is the member that shares most bands
with others, and every node is first compared with one hub only, the greatest
of its bands. That links nearly everything. By
the triangle inequality two linked nodes lie on similar distances from a
common hub, so those that a hub rejects narrowly are then compared, in blocks,
with the members of that hub. Pairs of a band without a common hub are
compared directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalake.llm.minhash_signatures import HASHES, KEPT_BITS, band_keys, likeness, low_bits, minima, shingle_set
from zonalake.llm.records import restored, set_aside
from zonalake.llm.words import MIX_B, mixed, texts_as_bytes
from zonalake.operators.components import components
from zonalake.session import stored
from zonalake.sources.tables import read_table

BLOCK = 500
SIGNATURE = "n_shingles bigint, set_a bigint, set_b bigint, low array<bigint>, bands array<bigint>"


def _signed(text: bytes, n: int) -> tuple:
    shingles = shingle_set(text, n)
    if not len(shingles):
        return 0, None, None, None, None
    least = minima(shingles)
    name = np.array([mixed(shingles).sum(), mixed(shingles ^ MIX_B).sum()], np.uint64).view(np.int64)
    return len(shingles), *name.tolist(), low_bits(least).view(np.int64), band_keys(least).view(np.int64)


def signatures(text: Column | str, n: int) -> Column:
    """struct of `SIGNATURE`: size and name of the shingle set, the low bits
    of its minima, and the keys of its bands; null but for the size without words."""
    fields = [f.split(" ") for f in SIGNATURE.split(", ")]

    def sign(texts: pa.Array) -> pa.Array:
        columns = list(zip(*(_signed(t, n) for t in texts_as_bytes(texts)))) or [()] * len(fields)
        types = [pa.list_(pa.int64()) if kind.startswith("array") else pa.int64() for _, kind in fields]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [name for name, _ in fields])
    return F.arrow_udf(sign, "struct<" + ",".join(f"{name}:{kind}" for name, kind in fields) + ">")(text)


def most_minima_apart(percent: int) -> int:
    """Minima with differing low bits that leave a likeness of `percent` just
    possible. Unequal minima agree in them by chance once in 2 ** KEPT_BITS
    times; 4.5 standard deviations are allowed."""
    share = (100 - percent) / 100 * (1 - 0.5 ** KEPT_BITS)
    return int(HASHES * share + 4.5 * (HASHES * share * (1 - share)) ** 0.5) + 1


def _may_be_near(one: str, other: str, percent: int) -> Column:
    def apart(half: int) -> Column:
        planes = (F.col(one)[i].bitwiseXOR(F.col(other)[i]) for i in range(half, 2 * KEPT_BITS, 2))
        return F.bit_count(reduce(Column.bitwiseOR, planes))
    return apart(0) + apart(1) <= most_minima_apart(percent)


def compared(pairs: DataFrame, texts: DataFrame, n: int) -> DataFrame:
    """`pairs` (`u`, `v`) with `shared` and `united`, sizes of the intersection
    and the union of the full shingle sets of their texts (`node`, `text`)."""
    def side(name: str) -> DataFrame:
        return texts.select(F.col("node").alias(name), F.col("text").alias(f"text_{name}"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = lru_cache(maxsize=256)(lambda text: shingle_set(text, n))
        for batch in batches:
            found = [likeness(sets(a), sets(b)) for a, b in zip(*(texts_as_bytes(batch.column(c)) for c in ("text_u", "text_v")))]
            sizes = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column("u"), batch.column("v"), pa.array(sizes[:, 0].copy()), pa.array(sizes[:, 1].copy())],
                                             ["u", "v", "shared", "united"])
    return (pairs.join(side("u"), "u").join(side("v"), "v").select("u", "v", "text_u", "text_v")
            .mapInArrow(compare, "u bigint, v bigint, shared bigint, united bigint"))


def links_in_blocks(near: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (`u`, `v`) between members of one hub in different components.

    `near` has `hub`, `node`, `component` and `asks`, true for the nodes that
    are compared with all others of the hub. Both sides are dealt into blocks,
    and a task sees one pair of blocks.
    """
    counts = near.groupBy("hub").agg(F.ceil(F.sum(F.col("asks").cast("int")) / BLOCK).alias("ask_blocks"),
                                     F.ceil(F.count("*") / BLOCK).alias("blocks")).where("ask_blocks > 0")
    rows = near.join(counts, "hub").withColumn("own", F.xxhash64("node"))
    asking = rows.where("asks").select("hub", "node", "component", F.lit(True).alias("asks"), F.pmod("own", "ask_blocks").alias("i"),
                                       F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("j"))
    asked = rows.select("hub", "node", "component", F.lit(False).alias("asks"), F.pmod("own", "blocks").alias("j"),
                        F.explode(F.sequence(F.lit(0).cast("long"), F.col("ask_blocks") - 1)).alias("i"))

    def link(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        nodes, parts = table.column("node").to_numpy(), table.column("component").to_numpy()
        sets = [shingle_set(t, n) for t in texts_as_bytes(table.column("text").combine_chunks())]
        sizes = np.array([len(s) for s in sets])
        _, which, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        found: dict[tuple[int, int], tuple[int, int]] = {}
        order = np.argsort(which, kind="stable")  # rows of each shingle stand together
        starts, member = np.cumsum(counts) - counts, row[order]
        ends = np.cumsum(sizes)
        for q in np.flatnonzero(asks):
            held = which[ends[q] - sizes[q]:ends[q]]
            length = counts[held]
            at = np.arange(length.sum()) + np.repeat(starts[held] - np.cumsum(length) + length, length)
            shared = np.bincount(member[at], minlength=len(sets))
            near_ones = (100 * shared >= percent * (sizes[q] + sizes - shared)) & ~asks & (parts != parts[q])
            for v in np.flatnonzero(near_ones):
                found.setdefault((int(nodes[q]), int(parts[v])), (int(nodes[q]), int(nodes[v])))
        return pa.table({"u": pa.array([u for u, _ in found.values()], pa.int64()), "v": pa.array([v for _, v in found.values()], pa.int64())})
    return (asking.unionByName(asked).join(texts, "node").groupBy("hub", "i", "j").applyInArrow(link, "u bigint, v bigint"))


def _with_component(rows: DataFrame, found: DataFrame) -> DataFrame:
    return rows.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))


def near_duplicate_links(sets: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (`u`, `v`) that join all nodes of a component of the likeness graph.

    `sets` has `node`, `low` and `bands`; `docs` has `node` and `text`, and may
    repeat nodes.
    """
    bands = sets.select("node", "low", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(bands.join(shared, "band"), "bands")
    texts = stored(docs.join(members.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]), "texts")

    degrees = members.groupBy("node").agg(F.sum("n").alias("degree"))
    hubs = members.join(degrees, "node").groupBy("band").agg(F.max(F.struct("degree", "node", "low")).alias("hub"))
    pairs = (members.join(hubs, "band").where((F.col("node") != F.col("hub.node")) & _may_be_near("low", "hub.low", 2 * percent - 100))
             .groupBy(F.col("node").alias("v")).agg(F.max(F.struct("hub.degree", "hub.node")).alias("hub")).select(F.col("hub.node").alias("u"), "v"))
    # Two nodes that are both linked to a third differ from each other at most twice as much.
    tested = stored(compared(pairs, texts, n).where(100 * F.col("shared") >= (2 * percent - 100) * F.col("united")), "tested")
    linked = 100 * F.col("shared") >= percent * F.col("united")
    links = tested.where(linked).select("u", "v")
    found = stored(components(links), "components")

    ring = tested.select(F.col("u").alias("hub"), F.col("v").alias("node"), (~linked).alias("asks"))
    near = _with_component(ring.unionByName(tested.select(F.col("u").alias("hub"), F.col("u").alias("node"), F.lit(False).alias("asks")).distinct()), found)
    hub_parts = found.select(F.col("node").alias("hub"), F.col("component").alias("hub_component"))
    near = near.join(hub_parts, "hub", "left").withColumn("asks", F.col("asks") & ~F.col("component").eqNullSafe(F.coalesce("hub_component", "hub")))
    more = links_in_blocks(near.drop("hub_component"), texts, n, percent)

    # Members of a band that no common hub has brought together.
    own = ring.groupBy("node").agg(F.collect_set("hub").alias("hubs"))
    rows = _with_component(members, found).join(own, "node", "left").withColumn("hubs", F.array_append(F.coalesce("hubs", F.array().cast("array<bigint>")), F.col("node")))
    sizes = rows.groupBy("band", "component").count().groupBy("band").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("parts"))
    open_rows = rows.join(sizes.where("parts > 1"), "band")
    left = open_rows.where("component <> main").select("band", F.struct("node", "component", "low", "hubs").alias("a"))
    right = open_rows.select("band", F.struct("node", "component", "low", "hubs").alias("b"))
    rest = (left.join(right, (left["band"] == right["band"]) & (F.col("a.component") != F.col("b.component"))
                      & _may_be_near("a.low", "b.low", percent) & ~F.arrays_overlap("a.hubs", "b.hubs"))
            .select(F.least("a.node", "b.node").alias("u"), F.greatest("a.node", "b.node").alias("v")).distinct())
    return links.unionByName(more).unionByName(compared(rest, texts, n).where(linked).select("u", "v"))


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """`near_row`, `key`, `n_shingles` and `component_id` for every document.

    Two documents are linked if their sets of distinct `n`-word shingles share
    at least `percent` hundredths of their union. `component_id` is the
    smallest key that links lead to. A document without words, or with a null
    text, is linked with nothing. Repeated rows are linked with each other.
    `near_row` is `row_name(key, text)`, to join the result back.
    """
    named = docs.select(F.col(key), F.col(text).alias("text"), row_name(key, text).alias("near_row"))
    signed = stored(named.withColumn("signature", signatures("text", n)).select(key, "near_row", "signature.*"), "signatures")
    name = ["set_a", "set_b"]
    sets = stored(signed.where("n_shingles > 0").groupBy(*name)
                  .agg(F.min("near_row").alias("node"), F.min(key).alias("first_key"), F.first("low").alias("low"), F.first("bands").alias("bands")), "sets")
    links = near_duplicate_links(sets.select("node", "low", "bands"), named.select(F.col("near_row").alias("node"), "text"), n, percent)
    placed = _with_component(sets.select(*name, "node", "first_key"), components(links))
    first = placed.groupBy("component").agg(F.min("first_key").alias("component_id"))
    return (signed.select(key, "near_row", "n_shingles", *name).join(placed.join(first, "component").select(*name, "component_id"), name, "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col(key))).drop(*name))


def row_name(key: str, text: str) -> Column:
    """A number that only rows with one key and one text share."""
    return F.xxhash64(key, text)


def without_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """`docs` with one document of each group: that with the smallest key, once."""
    keep = (near_duplicates(docs, n, percent, text, key).where(F.col(key).eqNullSafe(F.col("component_id"))).select("near_row").distinct())
    rows = set_aside(docs).withColumn("near_row", row_name(f"record.`{key}`", f"record.`{text}`")).join(keep, "near_row", "left_semi")
    return rows.dropDuplicates(["near_row"]).select(*restored(docs.columns))


def grouped_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, on shingles of four words."""
    found = near_duplicates(read_table(spark, root, "documents"), n=4)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
