"""Cut a corpus into shards of nearly equal bytes without parting equal texts.

Texts are hashed into a fixed number of ordered groups, so equal texts always
share one. The smallest capacity with which the groups, kept in order, fit
into the wanted number of shards is found by binary search; each guess is
checked by filling shards greedily. The shards are then cut within that
capacity, each as near to its even share as the rest allows.

The list of group sizes has a fixed length whatever the size of the corpus,
so the search runs as one SQL expression over one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonalake.session import stored
from zonalake.sources.tables import read_table

GROUPS = 1 << 16
CELLS = 64


def _long(value: int) -> Column:
    return F.lit(value).cast("long")


def _shards_needed(sizes: Column, capacity: Column) -> Column:
    """Shards that greedy filling takes at this capacity."""
    def add(state: Column, size: Column) -> Column:
        fits = state["fill"] + size <= capacity
        return F.struct((state["shards"] + F.when(fits, 0).otherwise(1)).cast("long").alias("shards"),
                        (F.when(fits, state["fill"]).otherwise(0) + size).cast("long").alias("fill"))
    return F.aggregate(sizes, F.struct(_long(1).alias("shards"), _long(0).alias("fill")), add, lambda s: s["shards"])


def smallest_capacity(sizes: Column, shards: int) -> Column:
    """Least shard size with which the ordered sizes fit into `shards` shards."""
    total = F.aggregate(sizes, _long(0), lambda a, x: a + x)
    largest = F.coalesce(F.array_max(sizes), _long(0))
    low = F.greatest(largest, F.ceil(total / shards).cast("long"))

    def halve(state: Column, _: Column) -> Column:
        middle = F.floor((state["low"] + state["high"]) / 2).cast("long")
        enough = _shards_needed(sizes, middle) <= shards
        return (F.when(state["low"] >= state["high"], state)
                .when(enough, F.struct(state["low"].alias("low"), middle.alias("high")))
                .otherwise(F.struct((middle + 1).alias("low"), state["high"].alias("high"))))
    start = F.struct(low.alias("low"), (low + largest).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(62)), start, halve, lambda s: s["high"])


def _no_starts() -> Column:
    return F.array().cast("array<long>")


def _rest_fits_from() -> Column:
    """Earliest group from which 1, 2, ... shards can hold all that follows,
    found by filling shards from the right."""
    def fill(state: Column, group: Column) -> Column:
        fits = state["fill"] + group["bytes"] <= F.col("capacity")
        return F.struct((F.when(fits, state["fill"]).otherwise(0) + group["bytes"]).cast("long").alias("fill"),
                        group["id"].alias("last"),
                        F.when(fits, state["starts"]).otherwise(F.array_append(state["starts"], state["last"])).alias("starts"))
    start = F.struct(_long(0).alias("fill"), _long(0).alias("last"), _no_starts().alias("starts"))
    return F.aggregate(F.reverse("groups"), start, fill, lambda s: s["starts"])


def _even_cuts(shards: int) -> Column:
    """First group of each shard but the first. A shard ends where the sum is
    nearest to its even share, unless it is full or the rest would not fit."""
    def cut(state: Column, group: Column) -> Column:
        shard = F.size(state["starts"]) + 1
        share = F.col("total") * shard / shards
        rest = F.coalesce(F.get("rest_fits_from", F.lit(shards - 1) - shard), _long(0))
        even = (state["done"] + group["bytes"] / 2 > share) & (group["id"] >= rest)
        close = (shard < shards) & (state["fill"] > 0) & ((state["fill"] + group["bytes"] > F.col("capacity")) | even)
        return F.struct((F.when(close, 0).otherwise(state["fill"]) + group["bytes"]).cast("long").alias("fill"),
                        (state["done"] + group["bytes"]).cast("long").alias("done"),
                        F.when(close, F.array_append(state["starts"], group["id"])).otherwise(state["starts"]).alias("starts"))
    start = F.struct(_long(0).alias("fill"), _long(0).alias("done"), _no_starts().alias("starts"))
    return F.aggregate("groups", start, cut, lambda s: s["starts"])


def balanced_cuts(groups: DataFrame, shards: int) -> DataFrame:
    """One row with `capacity` and `starts`, for groups (`id` long, `bytes` long)."""
    return (groups.agg(F.sort_array(F.collect_list(F.struct("id", "bytes"))).alias("groups"))
            .withColumn("total", F.aggregate("groups", _long(0), lambda a, g: a + g["bytes"]))
            .withColumn("capacity", smallest_capacity(F.col("groups.bytes"), shards))
            .withColumn("rest_fits_from", _rest_fits_from())
            .withColumn("starts", _even_cuts(shards))
            .select("capacity", "starts"))


def shard_documents(docs: DataFrame, shards: int = 40, overhead: int = 16, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Add `size` (UTF-8 bytes of the text plus `overhead`), `shard` and `slot`
    (position in the shard, from 0) to every document.

    A null text counts as empty. Equal texts, repeated rows included, get one
    shard. An empty table gives no rows. Columns of `docs` with the names of
    the added ones are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = (docs.drop("slot", "shard")
            .withColumn("size", (F.octet_length(whole) + overhead).cast("long"))
            .withColumn("shard_group", F.pmod(F.xxhash64(whole), _long(GROUPS)))
            .withColumn("shard_cell", F.pmod(F.xxhash64(key, F.lit(1)), _long(CELLS))))
    cells = stored(rows.groupBy("shard_group", "shard_cell").agg(F.count("*").alias("n"), F.sum("size").alias("bytes")), "shard-cells")
    groups = cells.groupBy(F.col("shard_group").alias("id")).agg(F.sum("bytes").alias("bytes"))
    starts = balanced_cuts(groups, shards).first()["starts"]
    shard = F.size(F.filter(F.lit(starts).cast("array<long>") if starts else _no_starts(), lambda s: s <= F.col("shard_group")))
    placed = cells.drop("bytes").withColumn("shard", shard.cast("int"))
    inside = F.row_number().over(Window.partitionBy("shard_group", "shard_cell").orderBy(key, "size")) - 1
    along = Window.partitionBy("shard").orderBy("shard_group", "shard_cell")
    first = placed.withColumn("shard_first", F.sum("n").over(along) - F.col("n")).drop("n")
    return (rows.join(first, ["shard_group", "shard_cell"]).withColumn("slot", F.col("shard_first") + inside)
            .drop("shard_group", "shard_cell", "shard_first"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard of 40 of nearly equal bytes, its slot there and a checksum of its text."""
    checksum = F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8"))
    docs = read_table(spark, root, "documents").select("doc_id", "text", checksum.alias("text_crc32"))
    return shard_documents(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                        F.lit(None).cast("int").alias("grown_shard"))
