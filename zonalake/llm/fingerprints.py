"""SimHash fingerprints of documents and the search for near ones.

Each pair of neighbouring words is a term. Its 128-bit hash votes for every
set bit and against every other, with a weight that grows with the logarithm
of its count. Texts that share most of their terms get fingerprints that
differ in few bits.

Near fingerprints are found through permuted block tables: two fingerprints
within `radius` bits agree in all but `radius` of their blocks, so for every
choice of the remaining blocks there is one table keyed by them. Bits differ in
proportion to the angle between two texts' terms: 6 of 128 bits stand for a cosine of
about 0.99, that is, for copies with a few words changed.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonalake.llm.words import MIX_A, MIX_B, mixed, texts_as_bytes, word_hashes
from zonalake.operators.sizing import bounded_broadcast
from zonalake.session import stored
from zonalake.sources.tables import read_table

BITS = 128
START = np.array([0x51ED270B], np.uint64)


def _votes(bits: np.ndarray) -> np.ndarray:
    """Column sums of a 0/1 matrix, added in bytes as long as they can hold them."""
    total = np.zeros(BITS, np.int64)
    for i in range(0, len(bits), 255):
        total += np.add.reduce(bits[i:i + 255], axis=0, dtype=np.uint8)
    return total


def simhash(text: bytes) -> np.ndarray:
    """The fingerprint as two 64-bit numbers; zeros for a text without words."""
    words = np.concatenate([START, word_hashes(text.split())])
    terms, counts = np.unique(words[:-1] * MIX_A + mixed(words[1:]), return_counts=True)
    hashes = np.empty((len(terms), 2), np.uint64)
    hashes[:, 0] = mixed(terms)
    hashes[:, 1] = mixed(terms * MIX_B + MIX_A)
    bits = np.unpackbits(hashes.view(np.uint8), axis=1)
    weights = np.frexp(counts)[1]
    votes = sum((w * (2 * _votes(bits[weights == w]) - (weights == w).sum()) for w in np.unique(weights)), np.zeros(BITS, np.int64))
    return np.packbits(votes > 0).view(np.uint64)


def _fingerprints(texts: pa.Array) -> pa.Array:
    found = [simhash(t) for t in texts_as_bytes(texts)]
    halves = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
    return pa.StructArray.from_arrays([pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())], ["a", "b"])


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text, struct<a, b> of two longs; null counts as empty."""
    return F.arrow_udf(_fingerprints, "struct<a:bigint,b:bigint>")(text)


def packed(text: Column | str) -> Column:
    """A text compressed for a shuffle, which takes far less than the codec of whole shuffle blocks leaves."""
    def pack(texts: pa.Array) -> pa.Array:
        codec = pa.Codec("zstd", compression_level=3)
        return pa.array([None if t is None else codec.compress(t, asbytes=True) for t in texts.cast(pa.binary()).to_pylist()], pa.binary())
    return F.arrow_udf(pack, "binary")(text)


def unpacked(data: Column | str, n_bytes: Column | str) -> Column:
    """The text of `n_bytes` bytes that `packed` compressed."""
    def unpack(found: pa.Array, sizes: pa.Array) -> pa.Array:
        codec = pa.Codec("zstd")
        texts = [None if d is None else codec.decompress(d, n, asbytes=True) for d, n in zip(found.to_pylist(), sizes.to_pylist())]
        return pa.array(texts, pa.binary()).cast(pa.string())
    return F.arrow_udf(unpack, "string")(data, n_bytes)


def as_hex(print_: Column) -> Column:
    """A fingerprint as 32 lower-case hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(print_[half]), 16, "0") for half in ("a", "b")]))


def bits_apart(one: Column, other: Column) -> Column:
    return sum((F.bit_count(one[half].bitwiseXOR(other[half])) for half in ("a", "b")), F.lit(0))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal bits, 0 to 1."""
    return 1 - bits_apart(one, other) / BITS


def near_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = 6, blocks: int = 8) -> DataFrame:
    """Pairs (`query`, `match`, `bits`) of fingerprints at most `radius` bits apart.

    Both inputs have a column `print` as `fingerprint` returns it. Equal
    fingerprints are looked up once, whatever their number; join the pairs back
    to list their documents. Null fingerprints match nothing.
    """
    width = BITS // 4 // blocks

    def tables(side: DataFrame, name: str) -> DataFrame:
        digits = as_hex(F.col(name))
        block = [F.substring(digits, 1 + i * width, width if i < blocks - 1 else BITS // 4) for i in range(blocks)]
        keys = [F.concat(F.lit(f"{i}:"), *[block[j] for j in kept]) for i, kept in enumerate(combinations(range(blocks), blocks - radius))]
        distinct = side.where(F.col("print").isNotNull()).select(F.col("print").alias(name)).distinct()
        return distinct.withColumn("block_key", F.explode(F.array(*keys)))
    bits = bits_apart(F.col("query"), F.col("match"))
    # Few queries are sent to where the tables are made; many are shuffled with them.
    return (tables(prints, "match").join(bounded_broadcast(tables(queries, "query")), "block_key").where(bits <= radius)
            .select("query", "match", bits.alias("bits")).distinct())


def with_next(rows: DataFrame, key: str, columns: list[str], to: str) -> DataFrame:
    """Add `to`, a struct of `columns` of the next row in ascending order of
    `key`; the row after the last is the first. Rows without a key come first,
    equal keys stand in any fixed order.

    Rows are cut into ranges of the key, and each range also gets the first
    row of the one that follows, so no range has to look into another.
    """
    spark = rows.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)).cast("long"))
    keys = rows.select(ordered.alias("next_key"))
    bounds = sorted(set(keys.approxQuantile("next_key", [i / ranges for i in range(1, ranges)], 0.25 / ranges))) if ranges > 1 else []
    edges = F.array(*[F.lit(int(b)) for b in bounds]).cast("array<long>")
    range_of = F.size(F.filter(edges, lambda b: b <= F.col("next_key")))
    firsts = sorted(keys.groupBy(range_of.alias("range")).agg(F.min("next_key").alias("first")).collect())
    before = [x for i, (_, first) in enumerate(firsts) for x in (F.lit(first).cast("long"), F.lit(firsts[i - 1][0]))]
    earlier = F.try_element_at(F.create_map(*before), F.col("next_key")) if before else F.lit(None).cast("int")
    places = F.array(F.struct(range_of.alias("range"), F.lit(False).alias("guest")),
                     F.struct(earlier.alias("range"), F.lit(True).alias("guest")))
    along = Window.partitionBy("next_place.range").orderBy("next_place.guest", "next_key", *columns)
    return (rows.withColumn("next_key", ordered).withColumn("next_place", F.explode(places))
            .where("next_place.range is not null")
            .withColumn(to, F.lead(F.struct(*columns)).over(along))
            .where("not next_place.guest").drop("next_key", "next_place"))


def near_counts(queries: DataFrame, rows: DataFrame, radius: int = 6) -> DataFrame:
    """`print` and `n_near` for each distinct fingerprint of `queries`: the rows with a
    fingerprint at most `radius` bits apart, those with the same one included if they are in `rows`.

    Both have a column `print`. Rows are counted per fingerprint before the search, so
    copies, however many, are searched once.
    """
    copies = rows.groupBy("print").agg(F.count("*").alias("n"))
    found = near_fingerprints(queries, copies, radius)
    return found.join(copies, found["match"] == copies["print"]).groupBy(F.col("query").alias("print")).agg(F.sum("n").alias("n_near"))


def fingerprinted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and of an edited text that ends with the
    start of the next document, and how near both neighbours are.

    Documents with an id divisible by 100 are looked up among all: `n_near` is the number
    of other documents with nearly the same text; it is null for the rest.
    """
    docs = (read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .select("doc_id", fingerprint("text").alias("print"), packed("text").alias("packed"), F.octet_length("text").alias("n_bytes")))
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), size - half), F.substring(F.col("next_text"), F.lit(1), half))
    rows = with_next(docs, "doc_id", ["packed", "n_bytes", "print"], "next")
    rows = rows.withColumns({"text": unpacked("packed", "n_bytes"), "next_text": unpacked("next.packed", "next.n_bytes")}).withColumn("edited", edited)
    rows = rows.withColumn("edited_print", fingerprint("edited"))
    rows = stored(rows.select("doc_id", "print", size.cast("long").alias("n_chars"), F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
                              as_hex(F.col("print")).alias("fingerprint"), as_hex(F.col("edited_print")).alias("edited_fingerprint"),
                              likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
                              likeness(F.col("print"), F.col("next.print")).alias("near_next")), "fingerprints")
    looked_up = F.coalesce(F.col("doc_id") % 100 == 0, F.lit(False))
    found = rows.where(looked_up).join(near_counts(rows.where(looked_up), rows), "print").withColumn("n_near", F.col("n_near") - 1)
    return found.drop("print").unionByName(rows.where(~looked_up).drop("print").withColumn("n_near", F.lit(None).cast("long")))
