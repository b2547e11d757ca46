"""Mix sources to target weights by systematic sampling.

Every document of a source expects the same number of copies, its source's
target divided by its source's size. Along a fixed order of the source these
expectations are summed up, shifted by one random offset, and a document is
emitted once for each whole number that its stretch of the sum crosses. Each
source so gives almost exactly its target, and no document gets more copies
than its expectation rounded up.

Documents are ordered by size class first, so short and long documents are
drawn in the same proportion and the words taken stay close to the target too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonalake.llm.numbering import with_positions
from zonalake.session import stored
from zonalake.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
# Expected copies are summed as whole parts of this size, so sums are exact.
PARTS = 1 << 20
CELLS = 1024


def word_count(text: str | Column) -> Column:
    """Number of words in a text, 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text) if isinstance(text, str) else text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Add `mix_target` to one row per source (`mix_none`, `mix_source`, `source_size`).

    Sources in code point order, the missing source last, take the weights in
    turn and share the sum of all sizes. No target exceeds `max_repeats` times
    its source's size; what is cut off is shared again by weight. That is a
    water level: with sources sorted by the level at which they fill up, the
    level that uses up everything is the highest one found along the way.
    """
    turn = (F.row_number().over(Window.orderBy("mix_none", "mix_source")) - 1) % len(weights)
    full = F.col("source_size") * F.lit(float(max_repeats))
    rows = (sizes.withColumn("mix_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
            .withColumn("mix_full", full))
    filling = Window.orderBy(F.col("mix_full") / F.col("mix_weight"), "mix_none", "mix_source")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("mix_full").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("mix_weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (rows.withColumn("mix_level", (F.sum("source_size").over(everything) - before) / weight_left)
            .withColumn("mix_target", F.least("mix_full", F.max("mix_level").over(everything) * F.col("mix_weight")))
            .select("mix_none", "mix_source", "source_size", "mix_target"))


def mix_sources(docs: DataFrame, size: str, source: str = "source", key: str = "doc_id",
                weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """Add `source_size`, `target` (of the source) and `copies` to every document.

    `size` names a column with the size of a document (null counts as 0). Null
    sources form one source. Documents without words get copies like any other
    but take nothing from the target; a source without words has target 0 and
    no copies. Repeated rows are sampled one by one. Columns of `docs` with
    the names of the added ones are replaced. The same input gives the same
    copies on every run.
    """
    words = F.coalesce(F.col(size), F.lit(0)).cast("long")
    rows = (docs.drop("source_size", "target", "copies")
            .withColumn("mix_none", F.col(source).isNull())
            .withColumn("mix_source", F.coalesce(F.col(source), F.lit("")))
            .withColumn("mix_size", words)
            .withColumn("mix_class", F.floor(16 * F.log2(F.col("mix_size") + F.lit(1.0))))
            .withColumn("mix_cell", F.pmod(F.xxhash64(key), F.lit(CELLS))))
    group = ["mix_none", "mix_source"]
    cell = ["mix_class", "mix_cell"]
    cells = stored(rows.groupBy(*group, *cell).agg(F.count("*").alias("n"), F.sum("mix_size").alias("mix_words")), "mix-cells")
    sources = source_targets(cells.groupBy(*group).agg(F.sum("mix_words").alias("source_size")), weights, max_repeats)
    expected = F.coalesce(F.round(F.try_divide(F.col("mix_target"), F.col("source_size")) * PARTS), F.lit(0)).cast("long")
    placed = with_positions(rows, cells.drop("mix_words").join(sources, group), group, cell,
                            ["mix_size", key], "mix_place").withColumn("mix_part", expected)
    offset = F.pmod(F.xxhash64("mix_none", "mix_source", F.lit(seed)), F.lit(PARTS))
    sum_before = F.col("mix_place") * F.col("mix_part") + offset
    shift = PARTS.bit_length() - 1
    copies = F.shiftright(sum_before + F.col("mix_part"), shift) - F.shiftright(sum_before, shift)
    return (placed.withColumn("copies", copies).withColumn("target", F.col("mix_target"))
            .drop("mix_none", "mix_source", "mix_size", "mix_class", "mix_cell", "mix_place", "mix_part", "mix_target"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """What the mix takes of every document: its words times its copies."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", word_count("text").alias("size"))
    return mix_sources(docs, "size").select("doc_id", "size", "source_size", "target",
                                            (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
