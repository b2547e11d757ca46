"""Remove passages that occur more than once in a corpus.

A passage counts as repeated if `WINDOW` words in a row also start elsewhere.
These are the nodes at depth `WINDOW` of the corpus's suffix tree. The tree is
not built, and longest repeats are not listed; its nodes at that depth are
numbered in groups of suffixes:

* The prefix of a suffix ends with the rarest-looking word run (the one with
  the least hash) of its first `WINDOW` words, so prefixes vary in length and
  equal windows always agree in theirs. Neighbouring suffixes mostly end in the
  same run and travel as one slice of text.
* Runs that occur once cannot lead to a repeat and are dropped by counting.
  Equal slices are settled by counting too; so copies of whole documents cost
  no tree, however many there are.
* For the others the windows in the slices of one run are numbered together.
  Nodes with more than one leaf are the repeats.
* Where a run has more slices than fit a task, prefixes are lengthened to the
  whole window, and suffixes are grouped by Spark alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalake.llm.records import restored, set_aside
from zonalake.llm.words import MIX_A, MIX_B, gram_hashes, mixed, texts_as_bytes, word_hashes
from zonalake.session import stored
from zonalake.sources.tables import read_table

WINDOW = 35
RUN = 6
# Window bits of a slice fit below the place where it starts in one number.
PLACES = WINDOW - RUN + 1
GROUP_SLICES = 2000
TREE_WORDS = 400_000
# Slices of so many texts are held as Python objects at a time.
TEXTS_AT_ONCE = 100
WORD_AND_SPACE = re.compile(rb"[^\x20\x09-\x0d]+[\x20\x09-\x0d]*")
_INVERSE = np.uint64(pow(int(MIX_A), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]).cumprod(dtype=np.uint64)


def slices(hashes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Slices of a text, as arrays: first window, number of windows, the hash of
    the run that ends their prefixes, and the hash of all words in the slice."""
    n = len(hashes) - WINDOW + 1
    if n < 1:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty.view(np.uint64), empty.view(np.uint64)
    runs = gram_hashes(hashes, RUN)
    at = np.arange(n) + np.lib.stride_tricks.sliding_window_view(runs, PLACES).argmin(axis=1)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    count = np.diff(np.append(first, n))
    sums = np.concatenate([np.zeros(1, np.uint64), (hashes * _powers(MIX_A, len(hashes))[:-1]).cumsum(dtype=np.uint64)])
    content = (sums[first + count + WINDOW - 1] - sums[first]) * _powers(_INVERSE, len(hashes))[first]
    shape = ((at[first] - first) * PLACES + count).astype(np.uint64)
    return first, count, runs[at[first]], mixed(content + shape * MIX_B)


def _bit(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int"))


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def corpus_slices(docs: DataFrame) -> DataFrame:
    """`row`, `first`, `windows`, `run` and `slice` for each slice of the texts."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [slices(word_hashes(t.split())) for t in texts_as_bytes(batch.column(1))]
            row = np.repeat(batch.column(0).to_numpy(), [len(f[0]) for f in found])
            columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
            yield pa.RecordBatch.from_arrays([_long(c) for c in (row, *columns)], ["row", "first", "windows", "run", "slice"])
    return docs.select("row", "text").mapInArrow(cut, "row bigint, first bigint, windows bigint, run bigint, slice bigint")


def deep_nodes(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each suffix of `words` that begins at `starts`, a number of its node at
    depth `WINDOW` in the suffix tree.

    Nodes of depth 2d are pairs of nodes of depth d, so the tree is built level
    by level, doubling the depth; two overlapping nodes make up the last level.
    """
    nodes, depth = np.unique(words, return_inverse=True)[1].astype(np.int64), 1
    while depth < WINDOW:
        step = min(depth, WINDOW - depth)
        below = np.concatenate([nodes[step:], np.zeros(step, np.int64)])
        nodes = np.unique(nodes * (nodes.max() + 1) + below, return_inverse=True)[1].astype(np.int64)
        depth += step
    return nodes[starts]


def _repeated_bits(texts: list[bytes], windows: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """Bits of the windows of each slice that occur again in a slice of the list."""
    split = [word_hashes(t.split()) for t in texts]
    begins = np.cumsum([0, *(len(s) for s in split[:-1])])
    owner = np.repeat(np.arange(len(texts)), windows)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    nodes = deep_nodes(np.concatenate(split), begins[owner] + inside)
    leaves = np.bincount(nodes, weights=copies[owner])
    bits = np.zeros(len(texts), np.int64)
    np.bitwise_or.at(bits, owner, np.where(leaves[nodes] > 1, 1 << inside, 0))
    return bits


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of slices that come sorted by run; whole runs are put into
    one tree until it holds `TREE_WORDS` words or so."""
    kept: pa.Table | None = None

    def judged(table: pa.Table) -> pa.RecordBatch:
        bits = _repeated_bits(list(texts_as_bytes(table.column("words").combine_chunks())), table.column("windows").to_numpy(), table.column("copies").to_numpy())
        return pa.RecordBatch.from_arrays([table.column("run").combine_chunks(), table.column("slice").combine_chunks(), _long(bits)], ["run", "slice", "bits"])
    for batch in batches:
        table = pa.Table.from_batches([batch])
        kept = table if kept is None else pa.concat_tables([kept, table])
        while kept.num_rows * (WINDOW + PLACES // 2) > TREE_WORDS:
            runs = kept.column("run").to_numpy()
            ends = np.flatnonzero(runs[1:] != runs[:-1]) + 1
            fit = ends[ends * (WINDOW + PLACES // 2) <= TREE_WORDS]
            end = int(fit[-1]) if len(fit) else int(ends[0]) if len(ends) else 0
            if not end:
                break
            yield judged(kept.slice(0, end))
            kept = kept.slice(end)
    if kept is not None and kept.num_rows:
        yield judged(kept)


def _fetched(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The words of wanted slices; for those of `large` runs, hashes of their windows."""
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        few = (batch.slice(i, TEXTS_AT_ONCE) for batch in batches for i in range(0, batch.num_rows, TEXTS_AT_ONCE))
        for batch in few:
            rows = []
            for text, parts in zip(texts_as_bytes(batch.column("text")), batch.column("wanted").to_pylist()):
                words = text.split()
                for p in parts:
                    part = words[p["first"]:p["first"] + p["windows"] + WINDOW - 1]
                    keys = gram_hashes(word_hashes(part), WINDOW).view(np.int64) if p["large"] else None
                    rows.append((p["run"], p["slice"], p["windows"], p["copies"], None if p["large"] else b" ".join(part), keys))
            for i in range(0, len(rows), 5000):
                columns = zip(*rows[i:i + 5000])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
    names = ["run", "slice", "windows", "copies", "words", "keys"]
    types = [pa.int64()] * 4 + [pa.binary(), pa.list_(pa.int64())]
    by_row = wanted.groupBy("row").agg(F.collect_list(F.struct("first", "windows", "run", "slice", "copies", "large")).alias("wanted"))
    return docs.join(by_row, "row").mapInArrow(fetch, "run bigint, slice bigint, windows bigint, copies bigint, words binary, keys array<bigint>")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """`row` and `marks` for every text with repeats: numbers that hold the first
    window of a slice and, in the lowest `PLACES` bits, which of its windows repeat."""
    found = stored(corpus_slices(docs), "slices")
    # Counts and verdicts are stored before they are joined back: Spark can then split a run that very many slices share.
    again = stored(found.groupBy("run").agg(F.count("*").alias("n")).where("n > 1").select("run"), "runs")
    found = stored(found.join(again, "run"), "slices")
    distinct = found.groupBy("run", "slice").agg(F.count("*").alias("copies"), F.min(F.struct("row", "first", "windows")).alias("at"))
    sizes = distinct.groupBy("run").agg(F.count("*").alias("n"))
    distinct = stored(distinct.join(sizes, "run").select("run", "slice", "copies", "at.*", "n"), "slices")
    equal = distinct.where("copies > 1").select("run", "slice", (_bit(F.col("windows")) - 1).alias("bits"))

    texts = stored(_fetched(docs, distinct.where("n > 1").withColumn("large", F.col("n") > GROUP_SLICES).drop("n")), "slices")
    trees = (texts.where("words is not null").select("run", "slice", "windows", "copies", "words").repartition("run").sortWithinPartitions("run")
             .mapInArrow(_subtrees, "run bigint, slice bigint, bits bigint"))
    suffixes = texts.where("keys is not null").select("run", "slice", "copies", F.posexplode("keys").alias("place", "window"))
    common = suffixes.groupBy("window").agg(F.sum("copies").alias("leaves")).where("leaves > 1")
    long_prefixes = suffixes.join(common, "window").groupBy("run", "slice").agg(
        F.bit_or(_bit(F.col("place"))).alias("bits"))

    bits = equal.unionByName(trees).unionByName(long_prefixes).where("bits <> 0").groupBy("run", "slice").agg(F.bit_or("bits").alias("bits"))
    bits = stored(bits, "repeats")
    mark = F.shiftleft("first", PLACES + 1).bitwiseOR(F.col("bits"))
    return found.join(bits, ["run", "slice"]).groupBy("row").agg(F.collect_list(mark).alias("marks"))


def _without(text: bytes, marks: np.ndarray | None) -> tuple[bytes, int, int]:
    """The text without marked windows, its words before, and the words removed."""
    if marks is None:
        return text, len(text.split()), 0
    words = WORD_AND_SPACE.findall(text)
    inside = (marks[:, None] >> np.arange(PLACES + 1)) & 1
    starts = np.unique(((marks >> (PLACES + 1))[:, None] + np.arange(PLACES + 1))[inside > 0])
    edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + WINDOW, minlength=len(words) + 1)
    keep = np.flatnonzero(np.cumsum(edges[:len(words)]) == 0)
    return b"".join([words[i] for i in keep]), len(words), len(words) - len(keep)


def without_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """`docs` with repeated passages cut from the text, `n_words` and `n_removed`.

    Every word that lies in a repeated window goes, in all places where the
    window occurs; white space after kept words stays. Texts without repeats
    are unchanged, so null stays null; a text may end up empty. Repeated rows
    repeat each other's passages. Columns named like the added ones are replaced.
    """
    rows = set_aside(docs, text).select(F.col(text).alias("text"), "record")
    rows = rows.withColumn("row", F.xxhash64(f"record.`{key}`", "text"))

    def cut(texts: pa.Array, marks: pa.Array) -> pa.Array:
        lists = [None if m is None else np.array(m, np.int64) for m in marks.to_pylist()]
        found = [_without(t, m) for t, m in zip(texts_as_bytes(texts), lists)]
        kept, words, removed = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(words, pa.int64()), pa.array(removed, pa.int64())],
                                          ["text", "n_words", "n_removed"])
    result: Column = F.arrow_udf(cut, "struct<text:string,n_words:bigint,n_removed:bigint>")("text", "marks")
    kept = F.when(F.col("text").isNotNull(), F.col("cut.text"))
    found = rows.join(repeated_windows(rows.select("row", "text")), "row", "left").withColumn("cut", result)
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    return (found.select(kept.alias("text"), "record", "cut.n_words", "cut.n_removed")
            .select(*[F.col("text").alias(text) if c == text else restored([c])[0] for c in columns], "n_words", "n_removed"))


def cleaned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, how many stood in repeated passages, and a digest of the rest."""
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return (without_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
            .select("doc_id", "n_words", "n_removed", F.sha2(F.encode(words, "UTF-8"), 256).alias("kept_sha256")))
