"""Exact search for the vectors with the largest inner products.

Every query is scored against every candidate, but scores are never stored or
sorted. Each round counts, over all candidates, how many scores of a query fall
into each of 4096 equal bins of the range that holds its k-th largest score; the
bin that the k-th falls into is the range of the next round. When the range is a
single score, that score is the k-th largest. A last pass takes the
scores above it, and as many equal ones as are left to fill k places, smaller
keys first.

Queries and candidates are dealt into blocks, and a task scores one block of
queries against one of candidates. It reports only the highest bins that can
hold the k-th score, and in the last pass at most k candidates of a query, however
many vectors are equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonalake.llm.vectors import counted_steps, matrix, usable
from zonalake.session import stored
from zonalake.sources.tables import read_table

BIN_BITS = 12
BLOCK_BYTES = 32_000_000  # of queries or candidates in one task
QUERIES_AT_ONCE, CANDIDATES_AT_ONCE = 128, 8192
LEAST = np.iinfo(np.int64).min


def _length(vector: str) -> Column:
    """Upper bound of a vector's length."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda s, c: s + c.cast("double") * c.cast("double"))) * (1 + 1e-9)


def _scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows, as longs. Sums below 2 ** 24
    or 2 ** 53 are exact in floats or doubles, in any order."""
    bound = np.linalg.norm(queries, axis=1).max() * np.linalg.norm(candidates, axis=1).max() * (1 + 1e-9)
    kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
    return (queries.astype(kind) @ candidates.astype(kind).T).astype(np.int64)


def _scored(left: pa.Table, right: pa.Table, width: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Blocks of queries (a slice of `left`), the keys of all candidates, and the
    scores; a query's own row scores least."""
    queries, candidates = (matrix(t.column("vector").combine_chunks(), width) for t in (left, right))
    own, keys = left.column("key").to_numpy(), right.column("key").to_numpy()
    for a in range(0, len(queries), QUERIES_AT_ONCE):
        part = slice(a, a + QUERIES_AT_ONCE)
        for b in range(0, len(candidates), CANDIDATES_AT_ONCE):
            names = keys[b:b + CANDIDATES_AT_ONCE]
            scores = _scores(queries[part], candidates[b:b + CANDIDATES_AT_ONCE])
            mine = np.isin(own[part], names)
            scores[mine] = np.where(own[part][mine, None] == names, LEAST, scores[mine])
            yield part, names, scores


def _bins(width: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Counts the scores of one block by query and bin, from the highest bin
    down to the one that fills the places left."""
    def count(left: pa.Table, right: pa.Table) -> pa.Table:
        queries, found = left.column("query").to_numpy(), []
        low, bits, need = (left.column(c).to_numpy() for c in ("low", "bits", "need"))
        step, bins = np.maximum(bits - BIN_BITS, 0), 1 << np.minimum(bits, BIN_BITS)
        counts = np.zeros((0, 0), np.int64)
        last = None

        def report() -> None:
            above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
            row, place = np.nonzero((counts > 0) & (above < need[last][:, None]))
            found.append((queries[last][row], place, counts[row, place]))
        for part, _, scores in _scored(left, right, width):
            if part != last:
                if last is not None:
                    report()
                last, counts = part, np.zeros((len(scores), 1 << BIN_BITS), np.int64)
            place = scores - low[part, None] >> step[part, None]
            inside = (scores >= low[part, None]) & (place < bins[part, None])
            place += np.arange(len(scores))[:, None] << BIN_BITS
            counts += np.bincount(place[inside], minlength=counts.size).reshape(counts.shape)
        if last is not None:
            report()
        return pa.table({c: np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)]) for i, c in enumerate(("query", "bin", "n"))})
    return count


def _winners(width: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The scores of one block above the k-th largest, and the smallest keys of those equal to it."""
    def pick(left: pa.Table, right: pa.Table) -> pa.Table:
        queries, found = left.column("query").to_numpy(), []
        low, need = left.column("low").to_numpy(), left.column("need").to_numpy()
        order = np.argsort(right.column("key").to_numpy(), kind="stable")
        for part, names, scores in _scored(left, right.take(order), width):
            equal = scores == low[part, None]
            equal &= np.cumsum(equal, axis=1) <= need[part, None]
            row, place = np.nonzero((scores > low[part, None]) & (scores > LEAST) | equal)
            found.append((queries[part][row], names[place], scores[row, place]))
        return pa.table({c: np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)]) for i, c in enumerate(("query", "key", "score"))})
    return pick


def largest_products(queries: DataFrame, candidates: DataFrame, k: int, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """`query_id`, `rank` (from 1), `key` and `score` (long) of the `k` candidates
    with the largest inner products with each query; all, if there are fewer.

    Both inputs have a whole-numbered `key` and a `vector` of whole numbers.
    Equal scores stand by key. Candidates with the key of the query are its own
    row and left out. Rows without a key or a usable vector take no part, and
    shorter vectors count as if they ended in zeros. A repeated candidate takes a
    place each time, a repeated query is answered once for its key and vector.
    Scores must fit into a long. Other columns are not read.
    """
    spark = candidates.sparkSession

    def taken(rows: DataFrame) -> DataFrame:
        return rows.where(F.col(key).isNotNull() & usable(vector)).select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"))
    rows = stored(taken(candidates), "candidates")
    asked = stored(taken(queries).distinct().withColumn("query", F.monotonically_increasing_id()), "queries")
    about = [F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0)), F.coalesce(F.max(_length("vector")), F.lit(0.0))]
    (n, width, longest), (n_asked, asked_width, asked_longest) = rows.agg(*about).first(), asked.agg(*about).first()
    width = max(width, asked_width, 1)
    if longest * asked_longest >= 1 << 62:
        raise ValueError("inner products exceed the range of a long")

    # As many blocks of candidates as there are shuffle partitions keep all cores at work.
    held = BLOCK_BYTES // (8 * width) + 1
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), ceil(n / held))
    asked_blocks = max(1, ceil(n_asked / held))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    right = rows.withColumn("j", F.pmod(F.monotonically_increasing_id(), F.lit(blocks)).cast("int")).withColumn("i", each(asked_blocks))

    def in_blocks(state: DataFrame, run: Callable, schema: str) -> DataFrame:
        left = (asked.join(state, "query").withColumn("i", F.pmod("query", F.lit(asked_blocks)).cast("int")).withColumn("j", each(blocks)))
        return left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInArrow(run, schema)

    # The range starts at the least score that the lengths allow and is as many bits wide as the largest needs.
    reach = F.ceil(_length("vector") * longest) + 1
    state = asked.select("query", (-reach).alias("low"), F.ceil(F.log2(2.0 * reach + 1)).cast("long").alias("bits"), F.lit(k).cast("long").alias("need"))
    for _ in range(ceil(state.agg(F.coalesce(F.max("bits"), F.lit(0))).first()[0] / BIN_BITS)):
        bins = in_blocks(state, _bins(width), "query bigint, bin bigint, n bigint").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        above = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin"))) - F.col("n")
        # The lowest bin with fewer than `need` scores above it holds the score looked for, or all scores are wanted.
        chosen = (bins.withColumn("above", above).join(state, "query").where("above < need")
                  .groupBy("query", "low", "bits", "need").agg(F.min_by(F.struct("bin", "above"), "bin").alias("at")))
        step = F.greatest(F.col("bits") - BIN_BITS, F.lit(0))
        state = stored(chosen.select("query", (F.col("low") + F.col("at.bin") * F.pow(F.lit(2.0), step).cast("long")).alias("low"),
                                     step.alias("bits"), (F.col("need") - F.col("at.above")).alias("need")), "ranges")
    found = in_blocks(state, _winners(width), "query bigint, key bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))
    return (found.withColumn("rank", place).where(F.col("rank") <= k).join(asked.select("query", F.col("key").alias("query_id")), "query")
            .select("query_id", "rank", F.col("key").alias(key), "score"))


def nearest_embeddings(spark: SparkSession, root: str, every: int = 50, k: int = 5) -> DataFrame:
    """The `k` embeddings most alike to each whose id is a multiple of `every`."""
    rows = read_table(spark, root, "embeddings").where(usable("embedding")).select("vec_id", counted_steps("embedding", 256).alias("vector"))
    return largest_products(rows.where(F.col("vec_id") % every == 0), rows, k)
