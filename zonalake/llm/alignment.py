"""Align the tokens of two tokenizers on the same text.

Both tokenizers cut a text at byte offsets. Where both end a token at the same
offset, a group of tokens ends: what stands in a group on one side covers the
same bytes as what stands there on the other. The last tokens of the two sides
of a group are linked, and links are counted over all texts, which tells which
tokens correspond to each other.

Groups are found by diagonal run skipping. As long as both sides cut alike, the
end at place i of one side equals that at place i + shift of the other, so
stretches of doubling length are compared at once and jumped. Where they
differ, the side that lags behind catches up to the next common end, which sets
the shift anew.

Neither tokenizer joins a blank to what stands before it, so a text falls into
parts that are encoded independently. Parts repeat, so each is encoded and
aligned once: the parts that a batch brings new are laid out behind each other
as one long text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonalake.llm.tokenizer_files import ALPHABET, PRINTED, tokenizer_path
from zonalake.operators.sizing import bounded_broadcast
from zonalake.session import stored
from zonalake.sources.tables import read_table

# How byte-level vocabularies cut a text into words before they join bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE = r"\p{Z}\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}"
# Texts with white space after a blank or at their start, a blank at their end, or nothing.
UNEVEN = f"(^| )([{SPACE}]|$)"
PART_END = re.compile(r"(?<=\S) (?!\Z)")
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")
KEPT_PARTS = 300_000
KEPT_PAIRS = 2_000_000  # distinct linked pairs that are broadcast, some 100 MB
BYTES_AT_ONCE = 4_000_000

_aligners: dict[str, Aligner] = {}


def common_ends(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in two strictly ascending arrays of the values that both hold.

    Runs that agree at the current shift are probed in doubling lengths, so a
    stretch of n equal values takes about 2 log(n) comparisons of memory.
    """
    ends, others = one.astype("<i8"), other.astype("<i8")
    x, y, width = ends.tobytes(), others.tobytes(), 8
    ends, others = ends.tolist(), others.tolist()
    n, m, i, j = len(ends), len(others), 0, 0
    starts, shifts, lengths = [], [], []
    while i < n and j < m:
        if ends[i] == others[j]:
            first, step = i, 1
            while step:
                to_i, to_j = i + step, j + step
                if to_i <= n and to_j <= m and x[width * i:width * to_i] == y[width * j:width * to_j]:
                    i, j, step = to_i, to_j, 2 * step
                else:
                    step //= 2
                    while step:  # the run ends within the last probe
                        if i + step <= n and j + step <= m and x[width * i:width * (i + step)] == y[width * j:width * (j + step)]:
                            i, j = i + step, j + step
                        step //= 2
            starts.append(first)
            shifts.append(j - i)
            lengths.append(i - first)
        elif ends[i] < others[j]:
            i += 1
        else:
            j += 1
    sizes = np.array(lengths, np.int64)
    places = np.arange(sizes.sum()) + np.repeat(np.array(starts, np.int64) - np.cumsum(sizes) + sizes, sizes)
    return places, places + np.repeat(np.array(shifts, np.int64), sizes)


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of several spans, one span after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class ByteLevel:
    """A byte-level vocabulary whose ids rise in the order of its merges."""

    def __init__(self, definition: str):
        byte_of = {chr(b): b for b in PRINTED} | {chr(s): b for b, s in ALPHABET.items()}
        read = json.loads(definition)
        added = {token["content"] for token in read["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in read["model"]["vocab"].items() if token not in added}
        self.size = max(ranks.values()) + 1
        self.bytes = [b""] * self.size
        for token, i in ranks.items():
            self.bytes[i] = token
        self.encode = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class Pieces:
    """A sentencepiece vocabulary, which puts a blank before the text by itself."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = self.model.get_piece_size()
        pieces = map(self.model.id_to_piece, range(self.size))
        self.bytes = [bytes([int(m[1], 16)]) if (m := BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Aligner(dict):
    """Maps a part of a text, without the blank before it, to its number.

    By number: tokens on each side, links, whether both sides cover the part
    exactly, and the groups as text. Links of all parts stand in one array.
    """

    def __init__(self, one: ByteLevel, other: Pieces):
        super().__init__()
        self.one, self.other = one, other
        self.widths = [np.array([len(b) for b in side.bytes], np.int64) for side in (one, other)]
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.sizes = np.zeros((0, 4), np.int64)  # tokens of one, tokens of the other, links, covered
        self.links = np.zeros(0, np.int64)
        self.texts: list[str] = []

    def learn(self, parts: list[str]) -> None:
        """Encode and align parts not seen before."""
        tokens = [[self.one.encode(" " + p) for p in parts], self.other.encode(parts)]
        covered = np.ones(len(parts), bool)
        if b"".join(self.other.bytes[i] for ids in tokens[1] for i in ids) != "".join(" " + p for p in parts).encode():
            for k, part in enumerate(parts):
                covered[k] = b"".join(map(self.other.bytes.__getitem__, tokens[1][k])) == (" " + part).encode()
                if not covered[k]:
                    tokens[0][k] = tokens[1][k] = []
        counts = [np.fromiter(map(len, side), np.int64, len(parts)) for side in tokens]
        ids = [np.fromiter(chain.from_iterable(side), np.int64, n.sum()) for side, n in zip(tokens, counts)]
        places = common_ends(*(np.cumsum(width[side]) for width, side in zip(self.widths, ids)))
        links = ids[0][places[0]] * self.other.size + ids[1][places[1]]
        bounds = np.searchsorted(places[0], np.concatenate([[0], np.cumsum(counts[0])]))
        names = [list(map(str, side.tolist())) for side in ids]
        groups, i, j = [], 0, 0
        for a, b in zip((places[0] + 1).tolist(), (places[1] + 1).tolist()):
            groups.append(",".join(names[0][i:a]) + "|" + ",".join(names[1][j:b]))
            i, j = a, b
        self.update(zip(parts, range(len(self), len(self) + len(parts))))
        edges = bounds.tolist()
        self.texts += [";".join(groups[a:b]) for a, b in zip(edges, edges[1:])]
        self.sizes = np.concatenate([self.sizes, np.stack([*counts, np.diff(bounds), covered], axis=1)])
        self.links = np.concatenate([self.links, links])

    def align(self, parts: pa.ListArray) -> Iterator[tuple]:
        """Of each text, given as its parts: tokens on both sides, distinct
        links, their numbers, and its groups."""
        if len(self) > KEPT_PARTS:
            self.forget()
        flat = parts.flatten().dictionary_encode()
        distinct = flat.dictionary.to_pylist()
        if fresh := [p for p in distinct if p not in self]:
            self.learn(fresh)
        known = np.fromiter(map(self.__getitem__, distinct), np.int64, len(distinct))
        numbers, texts = known[flat.indices.to_numpy()], self.texts
        sizes = self.sizes[numbers]
        starts = np.cumsum(self.sizes[:, 2]) - self.sizes[:, 2]
        links = self.links[_spans(starts[numbers], sizes[:, 2])]
        totals = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(sizes, axis=0)])
        edges = (parts.offsets.to_numpy() - parts.offsets[0].as_py()).tolist()
        for a, b in zip(edges, edges[1:]):
            n_one, n_other, n_links, covered = (totals[b] - totals[a]).tolist()
            if covered < b - a or a == b:
                yield 0, 0, links[:0], links[:0], ""
            else:
                pairs, times = np.unique(links[totals[a, 2]:totals[b, 2]], return_counts=True)
                yield n_one, n_other, pairs, times, ";".join(map(texts.__getitem__, numbers[a:b].tolist()))


def _shipped_aligner(spark: SparkSession, byte_level: str, pieces: str) -> Callable[[], Aligner]:
    """A function for use in tasks that returns the aligner of two vocabulary
    files, built once per worker process; executors need no files of their own."""
    with open(byte_level, encoding="utf-8") as one, open(pieces, "rb") as other:
        files = one.read(), other.read()
    sent, name = spark.sparkContext.broadcast(files), sha256(files[0].encode() + files[1]).hexdigest()

    def get() -> Aligner:
        if name not in _aligners:
            _aligners[name] = Aligner(ByteLevel(sent.value[0]), Pieces(sent.value[1]))
        return _aligners[name]
    return get


def _in_parts(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.ListArray]]:
    """Row numbers and texts cut into parts that encode independently."""
    uneven = pc.match_substring_regex(texts, UNEVEN).to_numpy(zero_copy_only=False)
    yield np.flatnonzero(~uneven), pc.split_pattern(texts.filter(pa.array(~uneven)), " ")
    yield np.flatnonzero(uneven), pa.array([PART_END.split(t) if t else [] for t in texts.filter(pa.array(uneven)).to_pylist()], pa.list_(pa.string()))


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows of a batch in runs of about `BYTES_AT_ONCE` bytes of text."""
    place = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy()) // BYTES_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text",
                 with_groups: bool = True) -> DataFrame:
    """Groups of tokens that cover the same bytes, for every row of `docs`.

    `byte_level` is the path of a byte-level vocabulary (.json), which encodes
    the text after a blank, `pieces` that of a sentencepiece model. Returns
    `key`, `n_a`, `n_b` (tokens), `links` (array<struct<pair, times>>; a pair is
    the id of the first vocabulary times the size of the second plus its id),
    `groups_sha256` and, if asked for, `groups`: the ids as `a1,a2|b1;a3|b2`.

    A text that is null or empty, or that the tokenizers do not give back byte
    for byte, has no tokens, no links and an empty digest. Repeated rows are
    aligned each time. Other columns are not read.
    """
    spark, docs = docs.sparkSession, docs.select(F.col(key), F.col(text).cast("string"))
    aligner = _shipped_aligner(spark, byte_level, pieces)
    kind = docs.schema[0].dataType.simpleString()
    names = ["n_a", "n_b", "links", "groups_sha256", *(["groups"] if with_groups else [])]
    schema = f"`{key}` {kind}, n_a bigint, n_b bigint, links array<struct<pair:bigint,times:bigint>>, groups_sha256 string" + ", groups string" * with_groups

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (r for batch in batches for r in _slices(batch)):
            texts = rows.column(1).fill_null("").cast(pa.string())
            found: list = [None] * len(texts)
            for places, parts in _in_parts(texts):
                if len(places):
                    for place, result in zip(places.tolist(), aligner().align(parts)):
                        found[place] = result
            n_a, n_b, pairs, times, groups = zip(*found)
            ends = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
            links = pa.StructArray.from_arrays([pa.array(np.concatenate(pairs)), pa.array(np.concatenate(times).astype(np.int64))], ["pair", "times"])
            digests = [sha256(g.encode()).hexdigest() if g else "" for g in groups]
            columns = [pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.ListArray.from_arrays(ends, links), pa.array(digests, pa.string())]
            columns += [pa.array(groups, pa.string())] if with_groups else []
            yield pa.RecordBatch.from_arrays([rows.column(0), *columns], [key, *names])
    return docs.mapInArrow(run, schema)


def count_links(aligned: DataFrame, size: int) -> DataFrame:
    """`pair`, `total` (its links in all rows of `align_tokens`) and `best`: whether
    no other pair with the same token of the second vocabulary, which has `size`
    tokens, has more."""
    pairs = aligned.select(F.explode("links").alias("link")).groupBy("link.pair").agg(F.sum("link.times").alias("total"))
    most = F.max("total").over(Window.partitionBy(F.pmod("pair", F.lit(size))))
    return pairs.withColumn("best", F.col("total") == most)


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document, and how
    common its links are among all documents."""
    docs = read_table(spark, root, "documents")
    pieces = tokenizer_path("piece_bpe_32k.model")
    size = sentencepiece.SentencePieceProcessor(model_file=pieces).get_piece_size()
    rows = align_tokens(docs, tokenizer_path("byte_bpe_50k.json"), pieces, with_groups=False)
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "alignment")
    counts = bounded_broadcast(stored(count_links(rows, size), "links"), KEPT_PAIRS)
    links = rows.select("row", F.explode("links").alias("link")).select("row", "link.*").join(counts, "pair")
    sums = links.groupBy("row").agg(F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                    F.sum(F.col("times") * F.col("total")).alias("count_sum"))
    filled = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum")]
    return rows.join(sums, "row", "left").select("doc_id", "n_a", "n_b", filled[0].alias("n_groups"), *filled, "groups_sha256")
