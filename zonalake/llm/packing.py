"""Pack documents into training sequences by power-of-two pieces.

A document's tokens are cut into pieces whose lengths are powers of two: as
many of full length as it holds, then one for each binary digit of the rest,
longest first. Every piece is a sequence of its own, so no sequence crosses a
document and none is padded. Batches are drawn from sequences of one length;
`bucket`, the exponent, is the column to partition the written table by.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from zonalake.llm.tokenizer_files import byte_symbols, is_latin_word, shipped, tokenizer_path
from zonalake.sources.tables import read_table

KEPT_WORDS = 1_000_000
ROWS_AT_ONCE = 1000


class WordEncoder(dict):
    """Token ids of texts for a tokenizer that drops white space, so that words
    are encoded independently and each is encoded once.

    Maps a word to its number; ids of all known words stand in one array. Arrow
    splits the texts and finds their distinct words.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.normal = self.tokenizer.normalizer.normalize_str
        self.split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.model = self.tokenizer.model
        self.marks = {m: self.tokenizer.encode(m, add_special_tokens=False).ids for m in ".,"}
        self.ids, self.ends = array("I"), array("q", [0])

    def __missing__(self, text: str) -> int:
        if is_latin_word(lower := text.lower()):
            self.ids.extend([t.id for t in self.model.tokenize(byte_symbols(lower))])
        elif text[-1:] in self.marks and is_latin_word(text[:-1]):  # a mark after letters is encoded by itself
            for part in (self[text[:-1]], self.marks[text[-1]]):
                self.ids.extend(part if isinstance(part, list) else self.ids[self.ends[part]:self.ends[part + 1]])
        elif "<|" in text:
            self.ids.extend(self.tokenizer.encode(text, add_special_tokens=False).ids)
        else:
            self.ids.extend([t.id for piece, _ in self.split(self.normal(text)) for t in self.model.tokenize(piece)])
        number = self[text] = len(self)
        self.ends.append(len(self.ids))
        return number

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text; none for null."""
        if len(self) > KEPT_WORDS:
            self.clear()
            self.ids, self.ends = array("I"), array("q", [0])
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        numbers = np.fromiter(map(self.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        known, ends = np.array(self.ids, np.uint32), np.array(self.ends, np.int64)
        sizes = ends[numbers + 1] - ends[numbers]
        places = np.concatenate([[0], np.cumsum(sizes)])
        ids = known[np.arange(places[-1]) + np.repeat(ends[numbers] - places[:-1], sizes)]
        bounds = places[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two that add up to `tokens`, none above `longest`."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def pack_documents(docs: DataFrame, path: str, longest: int = 2048, end_id: int = 1, key: str = "doc_id",
                   text: str = "text", with_ids: bool = True) -> DataFrame:
    """One row per piece: `key`, `start`, `length`, `bucket`, `ids_crc32`,
    `doc_tokens`, `sequence_id`, `offset` and, if asked for, the token `ids`.

    `end_id` ends every document, so an empty or null text is one token.
    `longest` must be a power of two. Repeated rows are packed again each
    time. Sequence ids are unique, not gapless. Other columns are not read.
    """
    if longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    encoder = shipped(docs.sparkSession, path, WordEncoder)
    docs = docs.select(key, text)
    fields = ["start:bigint", "length:bigint", "bucket:int", "ids_crc32:bigint", "doc_tokens:bigint", "sequence_id:bigint", "offset:bigint"]
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, " + ", ".join(f.replace(":", " ") for f in fields)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(first, ROWS_AT_ONCE)
                found, pieces, ids = [], [], []
                for row, tokens in enumerate(encoder().encode(rows.column(1))):
                    tokens, start = np.append(tokens, np.uint32(end_id)), 0
                    for length in piece_lengths(len(tokens), longest):
                        found.append(row)
                        pieces.append((start, length, length.bit_length() - 1, crc32(tokens[start:start + length].astype("<u4").tobytes()),
                                       len(tokens), sequence, 0))
                        start, sequence = start + length, sequence + 1
                    ids.append(tokens)
                columns = [rows.column(0).take(pa.array(found))]
                columns += [pa.array(c, pa.int32() if f.endswith(":int") else pa.int64()) for f, c in zip(fields, zip(*pieces))]
                names = [key, *(f.split(":")[0] for f in fields)]
                if with_ids:
                    ends = np.cumsum([0, *(p[1] for p in pieces)])
                    columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)
    return docs.mapInArrow(pack, schema + (", ids array<int>" if with_ids else ""))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every token of the documents lies in the packed sequences."""
    docs = read_table(spark, root, "documents")
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), with_ids=False)
