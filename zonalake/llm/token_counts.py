"""Exact token counts of every prefix of a text under a byte-level BPE.

For each prefix of a word the last token of its encoding is kept. A token `t`
ends the encoding of a prefix exactly if the last token before it and `t`
encode to just these two when joined, so the next entry follows from earlier
ones and the count is one more than theirs. Words repeat, so their tables are
kept; a document's count is a sum over its words, and the longest prefix that
fits a token budget is read off the table of a single word. The new words of
many texts are taken in alphabetical order: each starts from the entries of the
beginning that it shares with the word before.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from zonalake.llm.tokenizer_files import byte_symbols, is_latin_word, shipped, tokenizer_path
from zonalake.sources.tables import read_table

# White space as the tokenizer's pattern sees it (Unicode White_Space).
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Parts that are encoded independently: a word with the one blank before it,
# or white space up to the blank that belongs to the next word.
PART = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
BLANKS = re.compile(f"[{SPACE}]+")
CONTRACTIONS = ("'re", "'ve", "'ll")
KEPT = 800_000
# Distinct parts that are gathered from texts before they are counted in order.
GATHERED = 600_000
# Tokens are looked up by this many last symbols.
ENDING = 4


class PrefixCounter:
    """Token counts of the prefixes of texts for one tokenizer."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        self.model = tokenizer.model
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        added = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.vocabulary = set(tokenizer.get_vocab(with_added_tokens=False))
        self.long: dict[str, set[int]] = {}
        for token in self.vocabulary:
            if len(token) > ENDING:
                self.long.setdefault(token[-ENDING:], set()).add(len(token))
        self.lengths: dict[str, tuple[int, ...]] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.pieces: dict[str, Sequence[int]] = {}
        self.parts: dict[str, int] = {}
        # The piece counted last, and for each of its prefixes the last token and the number of tokens.
        self.symbols, self.last, self.counts = "", [""], [0]

    def _follows(self, before: str, token: str) -> bool:
        """Whether `before` and `token`, joined, encode to these two tokens."""
        key = (before, token)
        known = self.pairs.get(key)
        if known is None:
            if len(self.pairs) >= KEPT:
                self.pairs.clear()
            want = [before, token] if before else [token]
            known = self.pairs[key] = [t.value for t in self.model.tokenize(before + token)] == want
        return known

    def _token_lengths(self, ending: str) -> tuple[int, ...]:
        """Lengths of the tokens that may stand at the end of a text with these last symbols, longest first."""
        if len(self.lengths) >= KEPT:
            self.lengths.clear()
        short = (n for n in range(len(ending), 0, -1) if ending[-n:] in self.vocabulary)
        found = self.lengths[ending] = (*sorted(self.long.get(ending, ()), reverse=True), *short)
        return found

    def _piece_counts(self, piece: str) -> Sequence[int]:
        """Tokens of each prefix of a piece that is encoded as one word, by code points, from 0."""
        known = self.pieces.get(piece)
        if known is not None:
            return known
        symbols = byte_symbols(piece)
        vocabulary, pairs, lengths = self.vocabulary, self.pairs, self.lengths
        last, counts = self.last, self.counts
        shared = 0
        for symbol, before in zip(symbols, self.symbols):
            if symbol != before:
                break
            shared += 1
        self.symbols = symbols
        del last[shared + 1:], counts[shared + 1:]
        for end in range(shared + 1, len(symbols) + 1):
            ending = symbols[end - ENDING if end > ENDING else 0:end]
            for length in lengths.get(ending) or self._token_lengths(ending):
                start = end - length
                if start >= 0 and (token := symbols[start:end]) in vocabulary:
                    follows = length == 1 or pairs.get((last[start], token))  # the only one left ends every encoding
                    if follows or follows is None and self._follows(last[start], token):
                        last.append(token)
                        counts.append(counts[start] + 1)
                        break
            else:
                self.symbols = ""
                raise ValueError("the vocabulary lacks a byte")
        if len(symbols) > len(piece):
            counts = [0, *(counts[e] for e in accumulate(len(c.encode()) for c in piece))]
        else:
            counts = counts.copy()
        if piece in CONTRACTIONS:  # cut after its first letter it is no contraction but a mark and a letter
            counts[-2] = 2
        if len(self.pieces) >= KEPT:
            self.pieces.clear()
        self.pieces[piece] = found = bytes(counts) if max(counts) < 256 else counts
        return found

    def _pieces(self, part: str) -> list[str]:
        """The words that the tokenizer encodes one by one."""
        word = part[1:] if part[0] == " " else part
        if is_latin_word(word):
            return [part]
        if word[-1:] in (".", ",") and is_latin_word(word[:-1]):
            return [part[:-1], part[-1]]
        return [part[start:end] for _, (start, end) in self.split(part)]

    def part_counts(self, part: str) -> list[int]:
        """Tokens of each prefix of one independent part, by code points, from 0."""
        counts = [0]
        for piece in self._pieces(part):
            before = counts[-1]
            counts += [before + n for n in self._piece_counts(piece)[1:]]
        return counts

    def _tokens(self, parts: list[str]) -> np.ndarray:
        """Tokens of each part."""
        for known in (self.parts, self.pieces):
            if len(known) + len(parts) > KEPT:
                known.clear()
        for part in sorted({*parts}.difference(self.parts)):
            special = self.special is not None and self.special.fullmatch(part)
            self.parts[part] = 1 if special else sum([self._piece_counts(p)[-1] for p in self._pieces(part)])
        return np.fromiter(map(self.parts.__getitem__, parts), np.int64, len(parts))

    def _split(self, text: str) -> list[str]:
        """Parts of a text; special tokens are parts of their own."""
        if self.special is None or "<" not in text:
            return PART.findall(text)
        return [p for i, piece in enumerate(self.special.split(text)) for p in ([piece] if i % 2 else PART.findall(piece))]

    def count(self, text: str) -> int:
        return int(self._tokens(self._split(text)).sum())

    def count_and_fit(self, text: str, budget: int) -> tuple[int, int]:
        """Tokens of the text, and code points of its longest prefix that encodes
        to at most `budget` tokens."""
        return next(self.count_and_fit_all([text], budget))

    def count_and_fit_all(self, texts: Sequence[str], budget: int) -> Iterator[tuple[int, int]]:
        """`count_and_fit` of each text; parts that many texts have are looked up once."""
        waiting, numbers = [], defaultdict(count().__next__)
        for end, text in enumerate(texts, 1):
            waiting.append((text, np.fromiter(map(numbers.__getitem__, self._split(text)), np.int64)))
            if len(numbers) >= GATHERED or end == len(texts):
                parts = [*numbers]
                tokens = self._tokens(parts)
                for text, found in waiting:
                    sums = tokens[found].cumsum()
                    total, fit = int(sums[-1]) if len(sums) else 0, len(text)
                    if total > budget:
                        at = int(sums.searchsorted(budget, "right"))
                        fit = self._fit(text, [parts[i] for i in found[:at + 2]], at, int(sums[at - 1]) if at else 0, budget)
                    yield total, fit
                waiting, numbers = [], defaultdict(count().__next__)

    def _fit(self, text: str, parts: list[str], at: int, tokens: int, budget: int) -> int:
        """Code points of the longest prefix within the budget, which ends in part `at`, after `tokens` tokens."""
        part, place = parts[at], sum(map(len, parts[:at]))
        if self.special is not None and self.special.fullmatch(part):
            return max(q for q in range(place, place + len(part)) if q == place or self.count(text[:q]) <= budget)
        # Blanks before the cut join into one part, whatever would have followed them.
        before = parts[at - 1] if at and BLANKS.fullmatch(parts[at - 1]) and BLANKS.match(part) else ""
        if BLANKS.fullmatch(part) and at + 1 < len(parts) and BLANKS.match(parts[at + 1]):
            part += parts[at + 1][0]
        fits = [q for q, n in enumerate(self.part_counts(part)) if tokens + n <= budget]
        if before and fits[-1] <= 1:
            joined = tokens - self.part_counts(before)[-1] + self.part_counts(before + part[0])[-1]
            return place + (joined <= budget)
        return place + fits[-1]


def token_counts(spark: SparkSession, text: Column | str, path: str, budget: int) -> Column:
    """struct<n_tokens, fit_chars>: tokens of a whole text, and the length in code
    points of its longest prefix within `budget` tokens. Null counts as empty."""
    counter = shipped(spark, path, PrefixCounter)

    def count(texts: pa.Array) -> pa.Array:
        found = [*counter().count_and_fit_all([t or "" for t in texts.to_pylist()], budget)]
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["n_tokens", "fit_chars"])
    return F.arrow_udf(count, "struct<n_tokens:bigint,fit_chars:bigint>")(text)


def counted_documents(spark: SparkSession, root: str, limit: int = 512) -> DataFrame:
    """Tokens of every document, whether they exceed the limit, and where to cut it then."""
    docs = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counts = token_counts(spark, "text", tokenizer_path("byte_bpe_50k.json"), limit)
    return (docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), counts.alias("counts"))
            .select("doc_id", "n_bytes", "counts.n_tokens", (F.col("counts.n_tokens") > limit).alias("over_limit"), "counts.fit_chars"))
