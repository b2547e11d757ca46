"""Quality rules learned from labelled documents as an ordered decision list.

Every rule is a conjunction of thresholds on statistics of the text. Rules are
found one after another: a rule is grown on two thirds of the labelled rows by
the condition that gains most, pruned on the others, and kept if nearly
all it catches there is bad; then the rows it covers are set aside. The list
becomes one Spark conditional expression that a person can read and edit.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalake.llm.words import gram_hashes, texts_as_bytes, word_hashes
from zonalake.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"
CAPITALS = bytes(range(65, 91))
WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_exclamations", "n_distinct_words")
# Statistics that rules may test, as SQL over the counts.
FEATURES = {
    "word_length": "word_chars / n_words", "symbols_per_word": "n_symbols / n_words", "dup_line_share": "n_dup_lines / n_lines",
    "repeat_share": "n_repeat_words / n_words", "capital_share": "n_capitals / word_chars",
    "exclamations_per_word": "n_exclamations / n_words", "distinct_share": "n_distinct_words / n_words",
}


def text_counts(text: bytes) -> tuple[int, ...]:
    """The `COUNTS` of one text."""
    hashes = word_hashes(text.split())
    n = len(hashes)
    seen, duplicates, lines = set(), 0, 0
    for line in text.split(b"\n"):
        if line.strip(SPACES):
            lines += 1
            duplicates += line in seen
            seen.add(line)
    repeated = 0
    if n > WINDOW:
        _, which, counts = np.unique(gram_hashes(hashes, WINDOW), return_inverse=True, return_counts=True)
        starts = np.flatnonzero(counts[which] > 1)
        edges = np.bincount(starts, minlength=n + 1)[:n + 1] - np.bincount(starts + WINDOW, minlength=n + 1)[:n + 1]
        repeated = int((np.cumsum(edges[:n]) > 0).sum())
    inside = text.translate(None, SPACES)
    return (n, len(inside.decode()), len(text) - len(text.translate(None, SYMBOLS)), duplicates, repeated, lines,
            len(text) - len(text.translate(None, CAPITALS)), text.count(b"!"), len(np.unique(hashes)))


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the struct `text_counts` of whole texts; null counts as empty."""
    def count(texts: pa.Array) -> pa.Array:
        found = np.array([text_counts(t) for t in texts_as_bytes(texts)], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(found[:, i].copy()) for i in range(len(COUNTS))], list(COUNTS))
    counted = F.arrow_udf(count, "struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">")
    # Otherwise a filter on the counts would be moved below them, and count every text a second time.
    return docs.withColumn("text_counts", counted.asNondeterministic()(text))


def base_failed(counts: str = "text_counts") -> Column:
    """Too short, or more than 30% of the words stand in repeated windows."""
    n = F.col(f"{counts}.n_words")
    return (n < 20) | (100 * F.col(f"{counts}.n_repeat_words") > 30 * n)


@dataclass(frozen=True)
class Condition:
    """`feature` is at most, or else above, a threshold."""
    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return (table[self.feature] > self.threshold) == self.above

    def column(self, features: dict[str, Column]) -> Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


def _best_condition(table: dict[str, np.ndarray], bad: np.ndarray, covered: np.ndarray) -> Condition | None:
    """The threshold with the most information gained on the covered rows."""
    all_bad, everything = bad[covered].sum(), covered.sum()
    best, found = 1e-9, None
    for feature, values in table.items():
        order = np.argsort(values[covered], kind="stable")
        ranked, hits = values[covered][order], np.cumsum(bad[covered][order])
        cuts = np.flatnonzero(ranked[1:] > ranked[:-1])
        for above in (False, True):
            hit = all_bad - hits[cuts] if above else hits[cuts]
            size = everything - cuts - 1 if above else cuts + 1
            gain = hit * (np.log2(np.maximum(hit, 1e-9) / size) - np.log2(all_bad / everything))
            if len(gain) and gain.max() > best:
                at = cuts[gain.argmax()]
                best, found = gain.max(), Condition(feature, above, float((ranked[at] + ranked[at + 1]) / 2))
    return found


def _covers(rule: list[Condition], table: dict[str, np.ndarray], among: np.ndarray) -> np.ndarray:
    return reduce(operator.and_, (c.holds(table) for c in rule), among)


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95, longest: int = 3, most: int = 20) -> list[list[Condition]]:
    """Rules for the rows marked `bad`, by sequential covering.

    A rule is kept while at least `precision` of what it covers is bad, over
    all rows and over those that it was pruned on.
    """
    rules: list[list[Condition]] = []
    left = np.ones(len(bad), bool)
    grows = np.arange(len(bad)) % 3 > 0
    while len(rules) < most and (bad & left & grows).any():
        rule: list[Condition] = []
        while len(rule) < longest:
            covered = _covers(rule, table, left & grows)
            if bad[covered].all() or not (found := _best_condition(table, bad, covered)):
                break
            rule.append(found)

        def worth(conditions: list[Condition]) -> float:
            covered = _covers(conditions, table, left & ~grows)
            hits = bad[covered].sum()
            return (2 * hits - covered.sum()) / max(1, covered.sum()) if conditions else -1
        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule.pop()
        covered = _covers(rule, table, left)
        if not rule or bad[covered].mean() < precision or worth(rule) < 2 * precision - 1:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def features(counts: str = "text_counts") -> dict[str, Column]:
    """The `FEATURES` as columns; null where they are undefined."""
    def ratio(sql: str) -> Column:
        top, below = sql.split(" / ")
        return F.try_divide(F.col(f"{counts}.{top}").cast("double"), F.col(f"{counts}.{below}"))
    return {name: ratio(sql) for name, sql in FEATURES.items()}


def passes(rules: list[list[Condition]], counts: str = "text_counts") -> Column:
    """The decision list as a conditional expression: false at the first rule that holds."""
    columns = features(counts)
    verdict = F.when(F.lit(False), False)
    for rule in rules:
        verdict = verdict.when(reduce(operator.and_, (c.column(columns) for c in rule)), False)
    return verdict.otherwise(True)


def rules_from_labels(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> list[list[Condition]]:
    """Learn from at most `sample` labelled documents, picked by a hash of their id.

    `labels` has `doc_id` and `quality` (0 is bad); rows with nulls are left
    out, and an id labelled both ways is bad. Documents that fail the base
    rules teach nothing. Without bad examples there are no rules.
    """
    picked = (labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (with_counts(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")).where(~base_failed())
            .select("doc_id", "quality", *[c.alias(n) for n, c in features().items()]).orderBy(F.xxhash64("doc_id"), "doc_id").toPandas())
    table = {name: rows[name].fillna(0).to_numpy(float) for name in FEATURES}
    return learn_rules(table, (rows["quality"] == 0).to_numpy())


def judge_documents(docs: DataFrame, rules: list[list[Condition]], text: str = "text") -> DataFrame:
    """Add `text_counts`, `base_failed` and `kept`. Empty and null texts fail the
    base rules. Columns of `docs` with these names are replaced."""
    return with_counts(docs, text).withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & passes(rules))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict for every document, by rules learned from its labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    rules = rules_from_labels(docs, read_table(spark, root, "labels"))
    return judge_documents(docs, rules).select("doc_id", *[f"text_counts.{c}" for c in COUNTS[:5]], "base_failed", "kept")
