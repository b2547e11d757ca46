"""From raw documents to packed training sequences, one stored table per stage.

`STAGES` lists the stages in order. Each takes (spark, docs, root) and returns
the documents it keeps, in the columns it got; the last returns the packed
sequences. `root` is the folder with the lake's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalake.llm.mixing import mix_sources, word_count
from zonalake.llm.near_duplicates import without_near_duplicates
from zonalake.llm.packing import pack_documents
from zonalake.llm.quality_rules import judge_documents, rules_from_labels
from zonalake.llm.records import restored, set_aside
from zonalake.llm.repeats import without_repeats
from zonalake.llm.tokenizer_files import tokenizer_path
from zonalake.session import stored
from zonalake.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the base rules or the rules learned from labels reject."""
    rules = rules_from_labels(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return judge_documents(set_aside(docs, "text"), rules).where("kept").select(*restored(docs.columns, "text"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that occur more than once; documents stay, with shorter texts."""
    cut = without_repeats(set_aside(docs, "doc_id", "text")).select(*restored(docs.columns, "doc_id", "text"))
    return cut.withColumn("n_chars", F.char_length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    used = ["doc_id", "source", "text"]
    mixed = mix_sources(set_aside(docs, *used).withColumn("mix_words", word_count("text")), "mix_words")
    return mixed.withColumn("mix_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select(*restored(docs.columns, *used))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids in sequences of at most 2048, each of one document."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeats),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages on the documents under `root`."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
