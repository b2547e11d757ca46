"""The stages of the corpus pipeline, each on documents whose columns bear names that operators use themselves."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import make_root
from zonalake.llm.near_duplicates import without_near_duplicates
from zonalake.llm.repeats import without_repeats

CLASHING = ["row", "cut", "marks", "wanted", "target", "near_row", "source_size", "copies", "kept", "base_failed", "text_counts", "n_words",
            "n_removed", "bits", "first", "mix_words", "run", "node", "record_no"]


@pytest.fixture(scope="module")
def corpus(spark):
    """Invented documents: plain ones, a near copy, a shared passage, too short and repetitive ones."""
    plain = [" ".join(f"w{(i * 7 + j * j) % 501}d{i}" for j in range(150)) for i in range(12)]
    passage = " ".join(f"shared{i}" for i in range(50))
    texts = [*plain, plain[3] + " end", plain[4] + " " + passage, passage + " " + plain[5][::-1], "too short", "again " * 300, None]
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for n, name in enumerate(CLASHING):
        docs = docs.withColumn(name, F.concat(F.lit(f"{n}:"), F.col("doc_id").cast("string")))
    return docs


def test_stages_keep_all_columns(spark, corpus):
    labels = spark.createDataFrame([(i, 1, 0) for i in range(12)], "doc_id bigint, quality int, toxic int")
    root = make_root(spark, {"documents": corpus, "labels": labels})
    docs, kept = corpus, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == corpus.columns and [f.dataType for f in docs.schema] == [f.dataType for f in corpus.schema]
        rows = docs.collect()
        kept[name] = {r["doc_id"]: r["text"] for r in rows}
        assert rows and all(r[c] == f"{n}:{r['doc_id']}" for r in rows for n, c in enumerate(CLASHING)), name
        docs = spark.createDataFrame(rows, corpus.schema)
    assert set(kept["quality_rules"]) == set(range(15))
    assert set(kept["near_duplicates"]) == set(range(15)) - {12}
    assert set(kept["repeated_passages"]) == set(kept["near_duplicates"])
    assert not any("shared" in t for t in kept["repeated_passages"].values())
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.agg(F.sum("length")).first()[0] > 0


def test_second_text_column(spark, corpus):
    """A column named text stays as it is when another one holds the text."""
    docs = corpus.select("doc_id", F.col("text").alias("body"), F.lit("kept").alias("text"), "row")
    for found in (without_repeats(docs, text="body"), without_near_duplicates(docs, text="body")):
        assert found.columns[:4] == docs.columns
        assert all(r["text"] == "kept" and r["row"] == f"0:{r['doc_id']}" for r in found.collect())
