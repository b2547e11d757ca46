"""Token alignment against a plain version that encodes every text whole."""

from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.helpers import make_root
from zonalake.llm import alignment
from zonalake.llm.tokenizer_files import tokenizer_path


def _ends(ids, table):
    return np.cumsum([len(table[i]) for i in ids]).tolist()


@pytest.fixture(scope="module")
def plain_groups():
    """Groups of a text, by encoding it whole with both libraries and comparing ends one by one."""
    one = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    tables = (alignment.ByteLevel(one.to_str()).bytes, alignment.Pieces(other.serialized_model_proto()).bytes)

    def groups(text):
        a, b = one.encode(" " + (text or ""), add_special_tokens=False).ids, other.encode(text or "")
        if not text or any(b"".join(table[i] for i in ids) != (" " + text).encode() for ids, table in zip((a, b), tables)):
            return [], [], []
        ends = [_ends(a, tables[0]), _ends(b, tables[1])]
        found, i, j = [], 0, 0
        for end in sorted({*ends[0]} & {*ends[1]}):
            to = ends[0].index(end) + 1, ends[1].index(end) + 1
            found.append((a[i:to[0]], b[j:to[1]]))
            i, j = to
        return a, b, found
    return groups


def test_common_ends():
    random = np.random.default_rng(1)
    for _ in range(300):
        one, other = (np.flatnonzero(random.random(random.integers(0, 60)) < p) for p in random.random(2))
        i, j = alignment.common_ends(one, other)
        assert one[i].tolist() == other[j].tolist() == np.intersect1d(one, other).tolist()


ODD_TEXTS = [None, "", " ", "a ", " a", "a  b", "a   b  \n  c", "\n\n  def f(x):\n\treturn x ", "don't  STOP", "x  y  z", "▁ is no blank",
             "naïve café 日本語 🙂 ​", "<s> <|endoftext|> </s> <0x41>", "z" * 3000, "tab\t tab \t tab", "end\n", "one\r\ntwo \r\n three"]


def test_groups_equal_those_of_whole_texts(spark, docs, plain_groups):
    odd = spark.createDataFrame([(100 + i, t, i) for i, t in enumerate(ODD_TEXTS)], "doc_id bigint, text string, links int")
    rows = docs.select("doc_id", "text", F.lit(1).alias("links")).unionByName(odd)
    size = 32_000
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    got = {(r["doc_id"], r["text"]): r for r in alignment.align_tokens(rows, *paths).join(rows, "doc_id").where("doc_id is not null").collect()}
    for (_, text), row in got.items():
        a, b, groups = plain_groups(text)
        assert (row["n_a"], row["n_b"]) == (len(a), len(b)), text
        assert row["groups"] == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups), text
    links = alignment.align_tokens(odd, *paths).select("doc_id", "links").collect()
    for row in links:
        wanted = Counter(x[-1] * size + y[-1] for x, y in plain_groups(ODD_TEXTS[row["doc_id"] - 100])[2])
        assert {link["pair"]: link["times"] for link in row["links"]} == wanted


def test_link_counts_of_all_documents(spark, docs, no_docs, plain_groups):
    counts, links = Counter(), {}
    rows = docs.select("doc_id", "text").collect()
    for n, row in enumerate(rows):
        links[n] = [(a[-1], b[-1]) for a, b in plain_groups(row["text"])[2]]
        counts.update(links[n])
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    wanted = sorted((rows[n]["doc_id"] or -1, len(found), len(found), sum(counts[x] == most[x[1]] for x in found), sum(counts[x] for x in found))
                    for n, found in links.items())
    got = alignment.aligned_documents(spark, make_root(spark, {"documents": docs}))
    assert sorted((r[0] or -1, *r[1:]) for r in got.select("doc_id", "n_groups", "n_links", "n_best", "count_sum").collect()) == wanted
    assert alignment.aligned_documents(spark, make_root(spark, {"documents": no_docs})).count() == 0
