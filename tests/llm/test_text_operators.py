"""Each operator on small invented rows, against a plain version of what it computes."""

import hashlib
import io
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from zonalake.llm import fingerprints, mixing, near_duplicates, packing, quality_rules, repeats, sharding, token_counts, url_filter, warc
from zonalake.llm.tokenizer_files import ALPHABET, PRINTED, byte_symbols, tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_mix_meets_targets(spark, docs, no_docs):
    sized = docs.withColumn("n", mixing.word_count("text"))
    found = mixing.mix_sources(sized, "n").toPandas()
    assert len(found) == docs.count()
    sizes = found.groupby("source", dropna=False)["n"].sum()
    totals = found.drop_duplicates("source").set_index("source")
    assert (totals["source_size"] == sizes).all()
    assert totals["target"].sum() == pytest.approx(found["n"].sum())
    assert (totals["target"] <= 3 * totals["source_size"] + 1e-6).all()
    assert found["copies"].between(0, 3).all()
    again = mixing.mix_sources(sized, "n").toPandas()
    assert sorted(zip(found["n"], found["copies"])) == sorted(zip(again["n"], again["copies"]))
    assert mixing.mix_sources(no_docs.withColumn("n", mixing.word_count("text")), "n").count() == 0


def test_mix_draws_in_proportion(spark):
    rows = spark.range(4000).selectExpr("id doc_id", "if(id % 4 = 0, 'a', 'b') source", "10 + id % 50 n")
    found = mixing.mix_sources(rows, "n", weights=(1, 1)).toPandas()
    taken = (found["n"] * found["copies"]).groupby(found["source"]).sum()
    target = found.groupby("source")["target"].max()
    assert (abs(taken - target) / target < 0.01).all()


def _least_capacity(sizes, shards):
    best = [0] + [float("inf")] * len(sizes)
    for _ in range(shards):
        best = [0] + [min(max(best[j], sum(sizes[j:i])) for j in range(i)) for i in range(1, len(sizes) + 1)]
    return best[-1]


def test_capacity_is_least(spark):
    random = np.random.default_rng(3)
    for shards in (1, 2, 5):
        sizes = random.integers(1, 50, 14).tolist()
        groups = spark.createDataFrame(list(enumerate(sizes)), "id bigint, bytes bigint")
        row = sharding.balanced_cuts(groups, shards).first()
        assert row["capacity"] == _least_capacity(sizes, shards)
        cuts = [0, *row["starts"], len(sizes)]
        assert len(row["starts"]) == shards - 1
        assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) <= row["capacity"]


def test_shards_keep_equal_texts_together(docs, no_docs):
    found = sharding.shard_documents(docs, shards=3).toPandas()
    assert len(found) == docs.count()
    assert (found.groupby(found["text"].fillna(""))["shard"].nunique() == 1).all()
    for _, slots in found.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert sharding.shard_documents(no_docs).count() == 0


def test_fingerprints(spark, docs, no_docs):
    rows = docs.select("doc_id", "text", fingerprints.fingerprint("text").alias("print"))
    by_id = {r["doc_id"]: r["print"] for r in rows.collect()}
    assert by_id[5] == by_id[6] and by_id[0] == by_id[1]
    apart = lambda a, b: sum(bin((x ^ y) & (1 << 64) - 1).count("1") for x, y in zip(by_id[a], by_id[b]))
    assert apart(5, 7) < 20 < apart(5, 12)
    pairs = {(tuple(r["query"]), tuple(r["match"])) for r in fingerprints.near_fingerprints(rows, rows).collect()}
    wanted = {(tuple(by_id[a]), tuple(by_id[b])) for a in by_id for b in by_id if apart(a, b) <= 6}
    assert pairs == wanted
    following = fingerprints.with_next(docs.select("doc_id", "text"), "doc_id", ["text"], "next").orderBy("doc_id").toPandas()
    assert len(following) == docs.count()
    assert following["next"].iloc[-1]["text"] == "a row without a key"
    assert fingerprints.with_next(no_docs.select("doc_id", "text"), "doc_id", ["text"], "next").count() == 0


def test_simhash_votes():
    words = "a b a b c a b".split()
    terms = Counter(zip(["", *words], words))
    one = lambda w: fingerprints.word_hashes([w.encode()]) if w else fingerprints.START
    votes = np.zeros(128, int)
    for (first, second), count in terms.items():
        term = one(first) * fingerprints.MIX_A + fingerprints.mixed(one(second))
        bits = np.concatenate([fingerprints.mixed(term), fingerprints.mixed(term * fingerprints.MIX_B + fingerprints.MIX_A)])
        votes += np.where(np.unpackbits(bits.view(np.uint8)) == 1, 1, -1) * count.bit_length()
    assert (np.unpackbits(fingerprints.simhash(" ".join(words).encode()).view(np.uint8)) == (votes > 0)).all()


def test_fingerprinted_documents(spark, tmp_path):
    long = " ".join(f"word{i}" for i in range(600))
    texts = {0: long, 1: long, 2: long.replace("word300 ", "other "), 3: None, 100: "é😀 short", 101: "ab", 200: "", 300: long[:2000]}
    spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in fingerprints.fingerprinted_documents(spark, str(tmp_path)).collect()}
    ids, text = sorted(texts), {k: v or "" for k, v in texts.items()}
    assert sorted(rows) == ids
    prints = {k: int(r["fingerprint"], 16) for k, r in rows.items()}
    for doc_id, after in zip(ids, ids[1:] + ids[:1]):
        row, own = rows[doc_id], text[doc_id]
        half = len(own) // 2
        edited = own[:len(own) - half] + text[after][:half]
        assert (row["n_chars"], row["edited_sha256"]) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert row["near_next"] == pytest.approx(1 - (prints[doc_id] ^ prints[after]).bit_count() / 128)
        near = sum((prints[doc_id] ^ prints[other]).bit_count() <= 6 for other in ids if other != doc_id)
        assert row["n_near"] == (near if doc_id % 100 == 0 else None)
    assert rows[0]["n_near"] >= 1 and rows[200]["n_near"] == 1


def test_texts_travel_compressed(spark):
    texts = [None, "", "é😀 short", "one line of many\n" * 900]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string").select("id", F.octet_length("text").alias("n"), fingerprints.packed("text").alias("data"))
    found = rows.select("id", F.length("data").alias("size"), fingerprints.unpacked("data", "n").alias("text")).orderBy("id").collect()
    assert [r["text"] for r in found] == texts and found[3]["size"] < 200


def test_token_counts_try_few_tokens():
    class Tried(set):
        n = 0

        def __contains__(self, token):
            self.n += 1
            return super().__contains__(token)
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        counter = token_counts.PrefixCounter(file.read())
    counter.vocabulary = Tried(counter.vocabulary)
    word = "xqzjvkwq" * 10
    counter.count(word)
    assert len(word) <= counter.vocabulary.n <= 3 * len(word)


def test_words_share_the_counts_of_their_beginning():
    class Tried(set):
        n = 0

        def __contains__(self, token):
            self.n += 1
            return super().__contains__(token)
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        counter = token_counts.PrefixCounter(file.read())
    counter.vocabulary = Tried(counter.vocabulary)
    beginning = "xqzjvkwq" * 10
    counter.count(" ".join(beginning + letter for letter in "abcdefghijklmnopqrstuvwxyz"))
    assert counter.vocabulary.n <= 6 * len(beginning)


def test_token_counts_of_many_texts(monkeypatch):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        counter = token_counts.PrefixCounter(file.read())
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    texts = ["", "we're we've we'd", "nation national nationally nationale", "a<|endoftext|> b", "naïve naïveté 日本 日本語", "", "x" * 300 + " " + "x" * 290, "nation, nations. \n\n we'll"]
    want = [(count(t), max(q for q in range(len(t) + 1) if count(t[:q]) <= 5)) for t in texts]
    for gathered, kept in ((token_counts.GATHERED, token_counts.KEPT), (3, 4), (1, 1)):
        monkeypatch.setattr(token_counts, "GATHERED", gathered)
        monkeypatch.setattr(token_counts, "KEPT", kept)
        assert [*counter.count_and_fit_all(texts, 5)] == want


def test_known_words_are_kept():
    with open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    first = encoder.encode(pa.array(["some words"]))[0].tolist()
    number = encoder["words"]
    encoder.update((str(i), number) for i in range(500_000))
    assert encoder.encode(pa.array(["some words"]))[0].tolist() == first and len(encoder) > 500_000


def test_symbols_of_bytes():
    for text in (*map(chr, range(0x180)), "a b", "é b\n", " plain"):
        assert byte_symbols(text) == "".join(chr(b if b in PRINTED else ALPHABET[b]) for b in text.encode())


def test_token_counts_of_all_prefixes():
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        counter = token_counts.PrefixCounter(file.read())
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    for text in ("", " ", "we're  they'll\n\n don't", "   　x", "a<|endoftext|> b", "日本語 é́", "x" * 300, "1,234.5 ... --\t\ty"):
        for budget in (0, 1, 2, 4):
            fit = max(q for q in range(len(text) + 1) if count(text[:q]) <= budget)
            assert counter.count_and_fit(text, budget) == (count(text), fit), text


def test_pieces_hold_every_token_once(docs, no_docs):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = packing.pack_documents(docs, path, longest=64).toPandas()
    assert found["sequence_id"].is_unique and (found["length"] & (found["length"] - 1) == 0).all() and found["length"].max() <= 64
    texts = {r["doc_id"]: r["text"] for r in docs.where("doc_id not in (5, 8)").collect()}
    for doc_id, pieces in found.dropna(subset="doc_id").groupby("doc_id"):
        if doc_id in texts:
            pieces = pieces.sort_values("start")
            ids = [i for piece in pieces["ids"] for i in piece]
            assert ids == library.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1]
            assert [zlib.crc32(np.array(i, "<u4").tobytes()) for i in pieces["ids"]] == pieces["ids_crc32"].tolist()
    assert packing.pack_documents(no_docs, path).count() == 0


def test_warc_round_trip(spark, tmp_path):
    html = [None, "", "<p>one</p>", "<p>one</p>", "<p>é</p>" * 9000, "<p>one</p>"]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://h/{i}\r\nX: y", h) for i, h in enumerate(html)], "page_id bigint, url string, html string")
    rows = warc.read_warc(spark, warc.write_warc(pages, str(tmp_path / "archives"))).toPandas().set_index("page_id").sort_index()
    assert rows["problem"].isna().all()
    assert rows["record_type"].tolist() == ["response", "revisit", "response", "revisit", "response", "revisit"]
    assert rows["refers_to"].dropna().to_dict() == {1: 0, 3: 2, 5: 2}
    assert rows["payload_bytes"].tolist() == [len((h or "").encode()) for h in html]
    assert rows["payload_digest"].tolist() == [warc.digest_of((h or "").encode()) for h in html]


def test_warc_dictionary_and_damage():
    payloads = [f"<html><title>page {i}</title><p>{hashlib.sha1(bytes([i])).hexdigest() * 9}</p></html>".encode() for i in range(150)]
    records = [(warc.record(i, "u", p, len(p), warc.digest_of(p), None, "2024-01-01T00:00:00Z"), p) for i, p in enumerate(payloads)]
    out = io.BytesIO()
    assert warc.write_archive(iter(records), out) == 150
    whole = out.getvalue()
    assert int.from_bytes(whole[:4], "little") == warc.DICTIONARY_FRAME
    assert list(warc._frames(io.BytesIO(whole))) == [r for r, _ in records]
    # An archive deliberately cut short for the test.
    assert warc.parse_record(list(warc._frames(io.BytesIO(whole[:-5])))[-1])[-1] == "damaged frame"
    assert warc.parse_record(records[0][0].replace(b"page 0", b"page 9"))[-1] == "payload differs from its length or digest"


@pytest.mark.parametrize("chunk", [50, 1 << 20])
def test_warc_goes_on_after_damage(monkeypatch, chunk):
    monkeypatch.setattr(warc, "CHUNK", chunk)
    payloads = [f"page {i} of {i * i}".encode() for i in range(6)]
    records = [warc.record(i, "u", p, len(p), warc.digest_of(p), None, "2024-01-01T00:00:00Z") for i, p in enumerate(payloads)]
    out = io.BytesIO()
    warc.write_archive(((r, None) for r in records), out)
    frames = [warc.ZSTD_FRAME + f for f in out.getvalue().split(warc.ZSTD_FRAME)[1:]]
    assert len(frames) == 6
    # Damage made up for the test: changed content, a lost beginning, a lost end.
    middle = len(frames[2]) // 2
    for bad in (frames[2][:middle] + bytes([frames[2][middle] ^ 255]) + frames[2][middle + 1:], b"????" + frames[2][4:], frames[2][:-9]):
        found = list(warc._frames(io.BytesIO(b"".join([*frames[:2], bad, *frames[3:]]))))
        assert [f for f in found if f] == records[:2] + records[3:] and found.count(None) == 1
    found = list(warc._frames(io.BytesIO(b"".join([frames[0], frames[1][:-9], frames[2][:-9], *frames[3:]]))))
    assert found == [records[0], None, None, *records[3:]]


def test_warc_payloads_and_foreign_ids(spark, tmp_path):
    html = ["<p>é one</p>\r\n\r\n", "<p>two</p>", "<p>two</p>", None]
    pages = spark.createDataFrame([(i, f"u{i}", h) for i, h in enumerate(html)], "page_id bigint, url string, html string")
    rows = {r["page_id"]: r for r in warc.read_warc(spark, warc.write_warc(pages, str(tmp_path / "archives"))).collect()}
    assert [rows[i]["payload"] for i in (0, 1, 3)] == [(html[i] or "").encode() for i in (0, 1, 3)]
    assert rows[2]["payload"] is None and rows[2]["refers_to_id"] == rows[1]["record_id"] == "urn:page:1"
    # Records as another writer would store them, made up for the test.
    names = [c.split()[0] for c in warc.RECORDS.split(", ")]
    for name in ("urn:uuid:a", "urn:uuid:b"):
        whole = (f"WARC/1.0\r\nWARC-Type: conversion\r\nWARC-Record-ID: <{name}>\r\nWARC-Date: 2024-01-01T00:00:00Z\r\n"
                 "Content-Type: text/plain\r\nContent-Length: 10\r\n\r\none\r\n\r\ntwo\r\n\r\n").encode()
        row = dict(zip(names, warc.parse_record(whole), strict=True))
        assert (row["record_id"], row["page_id"], row["payload"], row["problem"]) == (name, None, b"one\r\n\r\ntwo", None)


def test_text_counts():
    text = "a b c d e f g h i\nline | one\nline | one\n\n" + "a b c d e f g h\nÉ#!"
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {i + j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(8)}
    assert quality_rules.text_counts(text.encode())[:5] == (len(words), sum(map(len, words)), 3, len(lines) - len(set(lines)), len(repeated))
    assert quality_rules.text_counts(b"") == (0,) * len(quality_rules.COUNTS)


def test_rules_hold_on_unseen_rows():
    random = np.random.default_rng(5)
    def made(n):
        table = {"x": random.random(n), "y": random.random(n), "z": random.random(n)}
        return table, (table["x"] > 0.8) | ((table["y"] < 0.3) & (table["z"] > 0.6))
    rules = quality_rules.learn_rules(*made(3000))
    table, bad = made(3000)
    caught = np.any([np.all([c.holds(table) for c in rule], axis=0) for rule in rules], axis=0)
    assert (caught == bad).mean() > 0.95
    assert quality_rules.learn_rules({"x": np.zeros(10)}, np.zeros(10, bool)) == []


def test_judged_documents(docs, no_docs):
    rule = [[quality_rules.Condition("word_length", True, 7.5)]]
    found = quality_rules.judge_documents(docs, rule).toPandas().drop_duplicates("doc_id").set_index("doc_id")
    assert found["base_failed"][[0, 1, 10]].all() and not found["kept"][8] and not found["base_failed"][5]
    assert quality_rules.judge_documents(no_docs, rule).count() == 0


def _cut(texts, window):
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    for w in words:
        gone = {i + j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(window)}
        yield len(w), len(gone), [x for i, x in enumerate(w) if i not in gone]


@pytest.mark.parametrize("largest", [2000, 0])
def test_repeats_are_cut(docs, no_docs, monkeypatch, largest):
    monkeypatch.setattr(repeats, "GROUP_SLICES", largest)
    texts = [r["text"] for r in docs.collect()]
    found = [(r["n_words"], r["n_removed"], WORD.findall(r["text"] or "")) for r in repeats.without_repeats(docs).collect()]
    assert sorted(found) == sorted(_cut(texts, repeats.WINDOW))
    assert repeats.without_repeats(no_docs).count() == 0


def test_urls(spark):
    urls = ["http://WWW.Example.com/en/a?b#c", "https://example.com/en/", "http://a.net/es/x", "http://a.net/de/", "http://cheap-pills.org/", "http://free.org/free",
            "http://casino.org", "http://casinos.org/", None, "", "no scheme", "http://example.com"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rows = url_filter.filter_urls(pages).orderBy("page_id").collect()
    assert [r["rule"] for r in rows] == ["www.example.com/en/", "example.com/en/", "net/es/"] + [None] * 9
    assert [r["verdict"] for r in rows] == ["allow", "block", "block", "allow", "block", "allow", "block"] + ["allow"] * 5
    assert (rows[0]["host"], rows[0]["path"], rows[8]["host"], rows[10]["path"]) == ("www.example.com", "/en/a", "", "")


def test_urls_by_own_vocabulary(spark):
    urls = ["http://a.org/Bad", "http://a.org/badly", "http://a.org/x-y", "http://a.org/x-x", "http://a.org/x/y/z", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    judged = lambda **terms: [r["verdict"] == "block" for r in url_filter.filter_urls(pages, [], **terms).orderBy("page_id").collect()]
    strict, soft = ["BAD", ""], ["x", "y", "z", "bad"]
    for needed in (2, 3):
        parts = [set(re.findall("[a-z]+", (u or "").lower())) for u in urls]
        assert judged(strict=strict, soft=soft, soft_needed=needed) == ["bad" in p or len(p & {"x", "y", "z"}) >= needed for p in parts]
    assert not any(judged(strict=[], soft=[]))


def _groups(rows, n):
    sets = []
    for _, text in rows:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set()))
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(k for (k, _), h in zip(rows, group) if h == g) for g in set(group)}
    return sorted((k, len(s), least[g]) for (k, _), s, g in zip(rows, sets, group))


def test_near_duplicates(spark, docs, no_docs):
    random = np.random.default_rng(7)
    base = [f"w{i}" for i in range(150)]
    family = [" ".join(f"new{random.integers(1e9)}" if random.random() < edits else w for w in base) for edits in np.linspace(0, 0.08, 120)]
    rows = [(r["doc_id"], r["text"]) for r in docs.where("doc_id is not null").collect()] + [(100 + i, t) for i, t in enumerate(family)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), n=4).collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == _groups(rows, 4)
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.where("doc_id in (5, 6, 7)").count() == 1 and kept.where("doc_id is null").count() == 1
    assert near_duplicates.near_duplicates(no_docs).count() == 0
