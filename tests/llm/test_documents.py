"""Operators that treat each document by itself, against plain versions of their rules."""

import hashlib
import math
import os
import re
import zlib
from array import array
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowtables.llm import bpe, jobs, merkle
from flowtables.llm.decontaminate import find_passages
from flowtables.llm.importance import resample
from flowtables.llm.language import identify_language, learn_profiles
from flowtables.llm.shared import read_corpus
from flowtables.llm.sharding import assign_shards, write_shards
from flowtables.llm.token_files import read_token_files, write_token_files
from flowtables.llm.url_filter import GlobSet, Rule, judge_urls
from flowtables.session import new_run_folder

from .conftest import ODD_TEXTS


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(jobs.tokenizer_file())


# --- URLs -------------------------------------------------------------------

def test_globs_match_like_regular_expressions():
    globs = ["a*b", "*a?c**", "**/x", "?", "a/**", "*", "ab*/c*d", "a**b*c"]
    texts = ["", "a", "ab", "a/b", "xaxc/y/z", "q/w/x", "/x", "a/", "abzz/cqqd", "a/x/bc", "aXbYc", "ab/c/d"]
    for glob in globs:
        rule = "".join({"**": ".*", "*": "[^/]*", "?": "[^/]"}.get(t, re.escape(t))
                       for t in re.findall(r"\*\*|.", glob))
        for text in texts:
            assert (GlobSet([glob]).match(text) == 0) == bool(re.fullmatch(rule, text, re.S)), (glob, text)
    assert GlobSet(globs).match("a") == 5 and GlobSet([]).match("a") is None


def plain_verdict(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = ("".join(c.lower() if c.isascii() else c for c in m[1]), m[2]) if m else ("", "")
    fits = []
    for rule in rules:
        site, _, start = rule.site.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith("/" + start):
            fits.append(rule)
    best = max(fits, key=lambda r: len(r.site), default=None)
    return host, path, best and best.site, best.verdict if best else "allow"


def test_url_verdicts(spark, sf0001):
    urls = [None, "", "no scheme.com/", "HTTP://WWW.Example.COM/en/1?x=http://a.net/es/", "http://example.com/en",
            "http://badexample.com/en/", "http://a.example.com/en/", "http://x.net/fr/é#a", "http://x.com", "http://net/es/",
            "http://x.org/a.com/", "http://É.com/\n/x", "http://x.com?/", "http://x.net/es/" + "a" * 50_000]
    urls += urls[:4]
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "id int, url string, host string")
    for r in judge_urls(df, "url", jobs.SITE_RULES).collect():
        assert (r.host, r.path, r.rule, r.verdict) == plain_verdict(r.url, jobs.SITE_RULES)
    pages = {r.page_id: r.url for r in read_corpus(spark, sf0001, "pages").collect()}
    found = jobs.page_verdicts(spark, sf0001).collect()
    assert len(found) == len(pages)
    for r in found:
        assert (r.host, r.path, r.rule, r.verdict) == plain_verdict(pages[r.page_id], jobs.SITE_RULES)
    assert judge_urls(df.limit(0), "url", [Rule("block", "a/")]).count() == 0


# --- tokens -----------------------------------------------------------------

def test_token_files_hold_what_the_tokenizer_gives(spark, odd_texts, tokenizer):
    folder = new_run_folder(spark, "tokens")
    write_token_files(odd_texts, "doc_id", "text", jobs.tokenizer_file(), 2, folder)
    found = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    start = 0
    for row, (doc_id, text) in zip(found, sorted(ODD_TEXTS, key=lambda r: r[0]), strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.key, row.start) == (doc_id, start)
        assert bytes(row.ids) == b"".join(i.to_bytes(4, "little") for i in ids), text
        start += len(ids)
    write_token_files(odd_texts.limit(0), "doc_id", "text", jobs.tokenizer_file(), 2, folder + "-empty")
    assert read_token_files(spark, folder + "-empty").count() == 0


def test_token_file_index(spark, sf0001, tokenizer):
    docs = sorted((r.doc_id, r.text) for r in read_corpus(spark, sf0001).select("doc_id", "text").collect())
    found = sorted(jobs.token_file_index(spark, sf0001).collect())
    start = 0
    for row, (doc_id, text) in zip(found, docs, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(packed))
        start += len(ids)


def test_encoding_and_decoding_equal_the_tokenizer(spark, odd_texts, tokenizer):
    spec = tokenizer.to_str()
    for size in (0, 20):  # without and with words in the lexicon
        name = bpe.publish_lexicon(odd_texts, "text", spec, words=size)
        coded = bpe.decode(bpe.encode(odd_texts, "text", spec, name), "ids", spec)
        rows = coded.select("doc_id", "text", "ids", "decoded").collect()
        assert len(rows) == len(ODD_TEXTS)
        for r in rows:
            assert r.ids == tokenizer.encode(r.text or "", add_special_tokens=False).ids, r.text
            assert r.decoded == tokenizer.decode(r.ids, skip_special_tokens=False) == (r.text or "")


def test_lexicon_is_minimal_and_exact():
    words = {w.encode(): [i, i + 1][:i % 3] for i, w in enumerate(["", "tap", "taps", "top", "tops", "é", "stop", "stops"])}
    lexicon = bpe.Lexicon(bpe.compile_lexicon(words))
    assert lexicon.find([*words, b"ta", b"tapss", b"x"]) == [*(array("I", ids).tobytes() for ids in words.values()), *[None] * 3]
    assert bpe.Lexicon(bpe.compile_lexicon({})).find([b"", b"a"]) == [None, None]
    small = bpe.Lexicon(bpe.compile_lexicon({a + b: [1] for a in (b"a", b"b", b"c") for b in (b"ing", b"ed")}))
    assert len(small.accepts) <= 8  # the endings are stored once, not once per beginning


def test_token_round_trip(spark, sf0001, tokenizer):
    texts = {r.doc_id: r.text or "" for r in read_corpus(spark, sf0001).select("doc_id", "text").collect()}
    for r in jobs.token_round_trip(spark, sf0001).collect():
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert tuple(r)[1:] == (len(ids), sha(",".join(map(str, ids))), sha(texts[r.doc_id]))


# --- shards -----------------------------------------------------------------

def test_shards_are_balanced_contiguous_and_gapless(spark, odd_texts):
    sized = odd_texts.withColumn("size", (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long"))
    rows = assign_shards(sized.where("doc_id <> 9"), ["doc_id"], "size", 3).orderBy("shard", "slot").collect()
    assert [r.doc_id for r in rows] == sorted(d for d, _ in ODD_TEXTS if d != 9)
    for shard in range(3):
        assert [r.slot for r in rows if r.shard == shard] == list(range(sum(r.shard == shard for r in rows)))
        size = sum(r["size"] for r in rows if r.shard == shard)
        assert abs(size - sum(r["size"] for r in rows) / 3) <= max(r["size"] for r in rows)
    assert assign_shards(sized.limit(0), ["doc_id"], "size", 3).count() == 0
    folder = new_run_folder(spark, "shards")
    write_shards(assign_shards(sized, ["doc_id"], "size", 3), folder)
    assert spark.read.parquet(f"{folder}/shard=1").count() == 1  # the long text fills a shard alone


def test_document_shards(spark, sf0001):
    texts = {r.doc_id: (r.text or "").encode() for r in read_corpus(spark, sf0001).select("doc_id", "text").collect()}
    rows = jobs.document_shards(spark, sf0001).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    sizes = Counter()
    for r in rows:
        assert (r["size"], r.text_crc32, r.law) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id]), "bytes")
        sizes[r.shard] += r["size"]
    assert set(sizes) == set(range(8))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in rows)


# --- benchmark passages -----------------------------------------------------

def plain_overlap(text, items, window=13):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        other = words(item_text)
        n = min(window, len(other))
        windows = {tuple(other[i:i + n]) for i in range(len(other) - n + 1)} if n else set()
        for i in range(len(doc) - n + 1):
            if tuple(doc[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item))
    return len(doc), len(hit), sorted(found)


def test_passages_equal_a_plain_search(spark):
    long = " ".join(f"w{i}" for i in range(40))
    items = [(1, long), (2, "One, two; THREE"), (3, None), (4, ""), (5, "?!"), (None, "no id here"), (1, long),
             (10, "la " * 20), (11, " ".join(f"w{i}" for i in range(5, 17)))]
    docs = [None, "", "...", "one two three", "x One-two\nthree one TWO three", long, long.upper().replace(" ", " - "),
            " ".join(f"w{i}" for i in range(3, 15)), " ".join(f"w{i}" for i in range(3, 16)), "la " * 30, "la " * 12,
            "é " + " ".join(f"w{i}" for i in range(20, 40)) + " y " + " ".join(f"w{i}" for i in range(14)), "no id here",
            "one twothree one two"] * 2
    df = spark.createDataFrame(list(enumerate(docs)), "id int, text string")
    bench = spark.createDataFrame(items, "id int, text string")
    rows = find_passages(df, "text", bench, "id", "text").collect()
    assert len(rows) == len(docs)
    for r in rows:
        n, hit, found = plain_overlap(r.text, [("" if i is None else i, t) for i, t in items])
        assert (r.n_words, r.n_hit, sorted({p["item"] for p in r.passages})) == (n, hit, found), r.text
    span = next(r for r in rows if r.text and r.text.startswith("x One"))
    assert {r_["start"]: span.text[r_["start"]:r_["end"]] for r_ in span.passages} == {2: "One-two\nthree", 16: "one TWO three"}
    assert find_passages(df, "text", bench.limit(0), "id", "text").where("n_hit > 0").count() == 0


def test_passages_in_several_blocks(spark, monkeypatch):
    from flowtables.llm import decontaminate
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 10)
    df = spark.createDataFrame([(1, "a b c d e f"), (2, "q")], "id int, text string")
    bench = spark.createDataFrame([(1, "a b c"), (2, "b c d"), (3, "f")], "id int, text string")
    found = {r.id: (r.n_hit, len(r.passages)) for r in find_passages(df, "text", bench, "id", "text").collect()}
    assert found == {1: (5, 3), 2: (0, 0)}


def test_benchmark_overlap(spark, sf0001):
    items = [(r.item_id, r.text) for r in read_corpus(spark, sf0001, "benchmark").collect()]
    texts = {r.doc_id: r.text for r in read_corpus(spark, sf0001).select("doc_id", "text").collect()}
    rows = jobs.benchmark_overlap(spark, sf0001).collect()
    assert len(rows) == len(texts) and any(r.contaminated for r in rows)
    for r in rows:
        n, hit, found = plain_overlap(texts[r.doc_id], items)
        assert tuple(r)[1:] == (n, hit, len(found), sha(",".join(found)), hit > 0 and 20 * hit >= n)


# --- languages --------------------------------------------------------------

def test_language_of_odd_rows(spark, odd_texts):
    train = spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "en"), ("x", None)],
                                  "text string, lang string")
    profiles = learn_profiles(train, "text", "lang")
    assert set(profiles) == {"en", "de"}
    found = {r.doc_id: r.found for r in odd_texts.select("doc_id", identify_language(F.col("text"), profiles).alias("found")).collect()}
    assert found[1].language == "en" and all(0 <= f.score <= 1 for f in found.values())
    assert {d for d, f in found.items() if f.language == "und"} == {2, 3}
    none = odd_texts.select(identify_language(F.col("text"), {}).alias("f")).select("f.language").distinct().collect()
    assert [r.language for r in none] == ["und"]


def test_held_out_languages(spark, sf001):
    rows = jobs.document_languages(spark, sf001).join(read_corpus(spark, sf001).select("doc_id", "lang"), "doc_id").collect()
    held = [r for r in rows if r.held_out and r.lang]
    assert {r.doc_id for r in rows if r.held_out} == {r.doc_id for r in rows if zlib.crc32(str(r.doc_id).encode()) % 4 == 2}
    assert sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held)


# --- quality ----------------------------------------------------------------

def test_resampling_prefers_the_target(spark):
    good = ["the quick brown fox jumps over the lazy dog", "a lazy dog and a quick fox"]
    junk = ["buy now $$$ click here", "click click buy buy"]
    rows = [(i, (good if i % 2 else junk)[i // 2 % 2]) for i in range(200)] + [(200, None), (201, ""), (5, good[0])]
    df = spark.createDataFrame(rows, "id long, text string").repartition(4)
    targets = spark.createDataFrame([(i,) for i in range(1, 100, 2)] + [(None,)], "id long")
    found = resample(df, "id", "text", targets, 0.5).collect()
    assert len(found) == len(rows) and sum(r.selected for r in found) == math.ceil(len(rows) / 2)
    assert sum(r.selected and r.id % 2 for r in found if r.id < 200) > 85
    assert sorted(found) == sorted(resample(df.repartition(2), "id", "text", targets, 0.5).collect())
    assert resample(df.limit(0), "id", "text", targets, 0.5).count() == 0


def test_quality_sample_leaves_junk_out(spark, sf001):
    rows = jobs.quality_sample(spark, sf001).join(read_corpus(spark, sf001, "labels"), "doc_id").collect()
    share = lambda quality: sum(r.selected for r in rows if r.quality == quality) / sum(r.quality == quality for r in rows)
    assert share(1) > 0.9 and share(0) < 0.5


# --- fingerprints -----------------------------------------------------------

def test_trees_tell_equal_texts_and_locate_edits(spark, odd_texts):
    rows = odd_texts.select("text", merkle.merkle_tree(F.col("text"))["root"].alias("root")).collect()
    texts, roots = {r.text or "" for r in rows}, {r.root for r in rows}
    assert len(roots) == len(texts) == len({(r.text or "", r.root) for r in rows})
    old = "\n".join(f"paragraph {i} with a few words" for i in range(20))
    new = old.replace("paragraph 11", "section 11") + "\nmore"
    pair = spark.createDataFrame([(old, new)], "old string, new string")
    trees = pair.select(merkle.merkle_tree(F.col("old")).alias("a"), merkle.merkle_tree(F.col("new")).alias("b"))
    row = trees.select(merkle.edited_paragraphs(F.col("a"), F.col("b")), merkle.edited_paragraphs(F.col("a"), F.col("a"))).first()
    assert tuple(row) == ([11, 20], [])


def test_document_fingerprints(spark, sf0001):
    docs = sorted(((r.doc_id, r.text or "") for r in read_corpus(spark, sf0001).select("doc_id", "text").collect()), reverse=True)
    found = {r.doc_id: r for r in jobs.document_fingerprints(spark, sf0001).collect()}
    assert len(found) == len(docs)
    for (doc_id, text), (next_id, after) in zip(docs, docs[1:] + docs[:1]):
        r, k = found[doc_id], len(text) // 3
        assert (r.n_chars, r.edited_sha256) == (len(text), sha(text[:len(text) - k] + after[:k]))
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert (r.near_next == 1) == (text == after) == (r.fingerprint == found[next_id].fingerprint)
    assert len({t for _, t in docs}) == len({r.fingerprint for r in found.values()})
    assert sum(r.near_edited > r.near_next for r in found.values()) > 0.95 * len(found)


def test_fingerprints_line_up_again_after_an_inserted_word(spark):
    text = " ".join(f"w{i * i % 977}" for i in range(200))
    rows = [("front", "new " + text), ("middle", text.replace(" w100 ", " w100 new ")), ("gone", text.split(" ", 1)[1]),
            ("same", text), ("other", " ".join(f"v{i}" for i in range(200))), ("empty", ""), ("space", " \n\t")]
    prints = spark.createDataFrame([(n, t, text) for n, t in rows], "name string, text string, old string").select(
        "name", *[merkle.fingerprint(merkle.merkle_tree(F.col(c))).alias(c) for c in ("text", "old")])
    found = {r.name: r.likeness for r in prints.select("name", merkle.likeness(F.col("text"), F.col("old")).alias("likeness")).collect()}
    assert found["same"] == 1 and found["other"] == found["empty"] == found["space"] == 0
    assert all(0.8 < found[n] < 1 for n in ("front", "middle", "gone"))


def test_decoding_workers_need_no_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(bpe, "vocabulary", lambda _: SimpleNamespace(tokens={1: b"a", 2: "é".encode()}))
    ids = spark.createDataFrame([([1, 2, 9],), (None,)], "ids array<int>")
    assert [r.decoded for r in bpe.decode(ids, "ids", "read by the caller only").collect()] == ["aé", ""]


def test_words_and_marks_are_encoded_without_cutting(monkeypatch, tokenizer):
    vocab = bpe.vocabulary(tokenizer.to_str())
    encoder = bpe.Encoder(vocab, bpe.Lexicon(bpe.compile_lexicon({b" stone": vocab.merge(b" stone")})))
    text = "The stone, a small one, fell. Why? It was loose!"
    monkeypatch.setattr(bpe, "WORD", None)
    assert encoder.encode([text]) == [np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.int32).tobytes()]


def test_encoding_workers_let_go_of_words(spark, odd_texts, tokenizer):
    spec = tokenizer.to_str()
    name = bpe.publish_lexicon(odd_texts, "text", spec)
    bpe.encode(odd_texts, "text", spec, name).write.format("noop").mode("overwrite").save()

    def kept(batches):
        words = bpe.encoder(spec, name)
        yield pa.RecordBatch.from_pydict({"n": [len(words.spaced) + len(words.plain)]})

    assert {r.n for r in odd_texts.select("doc_id").mapInArrow(kept, "n long").collect()} == {0}
