"""Alignment of two tokenizers' tokens, against a plain merge of one document at a time."""

import hashlib
import itertools
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowtables.llm import alignment, jobs
from flowtables.llm.shared import read_corpus, write_and_reread

from .conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def models():
    with open(jobs.tokenizer_file(), encoding="utf-8") as f, open(jobs.tokenizer_file(name=jobs.PIECES), "rb") as g:
        return f.read(), g.read()


@pytest.fixture(scope="module")
def tokens_of(models):
    """The two tokenizers' own ids of a text with every token's bytes, or nothing where these differ from the text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    a, b = Tokenizer.from_str(models[0]), SentencePieceProcessor(model_proto=models[1])
    a.encode_special_tokens = True
    tables = alignment.vocabularies(*models)

    def found(text):
        if not text:
            return [], []
        sides = [[(i, t.tokens[i]) for i in ids] for t, ids in zip(
            tables, (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)))]
        whole = (" " + text).encode()
        return sides if all(b"".join(x for _, x in side) == whole for side in sides) else ([], [])
    return found


def plain_rows(texts, tokens_of):
    """Groups and links of each text, every token held against every other by its bytes' positions."""
    rows = []
    for text in texts:
        sides = [list(zip([i for i, _ in side], itertools.accumulate((len(x) for _, x in side), initial=0),
                          itertools.accumulate(len(x) for _, x in side))) for side in tokens_of(text)]
        cuts = sorted({e for *_, e in sides[0]} & {e for *_, e in sides[1]})
        groups = ["|".join(",".join(str(i) for i, _, e in side if start < e <= end) for side in sides)
                  for start, end in zip([0, *cuts], cuts)]
        links = [(a, b) for a, s, e in sides[0] for b, t, f in sides[1] if s < f and t < e]
        rows.append((len(sides[0]), len(sides[1]), groups, links))
    counts = Counter(pair for *_, links in rows for pair in set(links))
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(most.get(a, 0), n)
    return [(n_a, n_b, len(groups), len(links), ";".join(groups), sum(counts[p] == most[p[0]] for p in links),
             sum(counts[p] for p in links)) for n_a, n_b, groups, links in rows]


# Made-up texts: the mark that stands for a space in pieces, letters outside the vocabulary, special tokens written out.
TEXTS = [t for _, t in ODD_TEXTS] + ["a▁b", "<s> x </s> <0x41> <unk>", "The cat sat.", "𒀀𒀁 ﬁ ＡＢ", "\n", " "]


@pytest.mark.parametrize("block_bytes,lane", [(6_000_000, 256), (60, 2)])
def test_alignment_equals_a_plain_merge(spark, models, tokens_of, monkeypatch, block_bytes, lane):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(alignment, "LANE_TOKENS", lane)
    a, b = alignment.vocabularies(*models)
    found = alignment.align_block(TEXTS, a, b)
    expected = plain_rows(TEXTS, tokens_of)
    assert [tuple(r) for r in zip(found["n_a"], found["n_b"], found["n_groups"], found["n_links"], found["groups"])] \
        == [e[:5] for e in expected]

    df = spark.createDataFrame(list(enumerate(TEXTS)), "id long, text string").repartition(2)
    df = df.withColumns({c: F.lit("x") for c in ("pairs", "block", "count")})
    aligned = write_and_reread(alignment.align_tokens(df, "id", "text", *models), "aligned")
    rows = alignment.score_links(aligned, models[1]).orderBy("id").collect()
    assert [(r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in rows] == expected


def test_lanes_and_long_white_space(models):
    a, b = alignment.vocabularies(*models)
    text = "one two" + " " * 400_000 + "three"  # beyond what the encoder's expression can match
    assert b"".join(a.tokens[i] for i in a.encode(text)) == text.encode()
    ends = np.arange(1, 1001)
    links = alignment.merge_in_lockstep(ends, np.array([500, 1000]), np.array([0, 1000]))
    assert sorted(zip(*links[:2])) == [(i, i // 500) for i in range(1000)]
    assert sorted(links[2]) == [499, 999]


def test_alignment_job(spark, sf0001, tokens_of):
    docs = {r.doc_id: r.text for r in read_corpus(spark, sf0001).collect()}
    some = {i: docs[i] for i in docs}
    found = {r.doc_id: r for r in jobs.token_alignment(spark, sf0001).collect()}
    assert len(found) == len(docs)
    short = [i for i, t in some.items() if len(t or "") < 1500]
    for i, (n_a, n_b, n_groups, n_links, groups, *_) in zip(short, plain_rows([docs[i] for i in short], tokens_of)):
        r = found[i]
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) == (n_a, n_b, n_groups, n_links, digest)


def test_empty_table(spark, odd_texts, models):
    aligned = write_and_reread(alignment.align_tokens(odd_texts.limit(0), "doc_id", "text", *models), "aligned")
    assert alignment.score_links(aligned, models[1]).count() == 0
