"""Quality rules, against plain counts of one text at a time."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from flowtables.llm import hashing, jobs
from flowtables.llm.quality_rules import RULES, Rule, Texts, judge_texts, order_rules
from flowtables.llm.shared import read_corpus

from .conftest import ODD_TEXTS


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = list(zip(words, words[1:], words[2:]))
    times = Counter(runs)
    inside = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(inside), len(words) < 50 or 100 * len(inside) > 50 * len(words))


# Made-up texts for each rule, and one that all keep.
LETTERS = random.Random(3)
PROSE = " ".join("".join(LETTERS.choices("abcdefghilmnoprstuüé", k=6)) + "," for _ in range(120))
REJECTED = {
    "word length": " ".join(f"{i:040d}x" for i in range(60)), "symbols": PROSE + " | | # % *" * 10,
    "letters": " ".join(map(str, range(10_000, 10_100))),
    "repeated lines": "\n".join(f"{x} {x}" for x in "abcdefg" * 9), "bullet points": "\n".join(f"- item no{i}" for i in range(60)),
    "lines cut off": "\n".join(f"read number{i} more..." for i in range(60)),
    "too regular": " ".join("abcdefgh"[:3 + i % 3] + "xyz"[:1 + i // 7 % 3] for i in range(2000)),
}


def test_measures_and_verdicts(spark, odd_texts):
    texts = [t for _, t in ODD_TEXTS] + [PROSE, "a b c " * 60, "a\x00b c\n\n a\x00b c\n", PROSE + "\n" + PROSE, *REJECTED.values()]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    df = df.withColumns({c: F.lit("x") for c in ("quality", "kept", "n_words")})
    found = judge_texts(df, "text").select("id", "quality.*").collect()
    assert len(found) == len(texts)
    for r in found:
        assert tuple(r)[1:7] == plain_measures(texts[r.id]), texts[r.id]
        assert r.kept == (r.rule is None) and (r.rule == "base") == r.base_failed
    verdicts = {r.id: r.rule for r in found}
    assert verdicts[len(ODD_TEXTS)] is None
    assert judge_texts(odd_texts.limit(0), "text").count() == 0
    for name, text in REJECTED.items():  # by the rule itself, as another may come first in the cascade
        rule = next(r for r in RULES if r.name == name)
        assert rule.rejects(Texts(pa.array([text, PROSE]))).tolist() == [True, False], name


def test_cheap_rules_that_reject_much_come_first(spark):
    def slow(share):
        def rejects(t):
            sum(i * i for i in range(300_000))
            return np.array([int(s) % 10 < share for s in t.strings], bool)
        return rejects

    df = spark.createDataFrame([(str(i),) for i in range(200)], "text string").repartition(2)
    rules = [Rule("never", lambda t: np.zeros(len(t.arrow), bool)), Rule("slow, few", slow(1)), Rule("slow, many", slow(5)),
             Rule("quick", lambda t: np.array([int(s) % 10 == 9 for s in t.strings], bool))]
    assert [r.name for r in order_rules(df, "text", rules)] == ["quick", "slow, many", "never", "slow, few"]
    # Of texts that several rules reject, none is left for "slow, few": the cheaper of the useless rules comes first.


def test_long_texts_are_hashed_in_runs_of_words(monkeypatch):
    texts = pa.array(["one two  three", None, "", "four five\x00six " * 50, "x" * 90])
    whole = hashing.word_hashes(texts)
    monkeypatch.setattr(hashing, "SLICE_BYTES", 16)
    runs = hashing.word_hashes(texts)
    assert all((a == b).all() for a, b in zip(whole, runs)) and whole[1].tolist() == [0, 3, 3, 3, 103, 104]


def test_quality_job_keeps_good_documents(spark, sf001):
    found = jobs.text_quality(spark, sf001)
    docs = {r.doc_id: r.text for r in read_corpus(spark, sf001).collect()}
    rows = found.collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert tuple(r)[1:7] == plain_measures(docs[r.doc_id])
    labels = read_corpus(spark, sf001, "labels").where("quality is not null")
    share = {r.quality: r.k for r in found.where("not base_failed").join(labels, "doc_id")
             .groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("k")).collect()}
    assert share[1] > 0.97 and share[0] < 0.2
