"""From raw documents to token ids, in five stages.

``STAGES`` lists them in order. Each takes ``(spark, docs, folder)``, where
``docs`` holds what the stage before kept and ``folder`` the other tables, and
returns the kept documents with all their columns; the last returns token ids.
:func:`run` applies them to the table ``documents``, writing each stage's
result and reading it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtables.llm import bpe
from flowtables.llm.decontaminate import contaminated, find_passages
from flowtables.llm.jaccard_join import linked_classes
from flowtables.llm.jobs import tokenizer_file
from flowtables.llm.language import UNKNOWN, identify_language, learn_profiles
from flowtables.llm.line_dedup import drop_repeated_lines
from flowtables.llm.shared import read_corpus, write_and_reread


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with all columns but ``used`` renamed, so that no operator's
    columns clash with them, and the names that restore them."""
    names = {f"__{i}": c for i, c in enumerate(docs.columns) if c not in used}
    return docs.withColumnsRenamed({c: n for n, c in names.items()}), names


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in no language: without text or without a letter.

    Profiles are learned from the documents that name their language; the
    others get the language found.
    """
    profiles = learn_profiles(docs, "text", "lang")
    found = docs.withColumn("__found", identify_language(F.col("text"), profiles))
    if not profiles:  # nothing is known of any language, so nothing can be told apart
        return docs
    return (found.where(F.col("__found.language") != UNKNOWN)
            .withColumn("lang", F.coalesce("lang", "__found.language")).select(docs.columns))


def first_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that an earlier document has, and documents that lose more than half of their text by it.

    Such a document is a copy of others, and what is left of it only a scrap.
    """
    renamed, names = set_aside(docs, "doc_id", "text")
    size = F.length(F.regexp_replace("text", r"\s+", ""))
    found = drop_repeated_lines(renamed.withColumn("__size", size), "doc_id", "text")
    kept = found.where((F.col("n_dropped") == 0) | (2 * size > F.col("__size")))
    return (kept.drop("n_lines", "n_dropped", "__size").withColumnsRenamed(names)
            .withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with four fifths of their five-word runs in common, keep that of the least id."""
    classes = linked_classes(docs, "doc_id", "text", n=5, num=4, den=5)
    firsts = classes.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("__first"))
    return docs.join(firsts, F.col("doc_id").eqNullSafe(F.col("__first")), "left_semi").dropDuplicates(["doc_id", "text"])


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more consists of benchmark passages."""
    renamed, names = set_aside(docs, "text")
    found = find_passages(renamed, "text", read_corpus(spark, folder, "benchmark"), "item_id", "text")
    kept = found.where(~contaminated(F.col("n_hit"), F.col("n_words")))
    return kept.drop("n_words", "n_hit", "passages").withColumnsRenamed(names).select(docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    with open(tokenizer_file(), encoding="utf-8") as f:
        tokenizer = f.read()
    lexicon = bpe.publish_lexicon(docs, "text", tokenizer)
    coded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), "text", tokenizer, lexicon, "token_ids")
    return (bpe.decode(coded.drop("text"), "token_ids", tokenizer, "text")
            .withColumn("n_tokens", F.size("token_ids")))


STAGES = [
    ("language", known_language),
    ("lines", first_lines),
    ("near_copies", one_of_each_group),
    ("benchmark", uncontaminated),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_corpus(spark, folder)
    for name, stage in STAGES:
        docs = write_and_reread(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
