"""Jobs that apply the corpus operators to the stored tables.

Each takes a session and the folder of the tables and reads ``pages``,
``documents``, ``labels`` or ``benchmark`` whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtables.llm import bpe, merkle
from flowtables.llm.alignment import align_tokens, score_links
from flowtables.llm.clustering import cluster_vectors
from flowtables.llm.decontaminate import contaminated, find_passages
from flowtables.llm.importance import resample
from flowtables.llm.jaccard_join import linked_classes
from flowtables.llm.language import identify_language, learn_profiles
from flowtables.llm.line_dedup import drop_repeated_lines
from flowtables.llm.quality_rules import judge_texts
from flowtables.llm.shared import read_corpus, with_offsets, write_and_reread
from flowtables.llm.sharding import assign_shards
from flowtables.llm.token_files import read_token_files, write_token_files
from flowtables.llm.url_filter import Rule, judge_urls
from flowtables.operators.partitioning import with_computed
from flowtables.session import new_run_folder

SITE_RULES = [
    Rule("allow", "com/"), Rule("block", "example.com/en/"), Rule("allow", "www.example.com/en/"),
    Rule("block", "net/es/"), Rule("block", "net/fr/"),
]
VOCABULARY = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def tokenizer_file(folder: str | None = None, name: str = VOCABULARY) -> str:
    """A vocabulary file in ``folder``, by default that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    pages = read_corpus(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, "url", SITE_RULES).select("page_id", "host", "path", "rule", "verdict")


def token_file_index(spark: SparkSession, folder: str, end_id: int = 2) -> DataFrame:
    """Write all documents as token files; per document, what the files hold of it."""
    out = f"{new_run_folder(spark, 'token-files')}"
    write_token_files(read_corpus(spark, folder), "doc_id", "text", tokenizer_file(), end_id, out)
    found = read_token_files(spark, out)
    return found.select(F.col("key").alias("doc_id"), "start",
                        F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Documents resampled to resemble those labelled good and not toxic.

    As large a share is selected as the labels find good.
    """
    labels = read_corpus(spark, folder, "labels")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    share = labels.agg(F.avg(good.cast("int"))).first()[0]
    return resample(read_corpus(spark, folder), "doc_id", "text", labels.where(good).select("doc_id"),
                    1.0 if share is None else share)


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Every document's shard and place in it, shards being equal in bytes."""
    text = F.coalesce("text", F.lit(""))
    sized = read_corpus(spark, folder).select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(sized, ["doc_id", "text_crc32"], "size", shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("bigint"),
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark passages, and of which items."""
    found = find_passages(read_corpus(spark, folder).select("doc_id", "text"), "text",
                          read_corpus(spark, folder, "benchmark"), "item_id", "text")
    items = F.array_sort(F.array_distinct(F.transform("passages", lambda p: p["item"])))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    docs = read_corpus(spark, folder).select("doc_id", "text")
    with open(tokenizer_file(), encoding="utf-8") as f:
        tokenizer = f.read()
    lexicon = bpe.publish_lexicon(docs, "text", tokenizer)
    coded = bpe.decode(bpe.encode(docs, "text", tokenizer, lexicon), "ids", tokenizer)
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; one in four is held out when profiles are learned."""
    docs = read_corpus(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    profiles = learn_profiles(docs.where(~held_out), "text", "lang")
    found = docs.select("doc_id", held_out.alias("held_out"), identify_language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint beside those of an edited text and of the next document.

    The next document is the one with the next lower id, after the last the
    first. The edited text has its last third replaced by the next document's
    beginning. Documents equal in id and text count as one in that order.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_corpus(spark, folder).select("doc_id", text.alias("text"), F.xxhash64(text).alias("hash"))
    ids = docs.select("doc_id", "hash", F.char_length("text").alias("n")).distinct()
    rows = with_offsets(ids.withColumn("one", F.lit(1).cast("bigint")), [F.desc("doc_id"), F.col("hash")], "one")
    rows = rows.select("doc_id", "hash", "n", "row", "total")
    # Row r needs the beginning of row r + 1, so that row must know for whom and how much.
    wanted = rows.select((F.col("row") + 1).alias("__row"), F.col("doc_id").alias("for_id"),
                         F.col("hash").alias("for_hash"), F.floor(F.col("n") / 3).cast("int").alias("third"))
    needs = (rows.withColumn("__row", F.when(F.col("row") == 0, F.col("total")).otherwise(F.col("row")))
             .join(wanted, "__row").select(F.col("doc_id").alias("next_id"), F.col("hash").alias("next_hash"),
                                           "for_id", "for_hash", "third"))
    same = lambda a, b: F.col(a).eqNullSafe(F.col(b))
    after = (docs.join(needs, same("doc_id", "next_id") & same("hash", "next_hash"))
             .select("for_id", "for_hash", "third", F.expr("left(text, third)").alias("beginning"),
                     merkle.fingerprint(merkle.merkle_tree(F.col("text"))).alias("next_fingerprint"))
             .dropDuplicates(["for_id", "for_hash"]))
    own = docs.join(after, same("doc_id", "for_id") & same("hash", "for_hash"))
    edited = F.expr("concat(left(text, char_length(text) - third), beginning)")
    own = own.select("doc_id", F.char_length("text").cast("bigint").alias("n_chars"), "text",
                     edited.alias("edited"), "next_fingerprint")
    both = F.struct(merkle.fingerprint(merkle.merkle_tree(F.col("text"))).alias("own"),
                    merkle.fingerprint(merkle.merkle_tree(F.col("edited"))).alias("edited"))
    made = with_computed(own, both, "made")
    return made.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       F.col("made.own").alias("fingerprint"), F.col("made.edited").alias("edited_fingerprint"),
                       merkle.likeness(F.col("made.own"), F.col("made.edited")).alias("near_edited"),
                       merkle.likeness(F.col("made.own"), F.col("next_fingerprint")).alias("near_next"))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies (nine tenths of their word triples in common)."""
    return linked_classes(read_corpus(spark, folder), "doc_id", "text")


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one has already, or nearly has."""
    docs = read_corpus(spark, folder).select("doc_id", "text")
    return drop_repeated_lines(docs, "doc_id", "text")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how the tokens of two vocabularies align, and how common its linked ids are."""
    with open(tokenizer_file(), encoding="utf-8") as f, open(tokenizer_file(name=PIECES), "rb") as g:
        byte_level, piece_model = f.read(), g.read()
    aligned = align_tokens(read_corpus(spark, folder), "doc_id", "text", byte_level, piece_model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    # Stored, as both the counts and the documents' scores are taken from it.
    aligned = write_and_reread(aligned.withColumn("groups", digest), "alignment")
    return score_links(aligned, piece_model).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster and squared distance from its centroid."""
    found = cluster_vectors(read_corpus(spark, folder, "embeddings"), "vec_id", "embedding")
    components = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(components, 256).alias("centroid_sha256"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document's text, and whether the quality rules keep it."""
    judged = judge_texts(read_corpus(spark, folder).select("doc_id", "text"), "text")
    return judged.select("doc_id", "quality.*")
