"""The words that tell most about each message, for tags and search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtables.functions.text import words
from flowtables.operators.messages import decoded, first_receipts
from flowtables.operators.partitioning import dealt_by
from flowtables.plans.messages import DISTINCT_TEXT_CTE, WORD_TOPIC, text_frame
from flowtables.session import new_run_folder

MESSAGE_KEYWORDS_SQL = "WITH" + DISTINCT_TEXT_CTE + rf""",
found AS (
  SELECT message_id, word, count(*) AS occurrences FROM (
    SELECT message_id, lower(unnest(regexp_extract_all(body, '[\p{{L}}\p{{N}}_'']+'))) AS word
    FROM msgs WHERE topic = '{WORD_TOPIC}')
  GROUP BY ALL
),
scored AS (
  SELECT *, round(occurrences * ln((SELECT count(DISTINCT message_id) FROM found) / count(*) OVER (PARTITION BY word)), 9) AS score
  FROM found
)
SELECT message_id, CAST(row_number() OVER w AS INTEGER) AS rank, word, occurrences, score
FROM scored WHERE score > 0
WINDOW w AS (PARTITION BY message_id ORDER BY score DESC, word)
QUALIFY rank <= 5
"""


def telling_words(counts: DataFrame, key: str, k: int) -> DataFrame:
    """``(key, rank, word, occurrences, score)``: the ``k`` words of each text that are frequent in it and rare elsewhere.

    ``counts`` has one row per text and distinct word, with its
    ``occurrences``; it is read three times, so pass a stored table. The score
    is the occurrences times the logarithm of the number of texts over that of
    texts with the word. Words that all texts have score 0 and are left out.
    """
    texts = counts.select(key).distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("texts"))
    score = F.round(F.col("occurrences") * F.log(F.lit(float(texts)) / F.col("texts")), 9)
    best = Window.partitionBy(key).orderBy(F.desc("score"), "word")
    scored = counts.join(spread, "word").withColumn("score", score).where("score > 0")
    return (dealt_by(scored, key, texts).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(key, "rank", "word", "occurrences", "score"))


def message_keywords(spark: SparkSession, folder: str, topic: str = WORD_TOPIC, k: int = 5) -> DataFrame:
    """The ``k`` most telling words of each message in a topic, in lower case."""
    stored = text_frame(spark, folder)
    messages, _ = decoded(first_receipts(dealt_by(stored, "message_id", stored.count())).where(F.col("topic") == topic))
    found = messages.select("message_id", F.explode(words("body")).alias("word"))
    counts = found.groupBy("message_id", F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("occurrences"))
    path = new_run_folder(spark, "message_words")
    counts.write.parquet(path)
    return telling_words(spark.read.schema(counts.schema).parquet(path), "message_id", k)
