"""Text message jobs: stamping, words, shards, windows and stream health.

Jobs take ``(spark, folder)``; ``folder`` holds ``text_messages`` and
``tick_messages``. Topic-parameterised jobs default to ``WORD_TOPIC``, the
prose topic. Word rules: a word is a maximal run of Unicode letters,
digits, underscore and apostrophe, case kept; each message_id counts once
and payloads that are not valid UTF-8 are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtables.functions.text import word_count_line
from flowtables.functions.timefmt import seconds_between, utc_micros_text
from flowtables.operators import messages as mo
from flowtables.operators import sketches
from flowtables.operators.partitioning import spread
from flowtables.operators.grocery import GROCERY_HEADER, GROCERY_TOPIC, parse_grocery
from flowtables.session import new_run_folder
from flowtables.sinks.files import write_lines
from flowtables.sources import tables

WORD_TOPIC = "store-notes"

# SQL fragments for the reference queries (DuckDB). Invalid UTF-8 is detected
# by a failed decode; each message_id once, by its first receipt.
def distinct_text_cte(where: str = "") -> str:
    """SQL CTEs ``firsts``, ``valid`` and ``msgs``: first receipts of the
    (optionally filtered) text rows, decoded; ``msgs`` keeps valid UTF-8."""
    cond = f"WHERE {where}" if where else ""
    return r"""
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id
      ORDER BY received_at, topic NULLS FIRST, payload NULLS FIRST, publish_time NULLS FIRST) AS rn
    FROM text_messages """ + cond + r""") WHERE rn = 1
),
valid AS (
  SELECT message_id, topic, publish_time, received_at, TRY(decode(payload)) AS body
  FROM firsts
),
msgs AS (SELECT * FROM valid WHERE body IS NOT NULL)"""


DISTINCT_TEXT_CTE = distinct_text_cte()
TOPIC_TEXT_CTE = distinct_text_cte(f"topic = '{WORD_TOPIC}'")

WORDS_CTE = TOPIC_TEXT_CTE + r""",
words AS (
  SELECT message_id, publish_time, received_at,
         unnest(regexp_extract_all(body, '[\p{L}\p{N}_'']+')) AS word
  FROM msgs
)"""


def text_frame(spark: SparkSession, folder: str) -> DataFrame:
    return tables.text_messages(spark, folder)


def topic_words(spark: SparkSession, folder: str, topic: str = WORD_TOPIC,
                keep: tuple[str, ...] = ("message_id", "publish_time")) -> DataFrame:
    """Word occurrences of the distinct, decodable messages of a topic."""
    msgs = mo.valid_distinct_messages(text_frame(spark, folder), topic)
    return mo.explode_words(msgs, "body", keep)


MESSAGE_STAMP_SQL = r"""
SELECT message_id, TRY(decode(payload)) AS body,
       strftime(publish_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS publish_text
FROM text_messages WHERE TRY(decode(payload)) IS NOT NULL
"""


def message_stamp(spark: SparkSession, folder: str, rejects: str | None = None) -> DataFrame:
    """Every stored copy as body text and UTC publish-time text; undecodable
    messages are set aside with their raw payload."""
    good, bad = mo.decoded(spread(text_frame(spark, folder)))
    out = rejects or new_run_folder(spark, "message_stamp_rejects")
    bad.write.mode("errorifexists").parquet(out)
    return mo.stamp(good)


MESSAGE_WORDS_SQL = "WITH" + DISTINCT_TEXT_CTE + r"""
SELECT message_id, CAST(generate_subscripts(w, 1) AS INTEGER) AS position, unnest(w) AS word
FROM (SELECT message_id, regexp_extract_all(body, '[\p{L}\p{N}_'']+') AS w FROM msgs)
"""


def message_words(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word occurrence in each distinct decodable message."""
    msgs = mo.valid_distinct_messages(text_frame(spark, folder))
    return mo.explode_words(msgs, "body", ("message_id",)).select("message_id", "position", "word")


def message_shards(spark: SparkSession, folder: str, shards: int = 5) -> DataFrame:
    """A stable shard per distinct message id."""
    ids = text_frame(spark, folder).select("message_id").distinct()
    return ids.select("message_id", mo.shard_of("message_id", shards).alias("shard"))


MESSAGE_WINDOWS_SQL = r"""
WITH w AS (
  SELECT message_id, make_timestamptz(epoch_us(publish_time) // 60000000 * 60000000) AS window_start
  FROM (SELECT *, row_number() OVER (PARTITION BY message_id
          ORDER BY received_at, publish_time NULLS FIRST) AS rn FROM text_messages)
  WHERE rn = 1
)
SELECT message_id, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       strftime(window_start AT TIME ZONE 'UTC', '%Y%m%dT%H%M%S') AS start_label,
       strftime((window_start + INTERVAL 1 MINUTE) AT TIME ZONE 'UTC', '%Y%m%dT%H%M%S') AS end_label
FROM w
"""


def message_windows(spark: SparkSession, folder: str, size: str = "1 minute",
                    offset: str | None = None) -> DataFrame:
    """Each distinct message's fixed window on publish time, labeled in UTC."""
    m = mo.first_receipts(text_frame(spark, folder).select("message_id", "publish_time", "received_at"))
    w = m.select("message_id", mo.fixed_window("publish_time", size, offset).alias("w"))
    out = w.select("message_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"))
    return mo.label_windows(out)


def windowed_shard_batches(spark: SparkSession, folder: str, size: str = "1 minute",
                           shards: int = 5) -> DataFrame:
    """One batch per window and shard: (body, publish time text) pairs in
    publish-time order. A batch is bounded by one window of one shard."""
    msgs = mo.valid_distinct_messages(text_frame(spark, folder))
    keyed = msgs.select(mo.fixed_window("publish_time", size).alias("w"),
                        mo.shard_of("message_id", shards).alias("shard"),
                        F.struct(utc_micros_text("publish_time").alias("publish_time"),
                                 F.col("body")).alias("m"))
    grouped = keyed.groupBy("w", "shard").agg(F.sort_array(F.collect_list("m")).alias("ms"))
    return grouped.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "shard",
        F.size("ms").cast("bigint").alias("message_count"),
        F.transform("ms", lambda s: F.struct(s["body"].alias("body"),
                                             s["publish_time"].alias("publish_time"))).alias("messages"))


BATCH_WORD_COUNT_SQL = "WITH" + WORDS_CTE + r"""
SELECT word, CAST(count(*) AS BIGINT) AS count, word || ': ' || count(*) AS line
FROM words GROUP BY word
"""


def word_counts(word_rows: DataFrame) -> DataFrame:
    counted = word_rows.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return counted.withColumn("line", word_count_line("word", "count"))


def batch_word_count(spark: SparkSession, folder: str, topic: str = WORD_TOPIC,
                     output: str | None = None) -> DataFrame:
    """Case-sensitive word frequencies of a topic, also written as text lines."""
    out = output or new_run_folder(spark, "batch_word_count")
    word_counts(topic_words(spark, folder, topic, ())).write.parquet(f"{out}/counts")
    result = spark.read.parquet(f"{out}/counts")
    write_lines(result, f"{out}/lines")
    return result


SLIDING_WORD_COUNTS_SQL = "WITH" + WORDS_CTE + r""",
slots AS (
  SELECT epoch_us(publish_time) // 900000000 * 900000000 AS slot, word, count(*) AS n
  FROM words GROUP BY ALL
),
spread AS (
  SELECT slot - k * 900000000 AS ws, word, n FROM slots, range(4) t(k)
)
SELECT make_timestamptz(ws) AS window_start, make_timestamptz(ws + 3600000000) AS window_end,
       word, CAST(sum(n) AS BIGINT) AS count
FROM spread GROUP BY ws, word
"""


def sliding_counts(word_rows: DataFrame, size_s: int = 3600, period_s: int = 900) -> DataFrame:
    """Word counts in windows of ``size_s`` starting every ``period_s`` seconds.

    Counts are first combined per period slot, then each slot's counts are
    spread to the size/period windows covering it, so the expansion happens
    after the data is already reduced.
    """
    if size_s % period_s:
        raise ValueError("window size must be a whole multiple of the period")
    n = size_s // period_s
    p_us = period_s * 1_000_000
    us = F.unix_micros("publish_time")
    slots = (word_rows.select((us - F.pmod(us, F.lit(p_us))).alias("slot"), "word")
             .groupBy("slot", "word").agg(F.count(F.lit(1)).alias("n")))
    spread = slots.select(F.explode(F.sequence(F.col("slot") - F.lit((n - 1) * p_us), F.col("slot"),
                                               F.lit(p_us))).alias("ws"), "word", "n")
    agg = spread.groupBy("ws", "word").agg(F.sum("n").alias("count"))
    return agg.select(F.timestamp_micros("ws").alias("window_start"),
                      F.timestamp_micros(F.col("ws") + F.lit(size_s * 1_000_000)).alias("window_end"),
                      "word", F.col("count").cast("bigint"))


def sliding_word_counts(spark: SparkSession, folder: str, topic: str = WORD_TOPIC) -> DataFrame:
    """Word counts in one-hour windows starting every fifteen minutes."""
    return sliding_counts(topic_words(spark, folder, topic, ("publish_time",)))


TOP_WORDS_PER_HOUR_SQL = "WITH" + WORDS_CTE + r""",
c AS (
  SELECT date_trunc('hour', publish_time) AS window_start, word, count(*) AS n FROM words GROUP BY ALL
)
SELECT window_start, CAST(rk AS INTEGER) AS rank, word, CAST(n AS BIGINT) AS count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, word) AS rk FROM c)
WHERE rk <= 10
"""


def top_words_per_hour(spark: SparkSession, folder: str, topic: str = WORD_TOPIC,
                       top: int = 10) -> DataFrame:
    """The ``top`` most frequent words per UTC hour, ties by word."""
    w = topic_words(spark, folder, topic, ("publish_time",))
    counts = (w.groupBy(F.date_trunc("hour", "publish_time").alias("window_start"), "word")
              .agg(F.count(F.lit(1)).alias("count")))
    ranked = counts.withColumn("rank", F.row_number().over(
        Window.partitionBy("window_start").orderBy(F.desc("count"), F.asc("word"))))
    return ranked.where(F.col("rank") <= top).select(
        "window_start", F.col("rank").cast("int"), "word", "count")


MESSAGE_QUALITY_SUMMARY_SQL = r"""
WITH per AS (
  SELECT topic, CAST(publish_time AT TIME ZONE 'UTC' AS DATE) AS day, message_id, count(*) AS n,
         bool_or(TRY(decode(payload)) IS NULL) AS bad,
         bool_or(TRY(decode(payload)) IS NOT NULL
                 AND regexp_matches(TRY(decode(payload)), '^[\s\x{0B}\x{85}\p{Z}]*$')) AS blank
  FROM text_messages GROUP BY ALL
)
SELECT topic, day, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS messages,
       CAST(sum(n) - count(*) AS BIGINT) AS extra_copies,
       CAST(count_if(bad) AS BIGINT) AS invalid_utf8, CAST(count_if(blank) AS BIGINT) AS blank_bodies
FROM per GROUP BY topic, day
"""


def message_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and UTC day: rows, distinct messages, copies, bad and blank bodies."""
    m = text_frame(spark, folder).select(
        "topic", F.to_date("publish_time").alias("day"), "message_id", "payload")
    from flowtables.functions.text import is_valid_utf8
    valid = F.coalesce(is_valid_utf8("payload"), F.lit(False))
    blank = valid & F.col("payload").cast("string").rlike(r"(?U)^\s*\z")
    per = m.groupBy("topic", "day", "message_id").agg(
        F.count(F.lit(1)).alias("n"), F.bool_or(~valid).alias("bad"), F.bool_or(blank).alias("blank"))
    return per.groupBy("topic", "day").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("messages"),
        (F.sum("n") - F.count(F.lit(1))).alias("extra_copies"),
        F.count_if("bad").alias("invalid_utf8"), F.count_if("blank").alias("blank_bodies"))


def all_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Text rows under their own topic and tick rows under topic 'ticks'."""
    cols = ["message_id", "publish_time", "received_at"]
    t = text_frame(spark, folder).select("topic", *cols)
    k = tables.tick_messages(spark, folder).select(F.lit("ticks").alias("topic"), *cols)
    return t.unionByName(k)


LATE_ARRIVAL_REPORT_SQL = r"""
WITH a AS (
  SELECT topic, publish_time, received_at FROM text_messages
  UNION ALL SELECT 'ticks', publish_time, received_at FROM tick_messages
)
SELECT topic, date_trunc('hour', publish_time) AS hour_start, CAST(count(*) AS BIGINT) AS rows,
  CAST(count_if(epoch_us(received_at) - epoch_us(publish_time) > 300000000) AS BIGINT) AS late_rows,
  max(epoch_us(received_at) - epoch_us(publish_time)) / 1e6 AS max_delay_seconds
FROM a GROUP BY ALL
"""


def late_arrival_report(spark: SparkSession, folder: str, threshold_s: float = 300.0) -> DataFrame:
    """Per topic and UTC hour: rows, late copies (delay > threshold), max delay."""
    a = all_copies(spark, folder)
    delay = seconds_between("received_at", "publish_time")
    delay_us = F.unix_micros("received_at") - F.unix_micros("publish_time")
    return a.groupBy("topic", F.date_trunc("hour", "publish_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay_us > F.lit(int(threshold_s * 1_000_000))).alias("late_rows"),
        F.max(delay).alias("max_delay_seconds"))


REDELIVERY_REPORT_SQL = r"""
WITH a AS (
  SELECT 'text' AS table_name, message_id, payload, publish_time, NULL::VARCHAR AS symbol, received_at
  FROM text_messages
  UNION ALL
  SELECT 'tick', message_id, payload, publish_time, symbol, received_at FROM tick_messages
)
SELECT table_name, message_id, CAST(count(*) AS BIGINT) AS copies,
       min(received_at) AS first_received, max(received_at) AS last_received,
       count(DISTINCT (payload, publish_time, coalesce(symbol, chr(0)), symbol IS NULL)) = 1 AS same_content
FROM a GROUP BY table_name, message_id HAVING count(*) >= 2
"""


def redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages stored more than once: copies, receipt span, same content."""
    cols = ["message_id", "payload", "publish_time", "received_at"]
    t = text_frame(spark, folder).select(F.lit("text").alias("table_name"), *cols,
                                         F.lit(None).cast("string").alias("symbol"))
    k = tables.tick_messages(spark, folder).select(F.lit("tick").alias("table_name"), *cols, "symbol")
    content = F.struct("payload", "publish_time", "symbol")
    agg = t.unionByName(k).groupBy("table_name", "message_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"),
        F.min(content).eqNullSafe(F.max(content)).alias("same_content"))
    return agg.where(F.col("copies") >= 2)


GROCERY_OUTLET_SALES_SQL = r"""
WITH firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id
      ORDER BY received_at, payload NULLS FIRST, publish_time NULLS FIRST) AS rn
    FROM text_messages WHERE topic = 'grocery-feed') WHERE rn = 1
),
b AS (SELECT TRY(decode(payload)) AS body FROM firsts),
f AS (
  SELECT string_split(body, ',') AS f FROM b
  WHERE body IS NOT NULL AND body <> '""" + GROCERY_HEADER + r"""'
),
ok AS (
  SELECT f FROM f WHERE len(f) = 12
    AND (f[2] = '' OR regexp_matches(f[2], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))
    AND (f[4] = '' OR regexp_matches(f[4], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))
    AND (f[6] = '' OR regexp_matches(f[6], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))
    AND (f[8] = '' OR (regexp_matches(f[8], '^[+-]?[0-9]+$') AND TRY_CAST(f[8] AS INTEGER) IS NOT NULL))
    AND (f[12] = '' OR regexp_matches(f[12], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))
)
SELECT nullif(f[7], '') AS outlet_identifier, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT nullif(f[1], '')) AS BIGINT) AS distinct_items,
       sum(CAST(nullif(f[12], '') AS DOUBLE)) AS total_sales,
       avg(CAST(nullif(f[12], '') AS DOUBLE)) AS mean_sales
FROM ok GROUP BY 1
"""


GROCERY_STREAM_LOAD_SQL = GROCERY_OUTLET_SALES_SQL.split("SELECT nullif(f[7]")[0].replace(
    "SELECT TRY(decode(payload)) AS body FROM firsts",
    "SELECT message_id, publish_time, TRY(decode(payload)) AS body FROM firsts").replace(
    "SELECT string_split(body, ',') AS f FROM b",
    "SELECT message_id, publish_time, string_split(body, ',') AS f FROM b").replace(
    "SELECT f FROM f WHERE", "SELECT * FROM f WHERE") + r"""
SELECT message_id, publish_time, nullif(f[1], '') AS item_identifier,
  CAST(nullif(f[2], '') AS DOUBLE) AS item_weight, nullif(f[3], '') AS item_fat_content,
  CAST(nullif(f[4], '') AS DOUBLE) AS item_visibility, nullif(f[5], '') AS item_type,
  CAST(nullif(f[6], '') AS DOUBLE) AS item_mrp, nullif(f[7], '') AS outlet_identifier,
  CAST(nullif(f[8], '') AS INTEGER) AS outlet_establishment_year, nullif(f[9], '') AS outlet_size,
  nullif(f[10], '') AS outlet_location_type, nullif(f[11], '') AS outlet_type,
  CAST(nullif(f[12], '') AS DOUBLE) AS item_outlet_sales
FROM ok
"""


def grocery_outlet_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per outlet: grocery lines, distinct items, total and mean sales."""
    msgs = mo.first_receipts(text_frame(spark, folder).where(F.col("topic") == GROCERY_TOPIC))
    rec, _ = parse_grocery(msgs)
    return rec.groupBy("outlet_identifier").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("item_identifier").alias("distinct_items"),
        F.sum("item_outlet_sales").alias("total_sales"),
        F.avg("item_outlet_sales").alias("mean_sales"))


def approx_distinct_messages_per_topic_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and UTC day: exact stored rows and a sketch estimate of ids."""
    a = all_copies(spark, folder)
    return a.groupBy("topic", F.to_date("publish_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        sketches.approx_distinct("message_id").alias("distinct_messages"))


def approx_distinct_words_per_hour(spark: SparkSession, folder: str,
                                   topic: str = WORD_TOPIC) -> DataFrame:
    """Per UTC hour: exact word occurrences and a sketch estimate of distinct words."""
    w = topic_words(spark, folder, topic, ("publish_time",))
    g = w.groupBy(F.window("publish_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("words"), sketches.approx_distinct("word").alias("distinct_words"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "words", "distinct_words")


def approx_heavy_words_per_day(spark: SparkSession, folder: str, topic: str = WORD_TOPIC,
                               share: float = 0.01, epsilon: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of a UTC day's words, found with
    frequent-items sketches (error at most ``epsilon`` of the day's total)."""
    w = topic_words(spark, folder, topic, ("publish_time",)).select(
        F.to_date("publish_time").alias("day"), "word")
    # Estimates err by half of epsilon either way: no word above share is missed, none below share - epsilon reported.
    hh = sketches.heavy_hitters(w, "day", "word", epsilon / 2)
    return hh.where(F.col("estimated_count") >= F.lit(share - epsilon / 2) * F.col("total")).select(
        "day", "word", F.col("estimated_count").cast("bigint"),
        F.col("total").cast("bigint").alias("total_words"))


def stratified_message_sample(spark: SparkSession, folder: str, fraction: float = 0.01,
                              seed: int = 7) -> DataFrame:
    """Repeatable sample of distinct messages: each id kept independently with
    probability ``fraction`` by a seeded hash of the id (stable across runs,
    partitionings and copies), as its earliest-received copy."""
    m = mo.first_receipts(text_frame(spark, folder))
    u = (F.pmod(F.xxhash64(F.lit(seed), "message_id"), F.lit(1 << 53)).cast("double")
         / F.lit(float(1 << 53)))
    return m.where(u < F.lit(fraction)).select(
        "message_id", "topic", "payload", "publish_time", "received_at")


ARCHIVE_LINE_PARSE_SQL = "WITH" + DISTINCT_TEXT_CTE + r"""
SELECT body, publish_time FROM msgs WHERE NOT contains(body, chr(10)) AND NOT contains(body, chr(13))
"""


def archive_line_parse(spark: SparkSession, folder: str, rejects: str | None = None) -> DataFrame:
    """Read archive lines back into body and publish time (round-trip check).

    The archive is built from the distinct decodable messages with
    single-line bodies, exactly as the stream archive writes its lines;
    lines that cannot be parsed are set aside.
    """
    msgs = mo.valid_distinct_messages(text_frame(spark, folder))
    single = msgs.where(~F.col("body").rlike("[\\r\\n]"))
    parsed, bad = mo.parse_archive_lines(mo.archive_lines(single))
    out = rejects or new_run_folder(spark, "archive_line_rejects")
    bad.write.mode("errorifexists").parquet(out)
    return parsed
