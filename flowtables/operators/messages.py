"""Message operators: first receipts, decoding, words, shards and windows.

Messages are rows of ``(message_id, ..., payload, publish_time, received_at)``.
A broker may deliver a message more than once; copies share message_id,
payload and publish_time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtables.functions.text import decode_utf8, is_valid_utf8, words
from flowtables.functions.timefmt import utc_micros_text, window_label


def first_receipts(messages: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per message_id: the copy with the least received_at.

    An aggregate (min of a struct led by received_at) rather than a window,
    so copies are reduced map-side before the shuffle on message_id.
    """
    cols = list(cols or messages.columns)
    rest = [c for c in cols if c not in ("message_id", "received_at")]
    packed = F.min(F.struct("received_at", *rest)).alias("__first")
    agg = messages.select(*cols).groupBy("message_id").agg(packed)
    out = [F.col("message_id")] + [F.col(f"__first.{c}").alias(c) for c in cols if c != "message_id"]
    return agg.select(*out)


def decoded(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages into UTF-8 decodable ones (with ``body``) and rejects."""
    valid = is_valid_utf8("payload")
    flagged = messages.withColumn("__valid", F.coalesce(valid, F.lit(False)))
    good = flagged.where("__valid").drop("__valid").withColumn("body", decode_utf8("payload"))
    bad = flagged.where(~F.col("__valid")).drop("__valid")
    return good, bad


def valid_distinct_messages(messages: DataFrame, topic: str | None = None,
                            cols: Sequence[str] = ("message_id", "topic", "payload",
                                                   "publish_time", "received_at")) -> DataFrame:
    """Each message_id once (first receipt), decodable only, with ``body``."""
    m = messages.select(*cols)
    if topic is not None:
        m = m.where(F.col("topic") == F.lit(topic))
    good, _ = decoded(first_receipts(m))
    return good


def stamp(messages: DataFrame) -> DataFrame:
    """Body text and UTC publish time text with microseconds."""
    return messages.select("message_id", "body", utc_micros_text("publish_time").alias("publish_text"))


def explode_words(df: DataFrame, text: str = "body", keep: Sequence[str] = ()) -> DataFrame:
    """One row per word occurrence with its 1-based ``position``."""
    return df.select(*keep, F.posexplode(words(text)).alias("position", "word")) \
             .withColumn("position", (F.col("position") + 1).cast("int"))


def shard_of(message_id: Column | str, shards: int) -> Column:
    """A stable shard in [0, shards-1] from a 64-bit hash of the id."""
    mid = F.col(message_id) if isinstance(message_id, str) else message_id
    return F.pmod(F.xxhash64(mid), F.lit(shards)).cast("int")


def fixed_window(ts: str, size: str, offset: str | None = None) -> Column:
    """Tumbling, epoch-aligned, half-open window struct (start, end)."""
    return F.window(ts, size, size, offset) if offset else F.window(ts, size)


def label_windows(df: DataFrame, start: str = "window_start", end: str = "window_end") -> DataFrame:
    return df.withColumn("start_label", window_label(start)).withColumn("end_label", window_label(end))


ARCHIVE_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}\z"


def archive_lines(messages: DataFrame) -> DataFrame:
    """Archive lines 'body,publish_time' of decoded messages (column ``line``)."""
    return messages.select(
        "message_id", F.concat(F.col("body"), F.lit(","), utc_micros_text("publish_time")).alias("line"))


def parse_archive_lines(lines: DataFrame, col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split archive lines at their last comma into body and UTC publish time.

    Returns ``(parsed, rejected)``: lines without a comma or with a time that
    is not 'yyyy-MM-dd HH:mm:ss.SSSSSS' are rejected unchanged.
    """
    body = F.regexp_extract(F.col(col), r"(?s)^(.*),[^,]*$", 1)
    text = F.regexp_extract(F.col(col), r"(?s),([^,]*)$", 1)
    ts = F.when(text.rlike(ARCHIVE_TIME_TEXT),
                F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS")))
    has_comma = F.col(col).contains(",")
    flagged = lines.withColumn("__ts", F.when(has_comma, ts)).withColumn("__body", body)
    parsed = flagged.where(F.col("__ts").isNotNull()).select(
        F.col("__body").alias("body"), F.col("__ts").alias("publish_time"))
    rejected = flagged.where(F.col("__ts").isNull()).drop("__ts", "__body")
    return parsed, rejected
