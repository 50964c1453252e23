"""Message codecs as column expressions: URL-safe base64 JSON price ticks.

Decoding checks, in order: URL-safe base64 with correct '=' padding, UTF-8,
a JSON object, a 'timestamp' date-time text with fraction and UTC offset,
and a numeric 'stock_price'. The first failed check names the reject reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtables.functions.text import is_valid_utf8

B64URL_STRICT = r"^(?:[A-Za-z0-9_-]{4})*(?:[A-Za-z0-9_-]{2}==|[A-Za-z0-9_-]{3}=)?\z"
TICK_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}([+-][0-9]{2}:[0-9]{2}|Z)\z"
TICK_JSON_SCHEMA = "timestamp: string, stock_price: double"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

REASONS = ("base64", "utf8", "json", "timestamp", "price")


def decode_ticks(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``reason``, ``timestamp`` and ``stock_price`` decoded from ``payload``.

    ``reason`` is NULL for an accepted tick; otherwise the value columns are
    NULL. Each step is its own column, so every parse runs once per row (a
    single nested expression would repeat the JSON parse inside the
    conditional branches, which Spark does not share).
    """
    text64 = F.col(payload).cast("string")
    b64_ok = F.coalesce(text64.rlike(B64URL_STRICT), F.lit(False))
    step = df.withColumn("__b64_ok", b64_ok).withColumn(
        "__raw", F.when(F.col("__b64_ok"), F.try_to_binary(F.translate(text64, "-_", "+/"), F.lit("base64"))))
    step = step.withColumn("__utf8_ok", F.coalesce(is_valid_utf8("__raw"), F.lit(False)))
    step = step.withColumn("__text", F.when(F.col("__utf8_ok"), F.col("__raw").cast("string")))
    # In brackets, text after the object makes the whole invalid instead of being ignored.
    objects = F.from_json(F.concat(F.lit("["), "__text", F.lit("]")), f"array<struct<{TICK_JSON_SCHEMA}>>", STRICT_JSON)
    step = step.withColumn("__objects", objects)
    step = step.withColumn("__json", F.when(F.size("__objects") == 1, F.get("__objects", F.lit(0))))
    step = step.withColumn("__obj_ok", F.col("__json").isNotNull())
    ts_text = F.col("__json.timestamp")
    step = step.withColumn("__ts", F.when(ts_text.rlike(TICK_TIME_TEXT), ts_text.try_cast("timestamp")))
    price = F.col("__json.stock_price")
    price_ok = price.isNotNull() & ~F.isnan(price) & (F.abs(price) != F.lit(float("inf")))
    reason = (F.when(~F.col("__b64_ok"), F.lit("base64"))
              .when(~F.col("__utf8_ok"), F.lit("utf8"))
              .when(~F.col("__obj_ok"), F.lit("json"))
              .when(F.col("__ts").isNull(), F.lit("timestamp"))
              .when(~F.coalesce(price_ok, F.lit(False)), F.lit("price")))
    step = step.withColumn("reason", reason)
    out = step.withColumn("timestamp", F.when(F.col("reason").isNull(), F.col("__ts"))) \
              .withColumn("stock_price", F.when(F.col("reason").isNull(), price))
    return out.drop("__b64_ok", "__raw", "__utf8_ok", "__text", "__objects", "__obj_ok", "__json", "__ts")


def encode_tick(ts: Column, price: Column, offset: str = "+05:30") -> Column:
    """URL-safe base64 (with padding, no line breaks) of the tick's JSON text.

    The time is written in the given offset with six fraction digits; the
    price is a JSON number that reads back as the same double.
    """
    local = F.from_utc_timestamp(ts, offset)
    ts_text = F.concat(F.date_format(local, "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit(offset))
    js = F.to_json(F.struct(ts_text.alias("timestamp"), price.alias("stock_price")))
    b64 = F.base64(F.encode(js, "UTF-8"))
    return F.encode(F.translate(b64, "+/\r\n", "-_"), "US-ASCII")


# A price given as a JSON string that holds exactly a JSON number.
QUOTED_PRICE = r'(?<!\\)("stock_price"\s*:\s*)"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"'


def _padded(text64: Column) -> Column:
    """Base64 text with the right number of '=' at its end; a length that none makes right stays wrong."""
    bare = F.regexp_replace(text64, "=+$", "")
    return F.concat(bare, F.element_at(F.array(*map(F.lit, ("", "", "==", "="))), F.length(bare) % 4 + 1))


def _unquoted(text64: Column) -> Column:
    """Base64 of the same JSON text with a quoted price as a number; NULL without one, or if it isn't proper base64."""
    text = F.try_to_binary(F.translate(text64, "-_", "+/"), F.lit("base64")).cast("string")
    mended = F.encode(F.regexp_replace(text, QUOTED_PRICE, "$1$2"), "UTF-8")
    return F.when(text64.rlike(B64URL_STRICT) & text.rlike(QUOTED_PRICE), F.translate(F.base64(mended), "+/\r\n", "-_"))


def repair_ticks(df: DataFrame) -> DataFrame:
    """Rejected tick messages (each ``message_id`` once) whose padding or quoted price can be put right.

    Their ``payload`` is replaced by one that :func:`decode_ticks` accepts,
    and ``fault`` says what was wrong: 'padding', 'price' or 'both'.
    """
    text64 = F.col("payload").cast("string")
    padded = F.when(text64.rlike("^[A-Za-z0-9_-]*=*$"), _padded(text64))
    tries = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(fault).alias("fault"), text.alias("text")) for i, (fault, text)
                      in enumerate([("padding", padded), ("price", _unquoted(text64)), ("both", _unquoted(padded))])])
    others = [c for c in df.columns if c != "payload"]
    tried = df.select(*others, F.explode(tries).alias("try")).where("try.text is not null")
    decoded = decode_ticks(tried.withColumn("payload", F.encode("try.text", "UTF-8")).drop(
        "reason", "timestamp", "stock_price")).where("reason is null")
    # Both repairs count only where neither is enough alone.
    first = decoded.groupBy("message_id").agg(F.min_by(F.struct(*[c for c in decoded.columns if c != "message_id"]),
                                                       "try.i").alias("r"))
    kept = [c for c in others if c not in ("message_id", "reason", "timestamp", "stock_price")]
    return first.select("message_id", *[F.col(f"r.{c}").alias(c) for c in (*kept, "payload")],
                        F.col("r.try.fault").alias("fault"))
