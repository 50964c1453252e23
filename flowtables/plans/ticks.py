"""Price tick jobs: decoding, rejects, per-window counts, price paths,
volatility, gaps, lags, quantiles and re-export.

Jobs take ``(spark, folder)``; ``folder`` holds ``tick_messages``. A tick
message's payload is URL-safe base64 of a JSON object with a 'timestamp'
text (with offset) and a numeric 'stock_price'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtables.functions.codecs import decode_ticks, encode_tick
from flowtables.functions.timefmt import seconds_between
from flowtables.operators import messages as mo
from flowtables.operators import series, sketches
from flowtables.operators.partitioning import spread
from flowtables.session import new_run_folder
from flowtables.sources import tables

# Reference decoding in DuckDB, independent of the Spark expressions.
DECODE_CTE = r"""
t AS (
  SELECT message_id, symbol, publish_time, received_at, TRY(decode(payload)) AS b64,
    row_number() OVER (PARTITION BY message_id
      ORDER BY received_at, symbol NULLS FIRST, payload NULLS FIRST, publish_time NULLS FIRST) AS first_copy
  FROM tick_messages
),
s1 AS (
  SELECT *, coalesce(regexp_matches(b64,
    '^(?:[A-Za-z0-9_-]{4})*(?:[A-Za-z0-9_-]{2}==|[A-Za-z0-9_-]{3}=)?$'), false) AS b64_ok FROM t
),
s2 AS (SELECT *, CASE WHEN b64_ok THEN TRY(decode(from_base64(translate(b64, '-_', '+/')))) END AS txt
       FROM s1),
s3 AS (SELECT *, CASE WHEN coalesce(json_valid(txt), false) AND json_type(txt) = 'OBJECT'
                      THEN CAST(txt AS JSON) END AS j
       FROM s2),
s4 AS (
  SELECT *,
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR'
          AND regexp_matches(json_extract_string(j, '$.timestamp'),
              '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}([+-][0-9]{2}:[0-9]{2}|Z)$')
         THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ) END AS ts,
    CASE WHEN json_type(j, '$.stock_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
         THEN CAST(json_extract(j, '$.stock_price') AS DOUBLE) END AS price
  FROM s3
),
decoded AS (
  SELECT message_id, symbol, publish_time, received_at, first_copy = 1 AS is_first,
    CASE WHEN NOT b64_ok THEN 'base64' WHEN txt IS NULL THEN 'utf8' WHEN j IS NULL THEN 'json'
         WHEN ts IS NULL THEN 'timestamp' WHEN price IS NULL THEN 'price' END AS reason,
    ts, price
  FROM s4
)"""

ACCEPTED_CTE = DECODE_CTE + r""",
ticks AS (
  SELECT message_id, symbol, ts AS timestamp, price AS stock_price, publish_time, received_at
  FROM decoded WHERE is_first AND reason IS NULL
)"""


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``reason``, ``timestamp`` and ``stock_price`` to tick messages."""
    return decode_ticks(messages, "payload")


FIRST_COPY_COLUMNS = ["message_id", "symbol", "payload", "publish_time", "received_at",
                      "reason", "timestamp", "stock_price"]


def decoded_first_copies(messages: DataFrame) -> DataFrame:
    """Every message once (its earliest receipt), decoded.

    Rows are decoded before the first-copy aggregate: a later filter on the
    decode result then stays above the aggregate, whereas a filter over the
    decode projections would be pushed into them and repeat the parse.
    """
    raw = spread(messages.select("message_id", "symbol", "payload", "publish_time", "received_at"))
    return mo.first_receipts(decode_messages(raw), FIRST_COPY_COLUMNS)


def accepted_ticks(messages: DataFrame, drop_null_symbol: bool = True) -> DataFrame:
    """Decoded ticks, each message_id once (its earliest receipt)."""
    d = decoded_first_copies(messages).where(F.col("reason").isNull())
    if drop_null_symbol:
        d = d.where(F.col("symbol").isNotNull())
    return d.select("message_id", "symbol", "timestamp", "stock_price", "publish_time", "received_at")


def tick_frame(spark: SparkSession, folder: str) -> DataFrame:
    return tables.tick_messages(spark, folder)


TICK_DECODE_SQL = "WITH" + DECODE_CTE + r"""
SELECT message_id, symbol, publish_time, CASE WHEN reason IS NULL THEN ts END AS timestamp,
       CASE WHEN reason IS NULL THEN price END AS stock_price, reason FROM decoded
"""


def tick_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored tick row decoded, with the first failed check as reason."""
    raw = spread(tick_frame(spark, folder).select("message_id", "symbol", "payload", "publish_time"))
    d = decode_messages(raw)
    return d.select("message_id", "symbol", "publish_time", "timestamp", "stock_price", "reason")


TICK_REJECT_SUMMARY_SQL = "WITH" + DECODE_CTE + r"""
SELECT CAST(publish_time AT TIME ZONE 'UTC' AS DATE) AS day, reason,
       CAST(count(DISTINCT message_id) AS BIGINT) AS messages
FROM decoded WHERE is_first AND reason IS NOT NULL GROUP BY ALL
"""


def tick_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of publish time and reason: distinct rejected messages."""
    d = decoded_first_copies(tick_frame(spark, folder)).where(F.col("reason").isNotNull())
    return d.groupBy(F.to_date("publish_time").alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("messages"))


TICK_COUNTS_PER_WINDOW_SQL = r"""
WITH d AS (
  SELECT message_id, symbol, publish_time FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id
      ORDER BY received_at, symbol NULLS FIRST, publish_time NULLS FIRST) AS rn FROM tick_messages)
  WHERE rn = 1
)
SELECT symbol, make_timestamptz(epoch_us(publish_time) // 60000000 * 60000000) AS window_start,
       make_timestamptz(epoch_us(publish_time) // 60000000 * 60000000 + 60000000) AS window_end,
       CAST(count(DISTINCT message_id) AS BIGINT) AS tick_count
FROM d GROUP BY ALL
"""


def tick_counts_per_window(spark: SparkSession, folder: str, size: str = "1 minute") -> DataFrame:
    """Distinct tick messages per symbol and window of publish time."""
    firsts = mo.first_receipts(tick_frame(spark, folder).select(
        "message_id", "symbol", "publish_time", "received_at"))
    g = firsts.groupBy("symbol", F.window("publish_time", size).alias("w")).agg(
        F.count(F.lit(1)).alias("tick_count"))
    return g.select("symbol", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "tick_count")


REBASED_PRICE_INDEX_SQL = "WITH" + ACCEPTED_CTE + r"""
SELECT symbol, message_id, timestamp, stock_price,
  100 * stock_price / first_value(stock_price) OVER (PARTITION BY symbol ORDER BY timestamp, message_id)
    AS price_index
FROM ticks WHERE symbol IS NOT NULL
"""


def rebased_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's price path as an index starting at 100."""
    t = accepted_ticks(tick_frame(spark, folder)).select("symbol", "message_id", "timestamp", "stock_price")
    return series.rebase(t, "symbol", ["timestamp", "message_id"], "stock_price").select(
        "symbol", "message_id", "timestamp", "stock_price", "price_index")


def _with_prev_tick(ticks: DataFrame) -> DataFrame:
    return series.with_previous(ticks, "symbol", ["timestamp", "message_id"],
                                F.date_trunc("hour", "timestamp"), ["timestamp", "stock_price"])


TICK_DAILY_VOLATILITY_SQL = "WITH" + ACCEPTED_CTE + r""",
r AS (
  SELECT *, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
    ln(stock_price / lag(stock_price) OVER (PARTITION BY symbol ORDER BY timestamp, message_id)) AS ret
  FROM ticks WHERE symbol IS NOT NULL
)
SELECT symbol, day, CAST(count(*) AS BIGINT) AS tick_count,
  arg_min(stock_price, (timestamp, message_id)) AS first_price,
  arg_max(stock_price, (timestamp, message_id)) AS last_price,
  stddev_samp(ret) AS volatility
FROM r GROUP BY symbol, day
"""


def tick_daily_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and UTC day: ticks, first/last price, spread of log returns."""
    t = _with_prev_tick(accepted_ticks(tick_frame(spark, folder)).select(
        "symbol", "message_id", "timestamp", "stock_price"))
    ret = F.log(F.try_divide("stock_price", "prev_stock_price"))
    order = F.struct("timestamp", "message_id")
    return t.groupBy("symbol", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("tick_count"),
        F.min_by("stock_price", order).alias("first_price"),
        F.max_by("stock_price", order).alias("last_price"),
        F.stddev_samp(ret).alias("volatility"))


TICK_GAP_REPORT_SQL = "WITH" + ACCEPTED_CTE + r""",
p AS (
  SELECT symbol, timestamp,
    lag(timestamp) OVER (PARTITION BY symbol ORDER BY timestamp, message_id) AS prev_ts
  FROM ticks WHERE symbol IS NOT NULL
)
SELECT symbol, prev_ts AS gap_start, timestamp AS gap_end,
       (epoch_us(timestamp) - epoch_us(prev_ts)) / 1e6 AS gap_seconds
FROM p WHERE epoch_us(timestamp) - epoch_us(prev_ts) > 600000000
"""


def tick_gap_report(spark: SparkSession, folder: str, gap_s: float = 600.0) -> DataFrame:
    """Consecutive ticks of a symbol further apart than ``gap_s`` seconds."""
    t = _with_prev_tick(accepted_ticks(tick_frame(spark, folder)).select(
        "symbol", "message_id", "timestamp", "stock_price"))
    gap_us = F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")
    return t.where(gap_us > F.lit(int(gap_s * 1_000_000))).select(
        "symbol", F.col("prev_timestamp").alias("gap_start"), F.col("timestamp").alias("gap_end"),
        seconds_between("timestamp", "prev_timestamp").alias("gap_seconds"))


TICK_PUBLISH_LAG_SQL = "WITH" + ACCEPTED_CTE + r""",
l AS (
  SELECT symbol, date_trunc('hour', timestamp) AS hour_start,
    (epoch_us(publish_time) - epoch_us(timestamp)) / 1e6 AS pl,
    (epoch_us(received_at) - epoch_us(publish_time)) / 1e6 AS rl
  FROM ticks
)
SELECT symbol, hour_start, CAST(count(*) AS BIGINT) AS ticks, avg(pl) AS mean_publish_lag,
       max(pl) AS max_publish_lag, avg(rl) AS mean_receive_lag, max(rl) AS max_receive_lag
FROM l GROUP BY ALL
"""


def tick_publish_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and UTC hour of tick time: tick-to-broker and broker-to-subscriber delays."""
    t = accepted_ticks(tick_frame(spark, folder), drop_null_symbol=False)
    pl = seconds_between("publish_time", "timestamp")
    rl = seconds_between("received_at", "publish_time")
    return t.groupBy("symbol", F.date_trunc("hour", "timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("ticks"), F.avg(pl).alias("mean_publish_lag"),
        F.max(pl).alias("max_publish_lag"), F.avg(rl).alias("mean_receive_lag"),
        F.max(rl).alias("max_receive_lag"))


def approx_tick_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and UTC day: exact count, min and max; approximate median and p95."""
    t = accepted_ticks(tick_frame(spark, folder))
    g = t.groupBy("symbol", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("tick_count"), F.min("stock_price").alias("min_price"),
        sketches.approx_quantiles("stock_price", [0.5, 0.95]).alias("q"),
        F.max("stock_price").alias("max_price"))
    return g.select("symbol", "day", "tick_count", "min_price", F.col("q")[0].alias("median_price"),
                    F.col("q")[1].alias("p95_price"), "max_price")


def export_ticks(ticks: DataFrame, offset: str = "+05:30") -> DataFrame:
    """Tick rows as URL-safe base64 JSON messages that ``decode_tick`` reads back."""
    return ticks.select("message_id", "symbol",
                        encode_tick(F.col("timestamp"), F.col("stock_price"), offset).alias("payload"))


def tick_message_export(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Decoded ticks re-encoded as messages and written to an output folder."""
    ticks = accepted_ticks(tick_frame(spark, folder), drop_null_symbol=False)
    out = output or new_run_folder(spark, "tick_message_export")
    export_ticks(ticks).write.parquet(out)
    return spark.read.parquet(out)


TICK_OHLC_PER_MINUTE_SQL = "WITH" + ACCEPTED_CTE + r"""
SELECT symbol, make_timestamptz(epoch_us(timestamp) // 60000000 * 60000000) AS window_start,
  make_timestamptz(epoch_us(timestamp) // 60000000 * 60000000 + 60000000) AS window_end,
  arg_min(stock_price, (timestamp, message_id)) AS open, max(stock_price) AS high,
  min(stock_price) AS low, arg_max(stock_price, (timestamp, message_id)) AS close,
  CAST(count(*) AS BIGINT) AS tick_count
FROM ticks WHERE symbol IS NOT NULL GROUP BY ALL
"""


def ohlc(ticks: DataFrame, size: str = "1 minute") -> DataFrame:
    """Open, high, low, close and count per symbol and window of tick time."""
    order = F.struct("timestamp", "message_id")
    g = ticks.groupBy("symbol", F.window("timestamp", size).alias("w")).agg(
        F.min_by("stock_price", order).alias("open"), F.max("stock_price").alias("high"),
        F.min("stock_price").alias("low"), F.max_by("stock_price", order).alias("close"),
        F.count(F.lit(1)).alias("tick_count"))
    return g.select("symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "open", "high", "low", "close", "tick_count")


SLIDING_TICK_AVERAGES_SQL = "WITH" + ACCEPTED_CTE + r""",
s AS (
  SELECT symbol, epoch_us(timestamp) // 60000000 * 60000000 - k * 60000000 AS ws, stock_price
  FROM ticks, range(5) r(k) WHERE symbol IS NOT NULL
)
SELECT symbol, make_timestamptz(ws) AS window_start, make_timestamptz(ws + 300000000) AS window_end,
       CAST(count(*) AS BIGINT) AS tick_count, avg(stock_price) AS mean_price
FROM s GROUP BY symbol, ws
"""


def sliding_means(ticks: DataFrame, size: str = "5 minutes", period: str = "1 minute") -> DataFrame:
    g = ticks.groupBy("symbol", F.window("timestamp", size, period).alias("w")).agg(
        F.count(F.lit(1)).alias("tick_count"), F.avg("stock_price").alias("mean_price"))
    return g.select("symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "tick_count", "mean_price")
