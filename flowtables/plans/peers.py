"""Instruments whose prices move alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtables.operators.peers import most_correlated
from flowtables.plans.ticks import ACCEPTED_CTE, accepted_ticks, tick_frame
from flowtables.session import new_run_folder

SYMBOL_PEERS_SQL = "WITH" + ACCEPTED_CTE + r""",
closes AS (
  SELECT symbol, epoch_us(timestamp) // 3600000000 AS hour, arg_max(stock_price, (timestamp, message_id)) AS close
  FROM ticks WHERE symbol IS NOT NULL AND stock_price > 0 GROUP BY ALL
),
grid AS (
  SELECT symbol, hour FROM (SELECT DISTINCT symbol FROM closes),
    (SELECT unnest(range(min(hour), max(hour) + 1)) AS hour FROM closes)
),
filled AS (
  SELECT symbol, hour, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY hour) AS close
  FROM grid LEFT JOIN closes USING (symbol, hour)
),
returns AS (
  SELECT symbol, hour, coalesce(ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY hour)), 0) AS r FROM filled
),
moving AS (SELECT * FROM returns WHERE symbol IN (SELECT symbol FROM returns WHERE r <> 0)),
pairs AS (
  SELECT a.symbol, b.symbol AS peer, round(corr(a.r, b.r), 9) AS correlation
  FROM moving a JOIN moving b ON a.hour = b.hour AND a.symbol <> b.symbol GROUP BY ALL
)
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer) AS INTEGER) AS rank, peer, correlation
FROM pairs QUALIFY rank <= 5
"""


def hourly_moves(ticks: DataFrame) -> DataFrame:
    """``(symbol, hour, move)``: the logarithm of each hour's last price over that of the last hour with ticks.

    Hours without ticks keep the price and have no row, like a symbol's first
    hour. Of equal times the greatest message id is last.
    """
    hour = F.floor(F.unix_seconds("timestamp") / 3600).alias("hour")
    closes = ticks.groupBy("symbol", hour).agg(F.max_by("stock_price", F.struct("timestamp", "message_id")).alias("close"))
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("hour"))  # a symbol has one row an hour
    return closes.select("symbol", "hour", F.log(F.col("close") / before).alias("move"))


def symbol_peers(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For each symbol the ``k`` others whose hourly price moves resemble its own most."""
    moves = hourly_moves(accepted_ticks(tick_frame(spark, folder)).where("stock_price > 0"))
    stored = new_run_folder(spark, "hourly_moves")
    moves.write.parquet(stored)
    moves = spark.read.schema(moves.schema).parquet(stored)
    first, last = moves.agg(F.min("hour"), F.max("hour")).first()
    hours = last - first + 1 if last is not None else 0
    return most_correlated(moves.withColumn("hour", (F.col("hour") - F.lit(first)).cast("int")), "symbol", "hour", "move", hours, k)
