"""Which messages the windowed stream jobs would lose if they used a watermark."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtables.operators.lateness import watermark_drops, with_seen
from flowtables.operators.messages import valid_distinct_messages
from flowtables.plans.messages import TOPIC_TEXT_CTE, WORD_TOPIC, text_frame
from flowtables.plans.ticks import ACCEPTED_CTE, accepted_ticks, tick_frame

# Windowed jobs with the seconds that their windows last and after which the next one starts.
TEXT_JOBS = {"stream_word_count": (15, 15), "stream_digest": (30, 30), "stream_archive": (60, 60)}
TICK_JOBS = {"tick_ohlc_per_minute": (60, 60), "sliding_tick_averages": (300, 60)}


def _jobs_sql(table: str, jobs: dict[str, tuple[int, int]]) -> str:
    return "\n  UNION ALL ".join(
        f"SELECT '{job}' AS job, event_at, seen, epoch_us(event_at) // {period}000000 * {period}000000 + {size}000000 AS ends FROM {table}"
        for job, (size, period) in jobs.items())


SEEN_SQL = "max({0}) OVER (ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)"

WINDOW_DROP_REPORT_SQL = "WITH" + TOPIC_TEXT_CTE + "," + ACCEPTED_CTE + f""",
text_seen AS (SELECT publish_time AS event_at, {SEEN_SQL.format('publish_time')} AS seen FROM msgs),
tick_seen AS (SELECT timestamp AS event_at, {SEEN_SQL.format('timestamp')} AS seen FROM ticks WHERE symbol IS NOT NULL),
rows AS (
  {_jobs_sql('text_seen', TEXT_JOBS)}
  UNION ALL {_jobs_sql('tick_seen', TICK_JOBS)}
)
SELECT job, date_trunc('hour', event_at) AS hour_start, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE ends <= epoch_us(seen)) AS BIGINT) AS dropped,
       greatest(coalesce(max((epoch_us(seen) - ends) / 1e6), 0), 0) AS needed_delay
FROM rows GROUP BY ALL
"""


def window_drop_report(spark: SparkSession, folder: str, topic: str = WORD_TOPIC, delay_s: float = 0) -> DataFrame:
    """Per windowed stream job and hour, the messages that a watermark with this delay would drop."""
    texts = with_seen(valid_distinct_messages(text_frame(spark, folder), topic).select("publish_time", "received_at"),
                      "publish_time", "received_at")
    ticks = with_seen(accepted_ticks(tick_frame(spark, folder)).select("timestamp", "received_at"), "timestamp", "received_at")
    reports = [watermark_drops(rows, event, size, period, delay_s).select(F.lit(job).alias("job"), "*")
               for rows, event, jobs in ((texts, "publish_time", TEXT_JOBS), (ticks, "timestamp", TICK_JOBS))
               for job, (size, period) in jobs.items()]
    return reduce(DataFrame.unionByName, reports)
