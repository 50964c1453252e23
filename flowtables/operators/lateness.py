"""How late messages are, measured against the latest event time seen before each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_seen(df: DataFrame, event: str, received: str) -> DataFrame:
    """Add ``seen``: the greatest ``event`` time of all rows with a smaller ``received`` time; NULL for the first.

    Maxima are taken per minute of receipt and carried over to later minutes,
    so no task sorts more than one minute of rows.
    """
    minutes = df.withColumns({"__minute": F.floor(F.unix_seconds(received) / 60), "__at": F.unix_micros(received)})
    before = Window.orderBy("__minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = (minutes.groupBy("__minute").agg(F.max(event).alias("latest"))  # one row a minute
               .select("__minute", F.max("latest").over(before).alias("__carried")))
    within = Window.partitionBy("__minute").orderBy("__at").rangeBetween(Window.unboundedPreceding, -1)
    return (minutes.withColumn("__within", F.max(event).over(within)).join(carried, "__minute")
            .withColumn("seen", F.greatest("__within", "__carried")).drop("__minute", "__at", "__within", "__carried"))


def watermark_drops(df: DataFrame, event: str, size_s: int, period_s: int, delay_s: float) -> DataFrame:
    """Per UTC hour of ``event`` what a watermark would drop from windows of ``size_s`` that start every ``period_s``.

    ``df`` has ``seen`` from :func:`with_seen`. A row is dropped when its last
    window ends at or before ``seen`` minus ``delay_s``. ``needed_delay`` is
    the most seconds by which ``seen`` passes such an end, at least 0; any
    greater delay drops nothing.
    """
    second = 1_000_000
    end = F.floor(F.unix_micros(event) / (period_s * second)) * period_s * second + size_s * second
    passed = (F.unix_micros("seen") - end) / second
    return df.groupBy(F.date_trunc("hour", event).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(passed >= delay_s).alias("dropped"),
        F.greatest(F.coalesce(F.max(passed), F.lit(0.0)), F.lit(0.0)).alias("needed_delay"))
