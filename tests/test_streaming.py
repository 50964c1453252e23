"""Streaming jobs: resume after a stop, late rows, copies and window edges.

Inputs are small made-up message rows written by the tests as Parquet files
that land in a folder one after another.
"""

import base64
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowtables.sources.tables import TEXT_MESSAGES_SCHEMA
from flowtables.streaming.tables import new_messages, read_kept

T0 = dt.datetime(2024, 3, 4, 10, 0, 0)


def _msg(i, body, sec, recv_sec=None, topic="store-notes"):
    pub = T0 + dt.timedelta(seconds=sec)
    recv = T0 + dt.timedelta(seconds=recv_sec if recv_sec is not None else sec + 0.5)
    payload = body if isinstance(body, bytes) else body.encode("utf-8")
    return (f"id{i}", topic, bytearray(payload), pub, recv)


def _land(spark, folder, rows, schema=TEXT_MESSAGES_SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _tick(i, text, sec, price=10.0, symbol="KVRA"):
    """A made-up tick message whose payload says the time ``text``."""
    body = json.dumps({"timestamp": text, "stock_price": price}).encode()
    at = T0 + dt.timedelta(seconds=sec)
    return (f"t{i}", symbol, bytearray(base64.urlsafe_b64encode(body)), at, at)


GROCERY_LINE = "FDX1,9.3,Low Fat,0.01,Dairy,249.8,OUT1,1999,Medium,Tier 1,Supermarket,{}"  # made up for the test
TEXTS = [[_msg(1, "katy veri", 50_000), _msg(2, b"\xff", 50_001), _msg(8, GROCERY_LINE.format(5), 9, topic="grocery-feed")],
         [_msg(3, "katy late", 50_000 - 13 * 3600), _msg(1, "katy veri", 50_000, recv_sec=150_000), _msg(4, "katy", 50_003),
          _msg(9, GROCERY_LINE.format(7), 50_000, topic="grocery-feed"), _msg(8, GROCERY_LINE.format(5), 9, 99, "grocery-feed")]]
TICKS = [[_tick(1, "2030-01-01 00:00:00.0+00:00", 5), _tick(2, "2024-03-04 10:59:58.5+00:00", 6, 12.0)],
         [_tick(3, "2024-03-04 10:59:59.5+00:00", 7, 14.0), _tick(2, "2024-03-04 10:59:58.5+00:00", 6, 12.0),
          _tick(4, "2024-03-03 21:00:00.0+00:00", 8), _tick(5, "no time", 9)]]


def table(name, schema):
    return lambda spark, out: read_kept(spark, f"{out}/{name}", schema)


def test_batch_that_runs_twice_changes_nothing(spark, tmp_path):
    rows = spark.createDataFrame([_msg(1, "x", 1), _msg(2, "y", 4000)], TEXT_MESSAGES_SCHEMA)
    for batch_id, batch in [(0, rows.where("message_id = 'id1'")), (1, rows), (1, rows)]:
        with new_messages(batch, "publish_time", f"{tmp_path}/seen", batch_id) as new:
            assert [r.message_id for r in new.collect()] == [f"id{batch_id + 1}"]
    assert read_kept(spark, f"{tmp_path}/seen", "message_id string").count() == 2


def test_batches_keep_their_new_messages_and_write_ids_last(spark, tmp_path):
    path, plans = f"{tmp_path}/seen", []
    late = [_msg(i, "x", sec) for i, sec in ((1, 1), (2, 90_000), (4, 5))]
    timeless = ("id3", "store-notes", bytearray(b"x"), None, T0)
    steps = [([_msg(1, "x", 1), _msg(2, "y", 2), timeless], ["id1", "id2", "id3"]), (late + [timeless], ["id2", "id4"]), ([], [])]
    for batch_id, (rows, expected) in enumerate(steps):  # id2 comes again with another day, so it counts again
        batch = spark.createDataFrame(rows, TEXT_MESSAGES_SCHEMA)
        written = lambda: read_kept(spark, path, "message_id string, batch_id bigint").where(F.col("batch_id") == batch_id)
        with new_messages(batch, "publish_time", path, batch_id) as new:
            assert sorted(r.message_id for r in new.collect()) == expected
            assert written().isEmpty()
            plans.append(new._jdf.queryExecution().executedPlan().toString())
        assert sorted(r.message_id for r in written().collect()) == expected
    assert ["Join" in p for p in plans] == [False, True, False]
