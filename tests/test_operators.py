"""Operators on small hand-built rows, including odd and empty inputs."""

import csv
import datetime as dt
import math
import os
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from flowtables.functions.codecs import decode_ticks
from flowtables.functions.text import normalize_space_lower, rstrip_space, words
from flowtables.operators import feed as fo
from flowtables.operators import keyed, messages as mo, series, sketches


def test_rstrip_removes_unicode_trailing_space_only(spark):
    df = spark.createDataFrame([("Abc \t",), (" Abc",), ("A b 　",), ("   ",), ("x\n",)], "s string")
    got = [r[0] for r in df.select(rstrip_space("s")).collect()]
    assert got == ["Abc", " Abc", "A b", "", "x"]


def test_normal_form_collapses_space_and_case(spark):
    df = spark.createDataFrame([("  Wexmar \t Co ",), ("WEXMAR co",)], "s string")
    assert {r[0] for r in df.select(normalize_space_lower("s")).collect()} == {"wexmar co"}


def test_exclude_keys_keeps_nulls_and_ignores_repeats(spark):
    df = spark.createDataFrame([(1, "A"), (2, "a"), (3, None), (4, "A "), (5, "B")], "id int, k string")
    keys = spark.createDataFrame([("A",), ("A",), ("Z",)], "k string")
    assert sorted(r.id for r in keyed.exclude_keys(df, keys, "k").collect()) == [2, 3, 4, 5]


def test_exclude_keys_without_broadcast_gives_same_rows(spark):
    df = spark.createDataFrame([(i, f"k{i % 7}") for i in range(50)], "id int, k string")
    keys = spark.createDataFrame([("k1",), ("k3",)], "k string")
    a = sorted(r.id for r in keyed.exclude_keys(df, keys, "k").collect())
    small = keyed.broadcast_if_small(keys, max_rows=1)
    b = sorted(r.id for r in df.join(small, "k", "left_anti").collect())
    assert a == b == [i for i in range(50) if i % 7 not in (1, 3)]


def test_cogroup_lists_both_sides_without_cross_product(spark):
    sizes = spark.createDataFrame([("scarf", "M"), ("scarf", "L"), ("belt", "S"), ("hat", "XL"), (None, "?")],
                                  "key string, v string")
    shades = spark.createDataFrame([("hat", "red"), ("hat", "blue"), ("glove", "grey"), ("scarf", "green")],
                                   "key string, v string")
    out = {r.key: (r.sizes, r.shades) for r in keyed.cogroup({"sizes": sizes, "shades": shades}, "key", "v").collect()}
    assert out == {"scarf": (["L", "M"], ["green"]), "belt": (["S"], []), "hat": (["XL"], ["blue", "red"]),
                   "glove": ([], ["grey"]), None: (["?"], [])}


def test_bounded_sum_caps_once_and_handles_empty(spark):
    df = spark.createDataFrame([(7,), (35,), (260,)], "v long")
    assert keyed.bounded_sum(df, "v", 90).first()[0] == 90
    assert keyed.bounded_sum(df, "v", 400).first()[0] == 302
    assert keyed.bounded_sum(df.where("v < 0"), "v", 90).first()[0] == 0
    neg = spark.createDataFrame([(600,), (-200,)], "v long")
    assert keyed.bounded_sum(neg, "v", 500).first()[0] == 400


def test_group_values_keeps_duplicates_sorted(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("a", 3), ("b", 2)], "k string, v int")
    assert {r.k: r.values for r in keyed.group_values(df, "k", "v").collect()} == {"a": [1, 3, 3], "b": [2]}


# Made-up feed lines for the test, including quoted commas and broken lines.
ODD_LINES = [
    'a,b,c', 'a,b,', 'a,b', 'a,"b,c",d', 'a,"b""x",c', 'a,b"c,d', 'a,"b', '', ' a, b ,c',
    '1,Brand,Cat,sub,Men,desc,,100,"Flat 20% OFF, Extra 5% OFF",4.1,3',
    '1,Brand,Cat,sub,Men,desc,,100,x,4.1,3,', '""', ',,,',
]


def test_csv_fields_match_python_csv(spark):
    df = spark.createDataFrame([(l,) for l in ODD_LINES], "line string")
    got = [r[0] for r in df.select(fo.csv_fields(F.col("line"))).collect()]
    for line, g in zip(ODD_LINES, got):
        expected = next(csv.reader([line])) if line else [""]
        assert g == expected, line


def test_long_and_open_quoted_csv_fields(spark):
    # Made-up lines: a very long quoted field, and one whose only closing quote is doubled.
    lines = ['1,"' + 'a,""' * 20_000 + '",2', 'x,"a"",b,c', '"' + "b" * 100_000]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    found = [r[0] for r in df.select(fo.csv_fields(F.col("line"))).collect()]
    assert found == [next(csv.reader([x])) for x in lines] and len(found[1]) == 2


def test_csv_fields_match_python_csv_on_feed(spark, sf001):
    lines = fo.data_lines(spark.read.parquet(os.path.join(sf001, "catalog_feed.parquet")))
    rows = lines.select("line", fo.csv_fields(F.col("line")).alias("f")).collect()
    for r in rows:
        expected = next(csv.reader([r.line])) if r.line else [""]
        assert r.f == expected, r.line


def test_split_fields_round_trip_and_counts(spark):
    df = spark.createDataFrame([(l,) for l in ODD_LINES], "line string")
    out = fo.split_fields(df).select("line", "fields", fo.field_count("line").alias("n")).collect()
    for r in out:
        assert ",".join(r.fields) == r.line
        assert r.n == r.line.count(",") + 1


def test_csv_records_accept_and_reject(spark):
    rows = [("f", 2, '1,B,C,s,Men,d,,100,"x, y",4.5,3'), ("f", 3, '1,B,C,s,Men,d,NA,100,,4.5,3'),
            ("f", 4, '1,B,C,s,Men,d,,100,,4.5,3,'), ("f", 5, ''), ("f", 6, '2,B,,s,Women,d,50,100,,,0')]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    ok, bad = fo.csv_records(df)
    got = {r.line_no: r for r in ok.collect()}
    assert set(got) == {2, 6}
    assert got[2].discount_offer == "x, y" and got[2].discount_price is None and got[2].ratings == 4.5
    assert got[6].category is None and got[6].ratings is None and got[6].discount_price == 50
    assert sorted(r.line_no for r in bad.collect()) == [3, 4, 5]


def test_words_follow_the_word_rule(spark):
    # Made-up note text for the test.
    text = "Don't stop—3.5 times! naïve Привет 東京 🙂 snake_case co-op"
    got = spark.createDataFrame([(text,)], "t string").select(words("t")).first()[0]
    assert got == ["Don't", "stop", "3", "5", "times", "naïve", "Привет", "東京", "snake_case", "co", "op"]
    assert got == re.findall(r"[\w']+", text)


def test_window_boundaries(spark):
    rows = [("a", dt.datetime(2024, 3, 4, 10, 1, 0)), ("b", dt.datetime(2024, 3, 4, 10, 0, 59, 999999))]
    df = spark.createDataFrame(rows, "message_id string, publish_time timestamp")
    w = df.select("message_id", mo.fixed_window("publish_time", "1 minute").alias("w"))
    got = {r.message_id: r.w.start for r in w.collect()}
    assert got["a"] == dt.datetime(2024, 3, 4, 10, 1) and got["b"] == dt.datetime(2024, 3, 4, 10, 0)


def test_first_receipts_pick_least_received(spark):
    t = dt.datetime(2024, 3, 4)
    rows = [("m1", b"x", t, t + dt.timedelta(seconds=5)), ("m1", b"x", t, t + dt.timedelta(seconds=1)),
            ("m1", b"x", t, t + dt.timedelta(seconds=1)), ("m2", b"y", t, t)]
    df = spark.createDataFrame(rows, "message_id string, payload binary, publish_time timestamp, received_at timestamp")
    got = {r.message_id: r.received_at for r in mo.first_receipts(df).collect()}
    assert got == {"m1": t + dt.timedelta(seconds=1), "m2": t}


def test_with_previous_equals_plain_lag(spark):
    base = dt.datetime(2024, 3, 4)
    rows = [("S", f"{i:04d}", base + dt.timedelta(minutes=7 * i + (i % 3)), float(100 + i)) for i in range(60)]
    rows += [("T", f"t{i:03d}", base + dt.timedelta(hours=5 * i), float(i)) for i in range(5)]
    df = spark.createDataFrame(rows, "symbol string, message_id string, timestamp timestamp, price double")
    got = series.with_previous(df, "symbol", ["timestamp", "message_id"], F.date_trunc("hour", "timestamp"),
                               ["price"])
    w = Window.partitionBy("symbol").orderBy("timestamp", "message_id")
    exp = df.withColumn("prev_price", F.lag("price").over(w))
    assert sorted(got.select("message_id", "prev_price").collect()) == \
        sorted(exp.select("message_id", "prev_price").collect())


def test_rebase_equals_compounded_ratios(spark):
    rows = [("S", i, p) for i, p in enumerate([100.0, 101.0, 99.5, 102.25])]
    df = spark.createDataFrame(rows, "s string, i int, p double")
    got = [r.price_index for r in series.rebase(df, "s", ["i"], "p").orderBy("i").collect()]
    ratios = [1.0, 101 / 100, 99.5 / 101, 102.25 / 99.5]
    acc, exp = 100.0, []
    for r in ratios:
        acc *= r
        exp.append(acc)
    assert all(math.isclose(a, b, rel_tol=1e-12) for a, b in zip(got, exp))


def test_heavy_hitters_bounds_on_skewed_items(spark):
    rows = [("d", "hot")] * 500 + [("d", f"w{i % 300}") for i in range(3000)] + [("e", "x")] * 3
    df = spark.createDataFrame(rows, "g string, item string").repartition(4)
    got = {(r.g, r.item): (r.estimated_count, r.total) for r in sketches.heavy_hitters(df, "g", "item", 0.01).collect()}
    assert got[("d", "hot")][1] == 3500 and 500 - 35 <= got[("d", "hot")][0] <= 500
    assert got[("e", "x")] == (3, 3)


# Made-up tick payloads for the test: valid, unpadded, string price, truncated JSON, bad UTF-8.
TICKS = {
    "ok": b"eyJ0aW1lc3RhbXAiOiAiMjAyNC0wMy0wNCAwNTozMDoyNS40Njk3ODErMDU6MzAiLCAic3RvY2tfcHJpY2UiOiAxMDYuNjc1NDY4NDk1ODcxNDd9",
}


def _b64(raw: bytes, pad: bool = True) -> bytes:
    import base64
    s = base64.urlsafe_b64encode(raw)
    return s if pad else s.rstrip(b"=")


def test_decode_tick_reasons(spark):
    cases = {
        "ok": TICKS["ok"],
        "nopad": _b64(b'{"timestamp": "2024-03-04 05:30:25.1+05:30", "stock_price": 1.5}', pad=False),
        "alphabet": b"ab+/",
        "utf8": _b64(b"\xff\xfe{}"),
        "json": _b64(b'{"timestamp": "2024-03-04 05:30:25.1+05:30", "stock_pr'),
        "array": _b64(b"[1, 2]"),
        "ts_missing": _b64(b'{"stock_price": 1.5}'),
        "ts_no_offset": _b64(b'{"timestamp": "2024-03-04 05:30:25.100000", "stock_price": 1.5}'),
        "price_string": _b64(b'{"timestamp": "2024-03-04 05:30:25.1-04:00", "stock_price": "1.5"}'),
        "price_missing": _b64(b'{"timestamp": "2024-03-04 05:30:25.100000+00:00"}'),
        "int_price": _b64(b'{"timestamp": "2024-03-04 05:30:25.100000+01:00", "stock_price": 7}'),
    }
    df = spark.createDataFrame([(k, bytearray(v)) for k, v in cases.items()], "k string, p binary")
    got = {r.k: r for r in decode_ticks(df, "p").collect()}
    assert got["ok"].reason is None and got["ok"].timestamp == dt.datetime(2024, 3, 4, 0, 0, 25, 469781)
    assert got["ok"].stock_price == 106.67546849587147
    assert got["nopad"].reason == "base64" and got["alphabet"].reason == "base64"
    assert got["utf8"].reason == "utf8"
    assert got["json"].reason == "json" and got["array"].reason == "json"
    assert got["ts_missing"].reason == "timestamp" and got["ts_no_offset"].reason == "timestamp"
    assert got["price_string"].reason == "price" and got["price_missing"].reason == "price"
    assert got["price_string"].timestamp is None
    assert got["int_price"].reason is None and got["int_price"].stock_price == 7.0
    assert got["int_price"].timestamp == dt.datetime(2024, 3, 4, 4, 30, 25, 100000)


def test_archive_parse_rejects_and_keeps_commas(spark):
    # Made-up archive lines for the test.
    lines = ["a,b,c,2024-03-04 10:00:00.000001", "no comma", "x,2024-03-04 10:00:00", ",2024-03-04 10:00:00.500000"]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    ok, bad = mo.parse_archive_lines(df)
    got = sorted((r.body, r.publish_time) for r in ok.collect())
    assert got == [("", dt.datetime(2024, 3, 4, 10, 0, 0, 500000)), ("a,b,c", dt.datetime(2024, 3, 4, 10, 0, 0, 1))]
    assert sorted(r.line for r in bad.collect()) == ["no comma", "x,2024-03-04 10:00:00"]


def test_approx_distinct_is_exact_for_small_groups(spark):
    rows = [(g, f"v{i}") for g in range(1, 60, 7) for i in range(g)] + [(1, "v0")] * 5
    df = spark.createDataFrame(rows, "g int, v string")
    got = {r.g: r.n for r in df.groupBy("g").agg(sketches.approx_distinct("v").alias("n")).collect()}
    assert got == {g: g for g in range(1, 60, 7)}


def test_route_exclusive_cases_and_overlapping_copies(spark):
    from flowtables.operators.records import route
    df = spark.createDataFrame([(1, "Wexmar", "Women"), (2, "Other", "Men"), (3, None, "Women"),
                                (4, "Wexmar", None)], "id int, brand string, gender string")
    out = route(df, {"brand": F.col("brand") == "Wexmar"}, "default",
                {"women": F.col("gender").startswith("Women")})
    got = sorted((r.route, r.id) for r in out.collect())
    assert got == [("brand", 1), ("brand", 4), ("default", 2), ("default", 3), ("women", 1), ("women", 3)]


def test_format_lines(spark):
    from flowtables.functions.text import format_lines
    df = spark.createDataFrame([("katy", 3)], "w string, n long")
    assert df.select(format_lines("%s: %d", "w", "n")).first()[0] == "katy: 3"


def test_spread_only_when_partitions_are_few(spark):
    from flowtables.operators.partitioning import spread
    many = spark.range(0, 1000, numPartitions=spark.sparkContext.defaultParallelism)
    assert spread(many) is many
    one = spark.range(0, 1000, numPartitions=1)
    spread_one = spread(one)
    assert spread_one.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert spread_one.count() == 1000


def test_with_computed_keeps_rows_and_values(spark):
    from flowtables.operators.partitioning import with_computed
    df = spark.createDataFrame([("a,b",), ("",), (None,)], "s string")
    out = with_computed(df, F.split("s", ","), "parts").where(F.size("parts") >= 1)
    got = sorted((r.s or "", r.parts) for r in out.collect())
    assert got == [("", [""]), ("a,b", ["a", "b"])]
    assert with_computed(df, F.split("s", ","), "parts").count() == 3


def test_ticks_must_be_one_strict_json_object(spark):
    import base64

    from flowtables.functions.codecs import decode_ticks
    good = '{"timestamp": "2024-03-04 05:30:15.913200+05:30", "stock_price": 12.5}'
    # Made-up payloads: each is almost a tick.
    cases = {good: None, "\n" + good + "\n": None, good + "}": "json", good + good: "json", good + "," + good: "json",
             good.replace('"', "'"): "json", "[" + good + "]": "json", "5": "json", "": "json",
             good.replace("12.5", "NaN"): "json", good.replace("12.5", '"12.5"'): "price"}
    rows = [(text, bytearray(base64.urlsafe_b64encode(text.encode()))) for text in cases]
    rows.append(("final newline", bytearray(base64.urlsafe_b64encode(good.encode()) + b"\n")))
    found = {r.text: r.reason for r in decode_ticks(spark.createDataFrame(rows, "text string, payload binary")).collect()}
    assert found == {**cases, "final newline": "base64"}


def test_zero_prices_leave_every_row(spark):
    import datetime as dt

    from flowtables.operators.series import rebase
    from flowtables.plans.models import tick_returns
    start = dt.datetime(2024, 3, 4, 9, 58)
    ticks = spark.createDataFrame([("AAAA", str(i), start + dt.timedelta(minutes=i), p)
                                   for i, p in enumerate([1.0, 2.0, 2.0, 8.0, 0.0, 4.0])],
                                  "symbol string, message_id string, timestamp timestamp, stock_price double")
    rows = tick_returns(ticks, 2).orderBy("timestamp").collect()
    assert [r.r0 and round(r.r0, 3) for r in rows] == [None, 0.693, 0.0, 1.386, None, None]
    assert [round(r.r1, 3) for r in rows] == [0, 0, 0.693, 0, 1.386, 0]  # across the hour too
    assert rebase(ticks.where("message_id >= 4"), "symbol", ["timestamp"], "stock_price").count() == 2


def test_large_routes_and_empty_input(spark, tmp_path):
    from flowtables.sinks.files import write_routes
    rows = spark.range(10).select(F.lit("a").alias("route"), "id")
    write_routes(rows, str(tmp_path / "some"), fmt="parquet")
    write_routes(rows.limit(0), str(tmp_path / "none"), fmt="parquet")
    assert spark.read.parquet(str(tmp_path / "some")).count() == 10
    assert spark.read.schema(rows.schema).parquet(str(tmp_path / "none")).count() == 0


def test_first_since_finds_the_earliest_and_reads_rows_once(spark):
    at = lambda s: dt.datetime(2024, 3, 4, 10) + dt.timedelta(seconds=s)
    # Made-up prices around a full hour, with equal times, a key that is NULL and a row that comes twice.
    seconds = [3000, 3290, 3300, 3300, 3590, 3599, 3600, 3605, 3890, 3900, 7200]
    rows = [(k, at(s), f"m{i:02}", float(i), i % 3 == 0) for k in ("A", None) for i, s in enumerate(seconds)]
    rows.append(rows[4])
    df = spark.createDataFrame(rows, "key string, at timestamp, id string, price double, third boolean")
    found = series.first_since(df, "key", "at", "id", "price", 300, {"base": F.lit(True), "among": F.col("third")})
    got = [tuple(r) for r in found.collect()]
    assert sorted(repr(r[:5]) for r in got) == sorted(map(repr, rows))
    for *row, base, among in got:
        since = sorted(r[1:] for r in rows if r[0] == row[0] and row[1] - dt.timedelta(seconds=300) <= r[1] <= row[1])
        assert tuple(base) == since[0][:3]
        expected = [r[:3] for r in since if r[3]]
        assert tuple(among) == expected[0] if expected else among is None or among["at"] > row[1]
    assert series.first_since(df.limit(0), "key", "at", "id", "price", 300, {"base": F.lit(True)}).isEmpty()
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1
