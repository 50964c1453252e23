"""Jobs without one fixed answer, checked by their laws and error bounds
against exact results computed independently (DuckDB or plain Python)."""

import base64
import json
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from flowtables.plans import messages, models, ticks
from oracle import duck_rows

def test_message_shards_are_stable_and_balanced(spark, sf001):
    a = {r.message_id: r.shard for r in messages.message_shards(spark, sf001).collect()}
    b = {r.message_id: r.shard for r in messages.message_shards(spark, sf001).collect()}
    assert a == b
    _, ids = duck_rows("SELECT DISTINCT message_id FROM text_messages", sf001)
    assert set(a) == {r[0] for r in ids}
    assert set(a.values()) <= set(range(5))
    counts = [list(a.values()).count(s) for s in range(5)]
    assert max(counts) <= 1.5 / 5 * len(a)


def test_windowed_shard_batches_hold_each_message_once(spark, sf001):
    df = messages.windowed_shard_batches(spark, sf001)
    rows = df.collect()
    total = sum(r.message_count for r in rows)
    _, n = duck_rows("""SELECT count(DISTINCT message_id) FROM text_messages
                        WHERE TRY(decode(payload)) IS NOT NULL""", sf001)
    assert total == n[0][0]
    for r in rows[:200]:
        assert r.message_count == len(r.messages)
        times = [(m.publish_time, m.body) for m in r.messages]
        assert times == sorted(times)
        assert all(r.window_start.strftime("%Y-%m-%d %H:%M") == t[:16] for t, _ in times)
    keys = [(r.window_start, r.shard) for r in rows]
    assert len(keys) == len(set(keys))


def test_approx_distinct_messages_within_bounds(spark, sf001):
    got = {(r.topic, r.day): (r.rows, r.distinct_messages)
           for r in messages.approx_distinct_messages_per_topic_day(spark, sf001).collect()}
    _, exact = duck_rows("""
        SELECT topic, d, count(*), count(DISTINCT message_id) FROM (
          SELECT topic, CAST(publish_time AT TIME ZONE 'UTC' AS DATE) AS d, message_id FROM text_messages
          UNION ALL SELECT 'ticks', CAST(publish_time AT TIME ZONE 'UTC' AS DATE), message_id FROM tick_messages)
        GROUP BY ALL""", sf001)
    assert len(got) == len(exact)
    for topic, day, rows, n in exact:
        g_rows, g_n = got[(topic, day)]
        assert g_rows == rows
        assert abs(g_n - n) <= (0.05 * n if n >= 1000 else 5)


def test_approx_distinct_words_per_hour_within_bounds(spark, sf001):
    got = {r.window_start: (r.words, r.distinct_words)
           for r in messages.approx_distinct_words_per_hour(spark, sf001).collect()}
    _, exact = duck_rows("WITH" + messages.WORDS_CTE + """
        SELECT date_trunc('hour', publish_time), count(*), count(DISTINCT word) FROM words GROUP BY 1""",
                         sf001)
    assert len(got) == len(exact)
    within5 = 0
    for ws, words, n in exact:
        ws = ws.replace(tzinfo=None)
        g_words, g_n = got[ws]
        assert g_words == words
        if n < 100:
            assert g_n == n
        assert abs(g_n - n) <= 0.15 * n
        within5 += abs(g_n - n) <= 0.05 * n
    assert within5 >= 0.95 * len(exact)


def test_approx_heavy_words_bounds(spark, sf001):
    got = {(r.day, r.word): (r.estimated_count, r.total_words)
           for r in messages.approx_heavy_words_per_day(spark, sf001).collect()}
    _, exact = duck_rows("WITH" + messages.WORDS_CTE + """
        SELECT d, word, n, sum(n) OVER (PARTITION BY d) FROM (
          SELECT CAST(publish_time AT TIME ZONE 'UTC' AS DATE) AS d, word, count(*) AS n
          FROM words GROUP BY ALL)""", sf001)
    for day, word, n, total in exact:
        share = n / total
        if share >= 0.01:
            assert (day, word) in got
        if (day, word) in got:
            est, tot = got[(day, word)]
            assert tot == total
            assert share >= 0.01 - 0.001
            assert abs(est - n) <= 0.001 * total


def test_approx_tick_quantiles_rank_bounds(spark, sf001):
    got = ticks.approx_tick_price_quantiles(spark, sf001).collect()
    _, prices = duck_rows("WITH" + ticks.ACCEPTED_CTE + """
        SELECT symbol, CAST(timestamp AT TIME ZONE 'UTC' AS DATE), list_sort(list(stock_price))
        FROM ticks WHERE symbol IS NOT NULL GROUP BY ALL""", sf001)
    exact = {(s, d): p for s, d, p in prices}
    assert len(got) == len(exact)
    for r in got:
        p = exact[(r.symbol, r.day)]
        n = len(p)
        assert r.tick_count == n and r.min_price == p[0] and r.max_price == p[-1]
        for val, q in ((r.median_price, 0.5), (r.p95_price, 0.95)):
            ranks = [i + 1 for i, x in enumerate(p) if x == val]
            assert ranks, "quantile must be an actual price"
            assert min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_stratified_sample_is_repeatable_and_sized(spark, sf001):
    a = messages.stratified_message_sample(spark, sf001).collect()
    b = messages.stratified_message_sample(spark, sf001).collect()
    assert sorted(r.message_id for r in a) == sorted(r.message_id for r in b)
    assert len({r.message_id for r in a}) == len(a)
    _, per_topic = duck_rows("SELECT topic, count(DISTINCT message_id) FROM text_messages GROUP BY 1", sf001)
    f = 0.01
    for topic, n in per_topic:
        k = sum(1 for r in a if r.topic == topic)
        sd = math.sqrt(n * f * (1 - f))
        assert n * f - 4 * sd - 1 <= k <= n * f + 4 * sd + 1


def _decode_like_ingest(payload: bytes):
    """Plain-Python reading of one tick payload (URL-safe base64 JSON)."""
    if not re.fullmatch(rb"(?:[A-Za-z0-9_-]{4})*(?:[A-Za-z0-9_-]{2}==|[A-Za-z0-9_-]{3}=)?", payload):
        return None
    obj = json.loads(base64.urlsafe_b64decode(payload).decode("utf-8"))
    return obj


def test_tick_message_export_round_trip(spark, sf001):
    out = ticks.tick_message_export(spark, sf001)
    decoded = ticks.decode_messages(out.withColumnRenamed("payload", "payload"))
    assert decoded.where(F.col("reason").isNotNull()).count() == 0
    src = ticks.accepted_ticks(ticks.tick_frame(spark, sf001), drop_null_symbol=False)
    joined = decoded.alias("d").join(src.alias("s"), "message_id")
    assert joined.count() == src.count() == out.count()
    bad = joined.where((F.col("d.timestamp") != F.col("s.timestamp"))
                       | (F.col("d.stock_price") != F.col("s.stock_price")))
    assert bad.count() == 0
    for r in out.limit(50).collect():
        obj = _decode_like_ingest(bytes(r.payload))
        assert set(obj) == {"timestamp", "stock_price"}
        assert obj["timestamp"].endswith("+05:30") and isinstance(obj["stock_price"], float)
        assert b"\n" not in bytes(r.payload)


def test_tick_decode_agrees_with_python(spark, sf001):
    import pandas as pd
    pdf = pd.read_parquet(os.path.join(sf001, "tick_messages.parquet"))
    expected = {}
    for mid, p in zip(pdf.message_id, pdf.payload):
        p = bytes(p)
        if not re.fullmatch(rb"(?:[A-Za-z0-9_-]{4})*(?:[A-Za-z0-9_-]{2}==|[A-Za-z0-9_-]{3}=)?", p):
            expected[mid] = "base64"
            continue
        try:
            text = base64.urlsafe_b64decode(p).decode("utf-8")
        except UnicodeDecodeError:
            expected[mid] = "utf8"
            continue
        try:
            obj = json.loads(text)
        except ValueError:
            expected[mid] = "json"
            continue
        if not isinstance(obj, dict):
            expected[mid] = "json"
        elif not isinstance(obj.get("timestamp"), str):
            expected[mid] = "timestamp"
        elif not isinstance(obj.get("stock_price"), (int, float)) or isinstance(obj.get("stock_price"), bool):
            expected[mid] = "price"
        else:
            expected[mid] = None
    got = {r.message_id: r.reason for r in ticks.tick_decode(spark, sf001).select("message_id", "reason").collect()}
    assert got == expected


def test_classifier_quality_and_saved_model(spark, sf001, tmp_path):
    path = str(tmp_path / "clf")
    pred = models.description_category_classifier(spark, sf001, model_path=path)
    from pyspark.ml import PipelineModel
    PipelineModel.load(path)
    p = spark.read.parquet(os.path.join(sf001, "products.parquet"))
    labels = {r[0] for r in p.where(F.pmod("product_id", F.lit(5)) != 0).select("individual_category").distinct().collect()}
    j = pred.join(p, "product_id")
    n = j.count()
    assert n == p.where(F.pmod("product_id", F.lit(5)) == 0).count()
    ok = j.where(F.col("predicted_category") == F.col("individual_category")).count()
    assert ok >= 0.9 * n
    assert {r[0] for r in pred.select("predicted_category").distinct().collect()} <= labels


def test_classifier_ignores_case_and_spacing(spark, sf001, tmp_path):
    path = str(tmp_path / "clf2")
    models.description_category_classifier(spark, sf001, model_path=path)
    from pyspark.ml import PipelineModel
    model = PipelineModel.load(path)
    # Made-up descriptions for the test: the same text in three spellings.
    rows = [(1, "acme women navy blue slim fit jeans"), (2, "ACME  Women Navy Blue slim fit   JEANS"),
            (3, "  acme women navy blue slim fit jeans ")]
    df = spark.createDataFrame(rows, "product_id long, description string")
    out = model.transform(df).select("predicted_category").collect()
    assert len({r.predicted_category for r in out}) == 1


def test_rating_prediction_quality(spark, sf001, tmp_path):
    pred = models.rating_prediction(spark, sf001, model_path=str(tmp_path / "rating"))
    p = spark.read.parquet(os.path.join(sf001, "products.parquet"))
    assert pred.count() == p.count()
    assert pred.where((F.col("predicted_rating") < 1) | (F.col("predicted_rating") > 5)).count() == 0
    mean = p.where(F.col("ratings").isNotNull() & (F.pmod("product_id", F.lit(5)) != 0)).agg(F.avg("ratings")).first()[0]
    ev = pred.join(p, "product_id").where(F.col("ratings").isNotNull() & (F.pmod("product_id", F.lit(5)) == 0))
    rmse, base = ev.agg(F.sqrt(F.avg((F.col("predicted_rating") - F.col("ratings")) ** 2)),
                        F.sqrt(F.avg((F.lit(mean) - F.col("ratings")) ** 2))).first()
    assert rmse <= 0.9 * base


def test_price_segments_cover_catalog(spark, sf001, tmp_path):
    seg = models.product_price_segments(spark, sf001, k=6, model_path=str(tmp_path / "km"))
    p = spark.read.parquet(os.path.join(sf001, "products.parquet"))
    assert seg.count() == p.count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= set(range(6))


def test_return_forecast_scores_ticks(spark, sf001, tmp_path):
    f = models.tick_return_forecast(spark, sf001, model_path=str(tmp_path / "ar"))
    rows = f.limit(100).collect()
    assert rows and all(math.isfinite(r.forecast) for r in rows)


def _brute_force_clusters(folder):
    """All-pairs Jaccard over word sets plus union-find, in plain Python."""
    import collections
    import pandas as pd
    df = pd.read_parquet(os.path.join(folder, "products.parquet"))
    sets = {pid: frozenset(d.lower().split()) for pid, d in zip(df.product_id, df.description)}
    ids = [i for i in sets if sets[i]]
    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i
    by_len = collections.defaultdict(list)
    for i in ids:
        by_len[len(sets[i])].append(i)
    for i in ids:
        a = sets[i]
        for n in range(len(a), int(len(a) / 0.8) + 1):
            for j in by_len.get(n, []):
                if n == len(a) and j <= i:
                    continue
                b = sets[j]
                inter = len(a & b)
                if 5 * inter >= 4 * (len(a) + len(b) - inter):
                    parent[find(i)] = find(j)
    comp = collections.defaultdict(list)
    for i in ids:
        comp[find(i)].append(i)
    return {m: (min(ms), len(ms)) for ms in comp.values() if len(ms) >= 2 for m in ms}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_near_duplicate_clusters_equal_brute_force(spark, which, request):
    from flowtables.plans.catalog import near_duplicate_descriptions
    folder = request.getfixturevalue(which)
    got = {r.product_id: (r.cluster_id, r.cluster_size)
           for r in near_duplicate_descriptions(spark, folder).collect()}
    assert got == _brute_force_clusters(folder)


def test_near_duplicates_chain_and_long_texts(spark):
    from flowtables.operators.similarity import near_duplicate_clusters
    base = "a b c d e f g h"
    long = " ".join(f"w{i}" for i in range(25))
    # Made-up descriptions for the test: a chain (1-2-3) whose ends are not
    # near copies, a case/space variant, an unrelated text, long near copies.
    rows = [(1, base), (2, base + " i"), (3, base + " i j"), (4, "A  B c d e f g h"), (5, "x y z"),
            (6, long), (7, long + " extra"), (8, ""), (9, "   ")]
    df = spark.createDataFrame(rows, "id long, d string")
    got = {r.id: (r.cluster_id, r.cluster_size) for r in near_duplicate_clusters(df, "id", "d").collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 6: (6, 2), 7: (6, 2)}


def test_reject_reasons_cover_exactly_the_rejected_lines(spark, sf001):
    from flowtables.plans import feed
    _, rejected = feed.feed_records(spark, sf001)
    total = feed.feed_rejects_by_reason(spark, sf001).agg(F.sum("lines")).first()[0]
    assert total == rejected.count()


def test_near_duplicates_with_many_extras_equal_brute_force(spark):
    import collections
    import random
    from flowtables.operators.similarity import near_duplicate_clusters
    rng = random.Random(7)
    core = [f"c{i}" for i in range(12)]
    spare = [f"x{i}" for i in range(10)]
    # Made-up texts for the test: 12-14 shared words plus up to four extras
    # from a small pool, so groups of large intersections hold members with
    # overlapping and disjoint extras alike.
    rows = []
    for i in range(1, 121):
        words = rng.sample(core, rng.randint(10, 12)) + rng.sample(spare, rng.randint(0, 4))
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
    sets = {i: frozenset(t.split()) for i, t in rows}
    parent = {i: i for i in sets}

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i
    for i in sets:
        for j in sets:
            a, b = sets[i], sets[j]
            if i < j and 5 * len(a & b) >= 4 * len(a | b):
                parent[find(i)] = find(j)
    comp = collections.defaultdict(list)
    for i in sets:
        comp[find(i)].append(i)
    want = {m: (min(ms), len(ms)) for ms in comp.values() if len(ms) >= 2 for m in ms}
    df = spark.createDataFrame(rows, "id long, d string")
    got = {r.id: (r.cluster_id, r.cluster_size) for r in near_duplicate_clusters(df, "id", "d").collect()}
    assert got == want
