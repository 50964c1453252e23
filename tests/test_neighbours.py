"""Lists of similar products, against every product compared with every other."""

import random
from collections import defaultdict

import pyarrow as pa

from flowtables.operators.neighbours import _shared_tokens, most_similar
from flowtables.plans.catalog import similar_products
from flowtables.sources.tables import products


def jaccard(a, b):
    return len(a & b) / len(a | b)


def test_lists_reach_nearly_all_similarity(spark, sf001):
    sets = {r.product_id: frozenset(r.description.lower().split()) for r in products(spark, sf001).collect()}
    lists = defaultdict(list)
    for r in similar_products(spark, sf001).orderBy("product_id", "rank").collect():
        assert r.similarity == jaccard(sets[r.product_id], sets[r.similar_id]) > 0 and r.similar_id != r.product_id
        lists[r.product_id].append((-r.similarity, r.similar_id))
        assert r.rank == len(lists[r.product_id]) <= 10
    assert all(rows == sorted(set(rows)) for rows in lists.values())
    some = sorted(sets)[::7]
    perfect = sum(sum(sorted((jaccard(sets[i], s) for j, s in sets.items() if j != i), reverse=True)[:10]) for i in some)
    assert sum(-s for i in some for s, _ in lists[i]) > 0.95 * perfect


def test_equal_rows_and_rows_without_tokens(spark):
    rows = [(i, ["a", "b"]) for i in range(200)] + [(200, []), (201, None), (202, ["z"]), (203, ["a", "c"])]
    found = most_similar(spark.createDataFrame(rows, "id long, tokens array<string>"), "id", "tokens", 3).collect()
    lists = defaultdict(list)
    for r in found:
        lists[r.id].append(r.similarity)
    assert set(lists) == {*range(200), 203}
    assert all(lists[i] == [1.0] * 3 for i in range(200)) and lists[203] == [1 / 3] * 3


def test_rows_in_separate_batches_are_compared(spark):
    draw = random.Random(3)
    sets = {i: set(draw.sample("abcdefghij", draw.randint(1, 6))) for i in range(30)}
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7", "spark.sql.shuffle.partitions": "1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:  # there is one range of 30 rows, so every row sees all others
        rows = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "id long, tokens array<string>")
        found = most_similar(rows, "id", "tokens", 5, orders=1, around=30).orderBy("id", "rank").collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    lists = defaultdict(list)
    for r in found:
        lists[r.id].append((-r.similarity, r.similar_id))
    assert lists == {i: sorted((-jaccard(s, t), j) for j, t in sets.items() if s & t and j != i)[:5] for i, s in sets.items()}


def test_shared_tokens_of_rows_close_together():
    draw = random.Random(4)
    sets = [draw.sample(range(12), draw.randint(1, 9)) for _ in range(40)]
    shared = _shared_tokens(pa.array(sets, pa.list_(pa.int64())), 6)
    assert shared.tolist() == [[len({*s} & {*sets[i + d]}) if i + d < 40 else 0 for d in range(1, 7)] for i, s in enumerate(sets)]
