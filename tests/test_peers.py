"""Correlated series, cleaned groceries and keywords on small made-up rows."""

import math

import numpy as np
import pytest

from flowtables.operators.peers import most_correlated
from flowtables.plans.groceries import clean_records
from flowtables.plans.keywords import telling_words


@pytest.mark.parametrize("block", [4, 100])
def test_most_correlated_equals_all_pairs(spark, block):
    rng = np.random.default_rng(5)
    rows = np.round(rng.normal(size=(15, 20)) * (rng.random((15, 20)) < 0.6), 3)
    rows[7] = rows[3] * 4  # the same moves at another scale
    rows[9] = 0
    names = [f"S{i:02}" for i in range(15)]
    points = [(n, j, float(v)) for n, row in zip(names, rows) for j, v in enumerate(row)]
    got = most_correlated(spark.createDataFrame(points, "name string, at int, v double"), "name", "at", "v", 20, 3, block).collect()
    expected = {}
    for i, n in enumerate(names):
        if i != 9:
            others = sorted((-round(float(np.corrcoef(rows[i], rows[j])[0, 1]), 9), names[j]) for j in range(15) if j not in (i, 9))
            expected[n] = others[:3]
    found = {n: [(-r.correlation, r.peer) for r in sorted(got, key=lambda r: r.rank) if r.name == n] for n in expected}
    assert len(got) == 3 * 14
    for n, best in expected.items():
        assert [p for _, p in found[n]] == [p for _, p in best]
        assert np.allclose([c for c, _ in found[n]], [c for c, _ in best], atol=2e-9)


def test_most_correlated_without_moves(spark):
    still = spark.createDataFrame([("A", 0, 0.0)], "name string, at int, v double")
    assert most_correlated(still, "name", "at", "v", 1, 3).collect() == []


def test_missing_weights_come_from_the_same_item(spark):
    rows = [(1, "A", 2.0, "LF"), (2, "A", 4.0, " low  FAT"), (3, "A", None, "reg"), (4, "B", None, "Diet"), (5, None, None, None),
            (6, None, 9.0, "REGULAR")]
    got = clean_records(spark.createDataFrame(rows, "id int, item_identifier string, item_weight double, item_fat_content string"))
    assert sorted((r.id, r.item_weight, r.weight_filled, r.item_fat_content) for r in got.collect()) == [
        (1, 2.0, False, "Low Fat"), (2, 4.0, False, "Low Fat"), (3, 3.0, True, "Regular"), (4, None, False, "Diet"),
        (5, None, False, None), (6, 9.0, False, "Regular")]


def test_telling_words_leave_out_words_of_all_texts(spark):
    rows = [(1, "the", 5), (1, "cat", 2), (1, "ape", 2), (1, "dog", 1), (2, "the", 1), (2, "dog", 1), (3, "the", 2)]
    got = telling_words(spark.createDataFrame(rows, "id int, word string, occurrences bigint"), "id", 2).collect()
    assert sorted((r.id, r.rank, r.word, r.score) for r in got) == [
        (1, 1, "ape", round(2 * math.log(3), 9)), (1, 2, "cat", round(2 * math.log(3), 9)), (2, 1, "dog", round(math.log(1.5), 9))]
