"""Versioned tables, price histories and catalog versions, day by day. All rows are made up."""

import datetime as dt

import pytest

from flowtables.plans import history
from flowtables.sinks.versions import add_version, read_version, versions, write_folders
from flowtables.sources.tables import PRODUCTS_SCHEMA


def feed_line(day, file, line_no, product, price, discount=""):
    return (f"in/2024-03-{day:02d}/{file}.csv", line_no, f"{product},Brand,Cat,Sub,Men,text,{discount},{price},,4.0,1")


LINES = [
    feed_line(4, "a", 2, 1, 100), feed_line(4, "a", 3, 1, 90), feed_line(4, "b", 2, 2, 50, 40),
    feed_line(5, "a", 2, 1, 90), feed_line(5, "a", 3, 3, 10),
    feed_line(6, "a", 2, 1, 100), feed_line(6, "a", 3, 2, 50),
    feed_line(7, "a", 2, 1, 90), feed_line(7, "a", 3, 2, 50), ("in/no-day/x.csv", 2, "9,B,C,S,M,t,,1,,,0"),
]
SCHEMA = "file_name string, line_no int, line string"


def day(n):
    return dt.date(2024, 3, n)


def price_rows(spark, table):
    return sorted(tuple(r) for r in read_version(spark, table, history.PRICE_HISTORY_SCHEMA).collect())


def test_price_history_day_by_day_equals_one_load(spark, tmp_path):
    lines = spark.createDataFrame(LINES, SCHEMA)
    once, daily = str(tmp_path / "once"), str(tmp_path / "daily")
    history.load_prices(spark, once, lines)
    for n in range(4, 8):
        history.load_prices(spark, daily, lines.where(f"file_name like '%-{n:02d}/%'"))
    # Compared as text, as open periods end in None.
    assert list(map(str, sorted(price_rows(spark, once), key=str))) == list(map(str, sorted(price_rows(spark, daily), key=str)))
    assert {r[:3] for r in price_rows(spark, daily) if r[0] == 1} == {
        (1, day(4), day(6)), (1, day(6), day(7)), (1, day(7), None)}
    assert {(r[1], r[2], r[4]) for r in price_rows(spark, daily) if r[0] == 2} == {
        (day(4), day(6), 40), (day(6), None, None)}

    before = len(versions(spark, daily))
    history.load_prices(spark, daily, lines.where("file_name like '%-07/%' or file_name like '%-05/%'"))
    assert len(versions(spark, daily)) == before
    late = spark.createDataFrame([feed_line(3, "a", 2, 1, 5)], SCHEMA)
    with pytest.raises(ValueError, match="in order"):
        history.load_prices(spark, daily, late)


def test_catalog_versions_and_changes(spark, tmp_path):
    table = str(tmp_path / "catalog")
    products = spark.createDataFrame([
        (1, "Brand", "Cat", "Sub", "Men", "text", None, 90, None, 4.0, 1),
        (8, "Other", "Cat", "Sub", "Men", None, None, 90, None, None, 0)], PRODUCTS_SCHEMA)
    lines = spark.createDataFrame(LINES, SCHEMA)
    history.load_catalog_days(spark, table, products, lines.where("file_name not like '%-07/%'"))
    prices = lambda number=None: {r.product_id: r.original_price for r in
                                  read_version(spark, table, PRODUCTS_SCHEMA, number).collect()}
    assert [prices(n) for n in range(4)] == [
        {1: 90, 8: 90}, {1: 90, 2: 50, 8: 90}, {1: 90, 2: 50, 3: 10, 8: 90}, {1: 100, 2: 50, 3: 10, 8: 90}]
    history.load_catalog_days(spark, table, products, lines)
    history.load_catalog_days(spark, table, products, lines)
    assert len(versions(spark, table)) == 5 and prices()[1] == 90
    changes = {(str(r.delivery_day), r.product_id): (r.change, r.changed_columns)
               for r in spark.read.parquet(f"{table}/changes").collect()}
    assert changes == {
        ("2024-03-04", 2): ("added", []), ("2024-03-05", 3): ("added", []),
        ("2024-03-06", 1): ("changed", ["original_price"]), ("2024-03-06", 2): ("changed", ["discount_price"]),
        ("2024-03-07", 1): ("changed", ["original_price"])}


def test_a_version_that_was_not_finished_changes_nothing(spark, tmp_path):
    table = str(tmp_path / "t")
    assert read_version(spark, table, "i long").count() == 0
    add_version(spark, table, write_folders(spark.range(3).toDF("i"), table), ["first"])
    write_folders(spark.range(9).toDF("i"), table)  # the run stops here
    assert read_version(spark, table, "i long").count() == 3
    add_version(spark, table, write_folders(spark.range(5).toDF("i"), table), ["second"])
    assert read_version(spark, table, "i long").count() == 5 and read_version(spark, table, "i long", 0).count() == 3
    with pytest.raises(ValueError):
        read_version(spark, table, "i long", 7)
