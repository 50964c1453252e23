"""Tables kept as complete versions, so that no reader sees a half-written one.

A version is a list of data folders. It exists from the moment its entry, a
small file named by its number, is moved into ``<table>/versions``; the entry
with the highest number is current. A run that stops before that leaves the
current version as it was, and earlier versions stay readable. One writer at a
time may add versions to a table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class Version(NamedTuple):
    number: int
    loaded: list[str]  # what this version added, such as delivery days
    folders: list[str]


def _paths(spark: SparkSession, table: str):
    """The table's file system, and what makes paths on it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return path(table).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def versions(spark: SparkSession, table: str) -> list[Version]:
    """All versions of the table, oldest first; none if it was never written."""
    fs, path = _paths(spark, table)
    entries = path(f"{table}/versions")
    if not fs.exists(entries):
        return []
    read = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString
    found = []
    for status in fs.listStatus(entries):
        name = status.getPath().getName()
        if name.endswith(".json"):
            with_content = fs.open(status.getPath())
            found.append(Version(int(name[:-5]), **json.loads(read(with_content, "UTF-8"))))
            with_content.close()
    return sorted(found)


def write_folders(df: DataFrame, table: str, by: str | None = None) -> list[str]:
    """Write ``df`` to a new folder of the table that no version has yet.

    Returns its path, or with ``by`` one path per value of that column, in
    order of the values. Nothing is visible before :func:`add_version`.
    """
    folder = f"{table}/data/{uuid.uuid4().hex}"
    if by is None:
        df.write.parquet(folder)
        return [folder]
    df.write.partitionBy(by).parquet(folder)
    fs, path = _paths(df.sparkSession, table)
    names = sorted(s.getPath().getName() for s in fs.listStatus(path(folder)) if s.isDirectory())
    return [f"{folder}/{name}" for name in names]


def add_version(spark: SparkSession, table: str, folders: Sequence[str], loaded: Sequence[str]) -> int:
    """Make the rows in ``folders`` the table's current version; returns its number."""
    fs, path = _paths(spark, table)
    earlier = versions(spark, table)
    number = earlier[-1].number + 1 if earlier else 0
    draft, entry = path(f"{table}/versions/{uuid.uuid4().hex}.draft"), path(f"{table}/versions/{number:08d}.json")
    out = fs.create(draft)
    out.write(bytearray(json.dumps({"loaded": list(loaded), "folders": list(folders)}).encode()))
    out.close()
    if fs.exists(entry) or not fs.rename(draft, entry):
        raise RuntimeError(f"another writer added version {number} of {table}")
    return number


def read_version(spark: SparkSession, table: str, schema: T.StructType | str, number: int | None = None) -> DataFrame:
    """The rows of a version, by default the current one; a table without versions has no rows."""
    found = [v for v in versions(spark, table) if number is None or v.number == number]
    if number is not None and not found:
        raise ValueError(f"{table} has no version {number}")
    if not found or not found[-1].folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*found[-1].folders)
