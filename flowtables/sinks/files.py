"""File and table sinks for batch results.

Writers never delete a path they were given except through Spark's own
overwrite mode on a table or folder the job owns.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_file_system(path: str):
    """``(file system, path on it)`` for a folder that all executors share."""
    from pyarrow import fs

    if re.match(r"file:/|/", path):
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", path)
    return fs.FileSystem.from_uri(path)


def write_small_folders(df: DataFrame, path: str, folder: str, tasks: int) -> None:
    """Write the rows of each ``folder`` (a column of paths within ``path``) to one Parquet file there, replacing it.

    For thousands of small folders. Spark's own writer makes each of them in a
    temporary place, and its driver moves one after the other. Here ``tasks``
    tasks put every file in place as soon as it is whole.
    """
    spark = df.sparkSession
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place).toString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = shared_file_system(place)
        current, finish = None, lambda: None

        def start(name: str, schema: pa.Schema):
            final, hidden = f"{root}/{name}/part.parquet", f"{root}/{name}/.{uuid.uuid4().hex}.parquet"
            fs.create_dir(f"{root}/{name}")
            again = fs.get_file_info(final).is_file  # moving onto a file fails on some file systems
            writer = pq.ParquetWriter(final if again else hidden, schema, filesystem=fs)

            def finish() -> None:
                writer.close()
                if not again:
                    fs.move(hidden, final)
            return writer, finish

        for batch in batches:
            runs, rows, begin = pc.run_end_encode(batch.column(folder)), batch.drop_columns([folder]), 0
            for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if name != current:
                    finish()
                    current, (writer, finish) = name, start(name, rows.schema)
                writer.write_batch(rows.slice(begin, end - begin))
                begin = end
        finish()
        yield from ()

    # A stated number of partitions is not merged.
    df.repartition(tasks, folder).sortWithinPartitions(folder).mapInArrow(write, "done int").collect()


def write_lines(df: DataFrame, path: str, col: str = "line", mode: str = "errorifexists") -> None:
    """One line per row in sharded text files under ``path``."""
    df.select(col).write.mode(mode).text(path)


def write_routes(df: DataFrame, path: str, route_col: str = "route", fmt: str = "text",
                 mode: str = "errorifexists") -> None:
    """Write every route as its own output folder (``route=<name>``) in one pass.

    Rows are clustered by route first so each task writes few files; a large
    route is split over several tasks.
    """
    (df.hint("rebalance", F.col(route_col)).write.mode(mode).partitionBy(route_col)
       .format(fmt).save(path))


def replace_table(df: DataFrame, table: str, path: str | None = None) -> None:
    """Create the table if needed and replace all its rows (Parquet)."""
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def append_table(df: DataFrame, table: str, path: str | None = None) -> None:
    """Append rows to a table, creating it if needed."""
    writer = df.write.mode("append").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def replace_folder_table(df: DataFrame, path: str) -> None:
    """Replace the Parquet dataset at ``path`` with ``df``'s rows."""
    df.write.mode("overwrite").parquet(path)


def read_folder_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
