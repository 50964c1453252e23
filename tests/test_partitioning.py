"""Tasks keep their size when tables grow."""

from __future__ import annotations

from pyspark.sql import functions as F

from flowtables.operators.partitioning import TASK_ROWS, dealt_by


def test_large_tables_are_dealt_over_more_tasks_by_key(spark):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = spark.range(1000).select((F.col("id") % 500).alias("key"))
    assert dealt_by(df, "key", usual * TASK_ROWS) is df
    dealt = dealt_by(df, "key", 3 * usual * TASK_ROWS + 1)
    assert dealt.rdd.getNumPartitions() == 3 * usual + 1
    places = dealt.withColumn("task", F.spark_partition_id()).groupBy("key").agg(
        F.count_distinct("task").alias("tasks"), F.count(F.lit(1)).alias("rows"))
    assert {(r.tasks, r.rows) for r in places.collect()} == {(1, 2)}
