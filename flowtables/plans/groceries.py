"""Grocery records made ready for analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtables.operators.grocery import GROCERY_COLUMNS, GROCERY_TOPIC, parse_grocery
from flowtables.operators.messages import first_receipts
from flowtables.plans.messages import GROCERY_STREAM_LOAD_SQL, text_frame
from flowtables.session import new_run_folder
from flowtables.sinks.versions import add_version, read_version, write_folders

# One spelling for each fat label; the others are compared without white space and in lower case.
FAT_LABELS = {"Low Fat": ("lowfat", "lf"), "Regular": ("regular", "reg")}

CLEAN_COLUMNS = [*GROCERY_COLUMNS[:4], "weight_filled", *GROCERY_COLUMNS[4:]]

GROCERY_CLEAN_RECORDS_SQL = "WITH records AS (" + GROCERY_STREAM_LOAD_SQL + r"""),
means AS (SELECT item_identifier, avg(item_weight) AS mean FROM records GROUP BY item_identifier),
labelled AS (
  SELECT *, lower(regexp_replace(item_fat_content, '[\s\x{0B}\x{85}\p{Z}]+', '', 'g')) AS label
  FROM records LEFT JOIN means USING (item_identifier)
)
SELECT message_id, publish_time, item_identifier, coalesce(item_weight, mean) AS item_weight,
  item_weight IS NULL AND mean IS NOT NULL AS weight_filled,
  CASE WHEN label IN ('lowfat', 'lf') THEN 'Low Fat' WHEN label IN ('regular', 'reg') THEN 'Regular'
       ELSE item_fat_content END AS item_fat_content,
  item_visibility, item_type, item_mrp, outlet_identifier, outlet_establishment_year, outlet_size,
  outlet_location_type, outlet_type, item_outlet_sales
FROM labelled
"""


def clean_records(records: DataFrame) -> DataFrame:
    """``records`` with one spelling per fat label and missing item weights filled, marked by ``weight_filled``.

    A missing weight becomes the mean weight of the same item's other records.
    It stays null where no record has one, or the item is unknown.
    """
    means = (records.where("item_identifier is not null and item_weight is not null")
             .groupBy("item_identifier").agg(F.avg("item_weight").alias("__mean")))
    bare = F.lower(F.regexp_replace("item_fat_content", r"(?U)\s+", ""))
    label = F.col("item_fat_content")
    for spelling, variants in FAT_LABELS.items():
        label = F.when(bare.isin(*variants), F.lit(spelling)).otherwise(label)
    return records.join(means, "item_identifier", "left").withColumns({
        "weight_filled": F.col("item_weight").isNull() & F.col("__mean").isNotNull(),
        "item_weight": F.coalesce("item_weight", "__mean"), "item_fat_content": label}).drop("__mean")


def grocery_clean_records(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Cleaned grocery records; each run replaces the rows of ``table``, whose readers never see a half-written state."""
    table = table or new_run_folder(spark, "clean_groceries")
    messages = first_receipts(text_frame(spark, folder).where(F.col("topic") == GROCERY_TOPIC))
    records, _ = parse_grocery(messages)
    cleaned = clean_records(records).select(*CLEAN_COLUMNS)
    add_version(spark, table, write_folders(cleaned, table), [])
    return read_version(spark, table, cleaned.schema)
