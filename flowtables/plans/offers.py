"""Comparing what several vendors ask for the same product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtables.operators import feed as fo
from flowtables.plans.feed import CSV_RECORDS_CTE, FEED_RESEND_DETECTION_SQL, feed_line_frame, feed_resend_detection

VENDOR_FOLDER = "(?:^|/)(vendor_[^/]*)/"

VENDOR_OFFER_COMPARISON_SQL = "WITH" + CSV_RECORDS_CTE + ", resent AS (" + FEED_RESEND_DETECTION_SQL + f"""),
offers AS (
  SELECT product_id, regexp_extract(file_name, '{VENDOR_FOLDER}', 1) AS vendor, coalesce(discount_price, original_price) AS price
  FROM records
  WHERE file_name NOT IN (SELECT file_name FROM resent) AND vendor <> ''
  QUALIFY row_number() OVER (PARTITION BY product_id, vendor ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT product_id, count(*) AS vendors, arg_min(vendor, (price, vendor)) AS best_vendor,
       min(price) AS lowest_price, max(price) AS highest_price
FROM offers GROUP BY product_id HAVING count(*) >= 2
"""


def current_offers(records: DataFrame) -> DataFrame:
    """``(product_id, vendor, price)``: each vendor's latest price of a product, after discount.

    The vendor is the folder ``vendor_...`` of the delivered file; records of
    files outside such a folder are nobody's offer.
    """
    offers = records.select("product_id", F.regexp_extract("file_name", VENDOR_FOLDER, 1).alias("vendor"),
                            F.struct("file_name", "line_no").alias("place"),
                            F.coalesce("discount_price", "original_price").alias("price"))
    return offers.where("vendor <> ''").groupBy("product_id", "vendor").agg(F.max_by("price", "place").alias("price"))


def vendor_offer_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Products that two or more vendors offer, with the cheapest vendor and the range of prices.

    Files that repeat another one are left out, as they would make an old
    price look like a new one.
    """
    lines = feed_line_frame(spark, folder).join(feed_resend_detection(spark, folder), "file_name", "left_anti")
    records, _ = fo.csv_records(lines)
    compared = current_offers(records).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("vendors"), F.min(F.struct("price", "vendor")).alias("best"),
        F.max("price").alias("highest_price"))
    return compared.where("vendors >= 2").select(
        "product_id", "vendors", F.col("best.vendor").alias("best_vendor"), F.col("best.price").alias("lowest_price"),
        "highest_price")
