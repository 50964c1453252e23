"""Catalog jobs: blocklist handling, per-brand profiles, routing and counts.

Each public job takes ``(spark, folder)`` where ``folder`` holds the
``products`` and ``brand_blocklist`` tables, and returns a DataFrame. The
``*_SQL`` constants state the same result as plain SQL over those tables;
the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtables.functions.text import normalize_space_lower, rstrip_space
from flowtables.operators import keyed
from flowtables.operators.neighbours import most_similar
from flowtables.operators.partitioning import spread
from flowtables.operators.records import route
from flowtables.operators.similarity import near_duplicate_clusters, token_sets
from flowtables.session import new_run_folder, use_utc
from flowtables.sinks.files import write_routes
from flowtables.sources import tables

# SQL fragment: blocklist lines with trailing Unicode white space removed.
BLOCKLIST_KEYS_CTE = r"""
keys AS (
  SELECT regexp_replace(brand_name, '[\s\x{0B}\x{85}\p{Z}]+$', '') AS brand_name
  FROM brand_blocklist
)"""

SURVIVORS_CTE = BLOCKLIST_KEYS_CTE + r""",
survivors AS (
  SELECT p.* FROM products p
  WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.brand_name = p.brand_name)
)"""


def blocklist_key_frame(blocklist: DataFrame) -> DataFrame:
    """The blocklist as lookup keys: one per line, trailing white space removed."""
    return blocklist.select(rstrip_space("brand_name").alias("brand_name"))


def surviving_products(products: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Products whose brand_name equals no blocklist key (NULL brands survive)."""
    return keyed.exclude_keys(products, blocklist_key_frame(blocklist), "brand_name")


# ---------------------------------------------------------------- blocklist

BLOCKLIST_KEYS_SQL = r"""
SELECT regexp_replace(brand_name, '[\s\x{0B}\x{85}\p{Z}]+$', '') AS brand_name
FROM brand_blocklist
"""


def blocklist_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Blocklist lines as keys, repeated lines kept."""
    return blocklist_key_frame(tables.brand_blocklist(spark, folder))


BLOCKLIST_EXCLUSION_SQL = "WITH" + SURVIVORS_CTE + "\nSELECT * FROM survivors"


def blocklist_exclusion(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog products whose brand is not on the blocklist, columns unchanged."""
    return surviving_products(tables.products(spark, folder),
                              tables.brand_blocklist(spark, folder))


BLOCKLIST_HITS_SQL = "WITH" + BLOCKLIST_KEYS_CTE + r""",
dk AS (SELECT DISTINCT brand_name FROM keys),
feed AS (
  SELECT string_split(regexp_replace(line, '\r$', ''), ',')[2] AS brand
  FROM catalog_feed WHERE line_no <> 1
)
SELECT dk.brand_name,
  CAST((SELECT count(*) FROM products p WHERE p.brand_name = dk.brand_name) AS BIGINT) AS products,
  CAST((SELECT count(*) FROM feed f WHERE f.brand = dk.brand_name) AS BIGINT) AS feed_lines
FROM dk
"""


def blocklist_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct blocklist key: products and feed data lines it removes.

    Both sides are reduced to the blocklisted brands with a broadcast semi
    join and counted with partial aggregation before joining the key list.
    """
    from flowtables.operators.feed import data_lines, split_fields

    keys = blocklist_key_frame(tables.brand_blocklist(spark, folder)).distinct()
    small = keyed.broadcast_if_small(keys)
    prod = (tables.products(spark, folder).select("brand_name")
            .join(small, "brand_name", "left_semi")
            .groupBy("brand_name").agg(F.count(F.lit(1)).alias("products")))
    feed = (split_fields(data_lines(tables.catalog_feed(spark, folder)))
            .select(F.get("fields", 1).alias("brand_name"))
            .join(small, "brand_name", "left_semi")
            .groupBy("brand_name").agg(F.count(F.lit(1)).alias("feed_lines")))
    return (keys.join(prod, "brand_name", "left").join(feed, "brand_name", "left")
            .select("brand_name",
                    F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
                    F.coalesce("feed_lines", F.lit(0)).cast("bigint").alias("feed_lines")))


# ---------------------------------------------------------------- per brand

BRAND_SEGMENT_COUNTS_SQL = "WITH" + SURVIVORS_CTE + r"""
SELECT brand_name,
  CAST(nullif(count_if(category_by_gender = 'Men'), 0) AS BIGINT) AS men_count,
  CAST(nullif(count_if(category_by_gender = 'Women'), 0) AS BIGINT) AS women_count
FROM survivors
WHERE category_by_gender IN ('Men', 'Women')
GROUP BY brand_name
"""


def segment_counts(products: DataFrame, blocklist: DataFrame, key: str = "brand_name",
                   segment: str = "category_by_gender",
                   values: dict[str, str] | None = None) -> DataFrame:
    """Per surviving key, the number of rows in each segment value (NULL for none).

    One scan, a broadcast anti join, and one partially aggregated shuffle.
    """
    values = values or {"men_count": "Men", "women_count": "Women"}
    survivors = surviving_products(products.select(key, segment), blocklist)
    return (survivors.where(F.col(segment).isin(list(values.values())))
            .groupBy(key)
            .agg(*[F.nullif(F.count_if(F.col(segment) == v), F.lit(0)).cast("bigint").alias(out)
                   for out, v in values.items()]))


def brand_segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand surviving the blocklist: Men and Women product counts."""
    use_utc(spark)
    return segment_counts(tables.products(spark, folder), tables.brand_blocklist(spark, folder))


BRAND_CATEGORY_PROFILE_SQL = "WITH" + SURVIVORS_CTE + r"""
SELECT brand_name,
  coalesce(list_sort(list(DISTINCT category) FILTER (WHERE category IS NOT NULL)), []) AS categories,
  coalesce(list_sort(list(DISTINCT individual_category) FILTER (WHERE individual_category IS NOT NULL)), [])
    AS individual_categories
FROM survivors GROUP BY brand_name
"""


def brand_category_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per surviving brand: its distinct categories and individual categories."""
    survivors = surviving_products(
        tables.products(spark, folder).select("brand_name", "category", "individual_category"),
        tables.brand_blocklist(spark, folder))
    return keyed.distinct_per_key(survivors, "brand_name", {
        "categories": "category", "individual_categories": "individual_category"})


BRAND_PRICE_SUMMARY_SQL = "WITH" + SURVIVORS_CTE + r"""
SELECT brand_name, CAST(count(*) AS BIGINT) AS products,
  min(original_price) AS min_price, max(original_price) AS max_price,
  avg(original_price) AS avg_price,
  avg(CASE WHEN discount_price IS NOT NULL THEN 1.0 ELSE 0.0 END) AS discounted_share
FROM survivors GROUP BY brand_name
"""


def brand_price_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per surviving brand: count, list-price range and mean, discounted share."""
    survivors = surviving_products(
        tables.products(spark, folder).select("brand_name", "original_price", "discount_price"),
        tables.brand_blocklist(spark, folder))
    return survivors.groupBy("brand_name").agg(
        F.count(F.lit(1)).alias("products"),
        F.min("original_price").alias("min_price"),
        F.max("original_price").alias("max_price"),
        F.avg("original_price").alias("avg_price"),
        F.avg(F.col("discount_price").isNotNull().cast("double")).alias("discounted_share"))


BRAND_PRODUCT_COUNTS_SQL = r"""
SELECT brand_name, CAST(count(*) AS BIGINT) AS product_count FROM products GROUP BY brand_name
"""


def brand_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of products per exact brand spelling, NULL included."""
    return keyed.count_per_key(tables.products(spark, folder).select("brand_name"),
                               "brand_name", "product_count")


BRAND_PRODUCT_IDS_SQL = r"""
SELECT brand_name, list_sort(list(product_id)) AS product_ids FROM products GROUP BY brand_name
"""


def brand_product_ids(spark: SparkSession, folder: str) -> DataFrame:
    """All product ids of each brand, ascending."""
    return keyed.group_values(tables.products(spark, folder).select("brand_name", "product_id"),
                              "brand_name", "product_id", "product_ids")


BRAND_SEGMENT_COGROUP_SQL = r"""
SELECT brand_name,
  coalesce(list_sort(list(product_id) FILTER (WHERE category_by_gender = 'Men')), []) AS men_ids,
  coalesce(list_sort(list(product_id) FILTER (WHERE category_by_gender = 'Women')), []) AS women_ids
FROM products WHERE category_by_gender IN ('Men', 'Women')
GROUP BY brand_name
"""


def brand_segment_cogroup(spark: SparkSession, folder: str) -> DataFrame:
    """Men's and women's product ids co-grouped per brand (one row per brand).

    Both inputs come from one scan: the co-group is a single aggregation with
    one list per tag, so there is one shuffle and no cross product.
    """
    p = (tables.products(spark, folder).select("brand_name", "category_by_gender", "product_id")
         .where(F.col("category_by_gender").isin("Men", "Women")))
    return keyed.cogroup_by_tag(p, "brand_name", "category_by_gender",
                                {"men_ids": "Men", "women_ids": "Women"}, "product_id")


CAPPED_REVIEW_TOTAL_SQL = r"""
SELECT CAST(least(coalesce(sum(reviews), 0), 500) AS BIGINT) AS review_total FROM products
"""


def capped_review_total(spark: SparkSession, folder: str, bound: int = 500) -> DataFrame:
    """Total reviews over the catalog, capped once at ``bound``."""
    return keyed.bounded_sum(tables.products(spark, folder).select("reviews"),
                             "reviews", bound, "review_total")


BRAND_NAME_VARIANTS_SQL = r"""
WITH n AS (
  SELECT lower(regexp_replace(regexp_replace(brand_name, '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'),
               '^ | $', '', 'g')) AS normal_name, brand_name
  FROM products WHERE brand_name IS NOT NULL
)
SELECT normal_name, list_sort(list(DISTINCT brand_name)) AS spellings,
       CAST(count(*) AS BIGINT) AS product_count
FROM n GROUP BY normal_name HAVING count(DISTINCT brand_name) >= 2
"""


def brand_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Normal forms (trimmed, spaces collapsed, lower-cased) with 2+ spellings."""
    p = tables.products(spark, folder).select("brand_name").where(F.col("brand_name").isNotNull())
    grouped = (p.groupBy(normalize_space_lower("brand_name").alias("normal_name"))
               .agg(F.sort_array(F.collect_set("brand_name")).alias("spellings"),
                    F.count(F.lit(1)).alias("product_count")))
    return grouped.where(F.size("spellings") >= 2)


CATEGORY_RATING_SUMMARY_SQL = r"""
SELECT category, category_by_gender,
  CAST(count(*) AS BIGINT) AS products,
  CAST(count(ratings) AS BIGINT) AS rated_products,
  CAST(sum(reviews) AS BIGINT) AS reviews,
  sum(ratings * reviews) FILTER (WHERE ratings IS NOT NULL)
    / nullif(sum(reviews) FILTER (WHERE ratings IS NOT NULL), 0) AS weighted_rating
FROM products GROUP BY category, category_by_gender
"""


def category_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Review-weighted mean rating and counts per category and gender segment."""
    p = tables.products(spark, folder).select("category", "category_by_gender", "ratings", "reviews")
    rated = F.col("ratings").isNotNull()
    return p.groupBy("category", "category_by_gender").agg(
        F.count(F.lit(1)).alias("products"),
        F.count("ratings").alias("rated_products"),
        F.sum("reviews").alias("reviews"),
        (F.sum(F.when(rated, F.col("ratings") * F.col("reviews")))
         / F.nullif(F.sum(F.when(rated, F.col("reviews"))), F.lit(0))).alias("weighted_rating"))


# ---------------------------------------------------------------- routing

def top_brand(products: DataFrame, blocklist: DataFrame | None = None) -> str:
    """The most frequent (surviving) brand, ties by name; a job parameter."""
    p = products.select("brand_name").where(F.col("brand_name").isNotNull())
    if blocklist is not None:
        p = surviving_products(p, blocklist)
    row = (p.groupBy("brand_name").count()
           .orderBy(F.desc("count"), F.asc("brand_name")).first())
    return row["brand_name"] if row else ""


def route_products(products: DataFrame, brand: str, prefix: str = "Women") -> DataFrame:
    """Route each product to 'brand' or 'default', and also to 'women'."""
    routed = route(products, {"brand": F.col("brand_name") == F.lit(brand)}, "default",
                   {"women": F.col("category_by_gender").startswith(F.lit(prefix))})
    return routed.select("route", "product_id")


CATALOG_ROUTES_SQL = r"""
WITH b AS (
  SELECT brand_name FROM products WHERE brand_name IS NOT NULL
  GROUP BY brand_name ORDER BY count(*) DESC, brand_name LIMIT 1
)
SELECT CASE WHEN p.brand_name = (SELECT brand_name FROM b) THEN 'brand' ELSE 'default' END AS route,
       product_id FROM products p
UNION ALL
SELECT 'women' AS route, product_id FROM products WHERE starts_with(category_by_gender, 'Women')
"""


def catalog_routes(spark: SparkSession, folder: str, brand: str | None = None,
                   prefix: str = "Women", output: str | None = None) -> DataFrame:
    """Route products to brand/default/women and deliver one output per route.

    The routed rows are written once, partitioned by route (one folder per
    output), and the written outputs are read back as the result.
    """
    p = tables.products(spark, folder).select("brand_name", "category_by_gender", "product_id")
    brand = brand if brand is not None else top_brand(p)
    out = output or new_run_folder(spark, "catalog_routes")
    routed = route_products(p, brand, prefix)
    write_routes(routed, out, fmt="parquet")
    return spark.read.schema(routed.schema).parquet(out).select(F.col("route").cast("string"), "product_id")


def near_duplicate_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose descriptions are near copies (Jaccard >= 0.8 of word
    sets), clustered through chains of near copies."""
    p = tables.products(spark, folder).select("product_id", "description")
    return near_duplicate_clusters(p, "product_id", "description")


def similar_products(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For each product up to ``k`` others with the most similar descriptions, by their distinct words."""
    words = token_sets(tables.products(spark, folder), "product_id", "description")
    return most_similar(spread(words), "id", "tokens", k).withColumnRenamed("id", "product_id")


BRAND_DISCOUNT_DEPTH_SQL = "WITH" + SURVIVORS_CTE + r"""
SELECT brand_name, CAST(count(*) AS BIGINT) AS products,
  CAST(count(discount_price) AS BIGINT) AS discounted,
  avg(1 - discount_price / nullif(original_price, 0)) AS mean_discount_share,
  max(1 - discount_price / nullif(original_price, 0)) AS max_discount_share
FROM survivors GROUP BY brand_name
"""


def brand_discount_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Per surviving brand: products, discounted products, and the mean and
    largest discount share (1 - discount price / list price) among them."""
    survivors = surviving_products(
        tables.products(spark, folder).select("brand_name", "original_price", "discount_price"),
        tables.brand_blocklist(spark, folder))
    share = F.lit(1.0) - F.try_divide(F.col("discount_price"), F.col("original_price"))
    return survivors.groupBy("brand_name").agg(
        F.count(F.lit(1)).alias("products"), F.count("discount_price").alias("discounted"),
        F.avg(share).alias("mean_discount_share"), F.max(share).alias("max_discount_share"))
