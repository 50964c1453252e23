"""Catalog feed jobs: reading delivered CSV lines, validating, typing,
routing, loading and merging them into the catalog.

Jobs take ``(spark, folder)``; ``folder`` holds ``catalog_feed`` (raw lines
of delivered files), ``products`` and ``brand_blocklist``. Jobs that must
deliver outputs write them under a fresh folder of the shared scratch root
and return the written result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtables.functions.text import strip_one_cr
from flowtables.operators import feed as fo
from flowtables.operators import keyed
from flowtables.operators.partitioning import with_computed
from flowtables.operators.records import route
from flowtables.plans.catalog import BLOCKLIST_KEYS_CTE, blocklist_key_frame
from flowtables.session import new_run_folder
from flowtables.sinks.files import replace_folder_table, write_routes
from flowtables.sources import tables
from flowtables.sources.tables import PRODUCT_COLUMNS

# SQL fragments shared by the reference queries below.
DATA_LINES_CTE = r"""
data_lines AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line
  FROM catalog_feed WHERE line_no <> 1
)"""

CSV_RECORDS_CTE = DATA_LINES_CTE + r""",
parsed AS (
  SELECT file_name, line_no, line,
    list_transform(
      regexp_extract_all(',' || line, ',("(?:[^"]|"")*"[^,]*|"(?:[^"]|"")*$|[^,]*)', 1),
      lambda f: CASE WHEN starts_with(f, '"')
                THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)"?([^,]*)$', 1), '""', '"')
                     || regexp_extract(f, '^"((?:[^"]|"")*)"?([^,]*)$', 2)
                ELSE f END) AS f
  FROM data_lines
),
checked AS (
  SELECT *, coalesce(len(f) = 11
    AND regexp_matches(f[1], '^[+-]?[0-9]+$') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND regexp_matches(f[8], '^[+-]?[0-9]+$') AND TRY_CAST(f[8] AS BIGINT) IS NOT NULL
    AND regexp_matches(f[11], '^[+-]?[0-9]+$') AND TRY_CAST(f[11] AS BIGINT) IS NOT NULL
    AND (f[7] = '' OR (regexp_matches(f[7], '^[+-]?[0-9]+$') AND TRY_CAST(f[7] AS BIGINT) IS NOT NULL))
    AND (f[10] = '' OR regexp_matches(f[10], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')),
    false) AS ok
  FROM parsed
),
records AS (
  SELECT file_name, line_no,
    CAST(f[1] AS BIGINT) AS product_id, nullif(f[2], '') AS brand_name,
    nullif(f[3], '') AS category, nullif(f[4], '') AS individual_category,
    nullif(f[5], '') AS category_by_gender, nullif(f[6], '') AS description,
    CAST(nullif(f[7], '') AS BIGINT) AS discount_price, CAST(f[8] AS BIGINT) AS original_price,
    nullif(f[9], '') AS discount_offer, CAST(nullif(f[10], '') AS DOUBLE) AS ratings,
    CAST(f[11] AS BIGINT) AS reviews
  FROM checked WHERE ok
)"""


def feed_line_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines of the stored feed: header lines dropped, one CR removed."""
    return fo.data_lines(tables.catalog_feed(spark, folder))


def feed_records(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return fo.csv_records(feed_line_frame(spark, folder))


FEED_DATA_LINES_SQL = "WITH" + DATA_LINES_CTE + "\nSELECT * FROM data_lines"


def feed_data_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines without each file's header line; nothing else changed."""
    return feed_line_frame(spark, folder)


FEED_SPLIT_FIELDS_SQL = "WITH" + DATA_LINES_CTE + r"""
SELECT file_name, line_no, string_split(line, ',') AS fields FROM data_lines
"""


def feed_split_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines as positional records split at every comma, quotes ignored."""
    return fo.split_fields(feed_line_frame(spark, folder)).select("file_name", "line_no", "fields")


FEED_FIELD_VALIDATION_SQL = "WITH" + DATA_LINES_CTE + r"""
SELECT file_name, line_no, line, CAST(len(string_split(line, ',')) AS INTEGER) AS field_count,
       len(string_split(line, ',')) = 11 AS valid
FROM data_lines
"""


def field_validation(lines: DataFrame, n: int = 11) -> DataFrame:
    """Field count of each line and whether it is exactly ``n``."""
    counted = lines.withColumn("field_count", fo.field_count("line"))
    return counted.withColumn("valid", F.col("field_count") == F.lit(n))


def feed_field_validation(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Valid lines go to a correct-data output, others unchanged to error-data."""
    checked = field_validation(feed_line_frame(spark, folder))
    out = output or new_run_folder(spark, "feed_field_validation")
    routed = checked.select(
        F.when(F.col("valid"), F.lit("correct-data")).otherwise(F.lit("error-data")).alias("route"),
        "file_name", "line_no", "line", "field_count", "valid")
    write_routes(routed, out, fmt="parquet")
    return spark.read.schema(routed.schema).parquet(out).select(
        "file_name", "line_no", "line", "field_count", "valid")


FEED_CSV_RECORDS_SQL = "WITH" + CSV_RECORDS_CTE + "\nSELECT * FROM records"


def feed_csv_records(spark: SparkSession, folder: str, rejects: str | None = None) -> DataFrame:
    """Typed feed records; rejected lines are set aside with file and line number."""
    accepted, rejected = feed_records(spark, folder)
    out = rejects or new_run_folder(spark, "feed_csv_rejects")
    rejected.write.mode("errorifexists").parquet(out)
    return accepted


FEED_FILE_SUMMARY_SQL = "WITH" + CSV_RECORDS_CTE + r""",
raw AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line,
         ends_with(line, chr(13)) AS cr FROM catalog_feed
),
valid AS (SELECT file_name, line_no FROM checked WHERE ok),
rep AS (
  SELECT file_name, sum(n - 1) AS repeated FROM (
    SELECT file_name, line, count(*) AS n FROM raw WHERE line_no <> 1 AND line <> ''
    GROUP BY file_name, line) GROUP BY file_name
)
SELECT r.file_name,
  coalesce(bool_or(r.line_no = 1 AND regexp_replace(r.line, '^\x{FEFF}', '') = '""" + fo.FEED_HEADER + r"""'), false)
    AS header_ok,
  CAST(count(*) FILTER (WHERE r.line_no <> 1) AS BIGINT) AS data_lines,
  CAST(count(*) FILTER (WHERE r.line_no <> 1 AND r.line = '') AS BIGINT) AS blank_lines,
  CAST(count(v.line_no) AS BIGINT) AS valid_lines,
  CAST(coalesce(any_value(rep.repeated), 0) AS BIGINT) AS repeated_lines,
  bool_and(r.cr) AS crlf
FROM raw r
LEFT JOIN valid v ON v.file_name = r.file_name AND v.line_no = r.line_no
LEFT JOIN rep ON rep.file_name = r.file_name
GROUP BY r.file_name
"""


def feed_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: header check, line counts by outcome, CRLF endings.

    Lines are first reduced to distinct (file, line) pairs with their
    multiplicity, so CSV validation runs once per distinct line and repeats
    are counted without comparing lines pairwise.
    """
    raw = tables.catalog_feed(spark, folder)
    stripped = raw.select(
        "file_name", (F.col("line_no") == 1).alias("is_header"),
        strip_one_cr("line").alias("line"),
        F.col("line").endswith("\r").alias("cr"))
    distinct = stripped.groupBy("file_name", "is_header", "line").agg(
        F.count(F.lit(1)).alias("n"), F.bool_and("cr").alias("all_cr"))
    data = ~F.col("is_header")
    header_ok = F.col("is_header") & (
        F.regexp_replace("line", r"^\x{FEFF}", "") == F.lit(fo.FEED_HEADER))
    valid = fo.record_is_valid(F.col("line"))
    return distinct.groupBy("file_name").agg(
        F.coalesce(F.bool_or(header_ok), F.lit(False)).alias("header_ok"),
        F.coalesce(F.sum(F.when(data, F.col("n"))), F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce(F.sum(F.when(data & (F.col("line") == ""), F.col("n"))), F.lit(0))
         .cast("bigint").alias("blank_lines"),
        F.coalesce(F.sum(F.when(data & valid, F.col("n"))), F.lit(0)).cast("bigint").alias("valid_lines"),
        F.coalesce(F.sum(F.when(data & (F.col("line") != ""), F.col("n") - 1)), F.lit(0))
         .cast("bigint").alias("repeated_lines"),
        F.bool_and("all_cr").alias("crlf"))


FEED_NEW_PRODUCTS_SQL = "WITH" + CSV_RECORDS_CTE + r""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY file_name DESC, line_no DESC) AS rn,
         count(*) OVER (PARTITION BY product_id) AS records_n
  FROM records
)
SELECT product_id, brand_name, category, individual_category, category_by_gender, original_price,
       CAST(records_n AS BIGINT) AS records
FROM ranked r WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = r.product_id)
"""


def feed_new_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products in the feed but not in the catalog, from their latest record."""
    accepted, _ = feed_records(spark, folder)
    cols = ["product_id", "brand_name", "category", "individual_category",
            "category_by_gender", "original_price"]
    latest = fo.latest_record_per_product(accepted, cols)
    known = tables.products(spark, folder).select("product_id")
    return latest.join(known, "product_id", "left_anti").select(*cols, "records")


FEED_PRICE_CHANGES_SQL = "WITH" + CSV_RECORDS_CTE + r""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY file_name DESC, line_no DESC) AS rn
  FROM records
)
SELECT p.product_id, p.original_price AS old_price, r.original_price AS new_price,
       100.0 * (r.original_price - p.original_price) / nullif(p.original_price, 0) AS change_pct,
       r.file_name, r.line_no
FROM ranked r JOIN products p ON p.product_id = r.product_id
WHERE r.rn = 1 AND r.original_price <> p.original_price
"""


def feed_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog products whose latest feed list price differs from the catalog."""
    accepted, _ = feed_records(spark, folder)
    latest = fo.latest_record_per_product(accepted, ["product_id", "original_price"])
    cat = tables.products(spark, folder).select("product_id", F.col("original_price").alias("old_price"))
    joined = latest.join(cat, "product_id").where(F.col("original_price") != F.col("old_price"))
    return joined.select(
        "product_id", "old_price", F.col("original_price").alias("new_price"),
        F.try_divide(F.lit(100.0) * (F.col("original_price") - F.col("old_price")),
                     F.col("old_price")).alias("change_pct"),
        "file_name", "line_no")


CATALOG_AND_FEED_UNION_SQL = "WITH" + CSV_RECORDS_CTE + r"""
SELECT 'catalog' AS source, * FROM products
UNION ALL
SELECT 'feed' AS source, product_id, brand_name, category, individual_category, category_by_gender,
       description, discount_price, original_price, discount_offer, ratings, reviews FROM records
"""


def catalog_and_feed_union(spark: SparkSession, folder: str) -> DataFrame:
    """Bag union of catalog rows and accepted feed records, tagged by source."""
    accepted, _ = feed_records(spark, folder)
    cat = tables.products(spark, folder).select(F.lit("catalog").alias("source"), *PRODUCT_COLUMNS)
    fd = accepted.select(F.lit("feed").alias("source"), *PRODUCT_COLUMNS)
    return keyed.union_all(cat, fd)


FEED_CATALOG_UPSERT_SQL = "WITH" + CSV_RECORDS_CTE + r""",
winners AS (
  SELECT * EXCLUDE (rn, file_name, line_no) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY file_name DESC, line_no DESC) AS rn
    FROM records) WHERE rn = 1
)
SELECT * FROM winners
UNION ALL
SELECT p.* FROM products p WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.product_id = p.product_id)
"""


def upsert_catalog(products: DataFrame, records: DataFrame) -> DataFrame:
    """The catalog with each product replaced by its latest feed record and
    new feed products added. One shuffle per side on product_id."""
    winners = fo.latest_record_per_product(records, PRODUCT_COLUMNS).select(*PRODUCT_COLUMNS)
    w = winners.select(*[F.col(c).alias(f"w_{c}") for c in PRODUCT_COLUMNS])
    joined = products.join(w, products["product_id"] == w["w_product_id"], "full")
    has_w = F.col("w_product_id").isNotNull()
    return joined.select(*[F.when(has_w, F.col(f"w_{c}")).otherwise(products[c]).alias(c)
                           for c in PRODUCT_COLUMNS])


def feed_catalog_upsert(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Merge valid feed records into the catalog, write it, quarantine rejects."""
    accepted, rejected = feed_records(spark, folder)
    merged = upsert_catalog(tables.products(spark, folder), accepted)
    out = output or new_run_folder(spark, "feed_catalog_upsert")
    replace_folder_table(merged, f"{out}/catalog")
    rejected.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/catalog")


FEED_RESEND_DETECTION_SQL = "WITH" + DATA_LINES_CTE + r""",
bodies AS (
  SELECT f.file_name, coalesce(string_agg(d.line, chr(10) ORDER BY d.line_no), '') AS body,
         count(d.line_no) AS n
  FROM (SELECT DISTINCT file_name FROM catalog_feed) f
  LEFT JOIN data_lines d ON d.file_name = f.file_name
  GROUP BY f.file_name
),
groups AS (SELECT *, min(file_name) OVER (PARTITION BY n, body) AS original FROM bodies)
SELECT file_name, original AS original_file_name FROM groups WHERE file_name <> original
"""


def resend_groups(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Files whose data-line sequence equals another file's, with the original.

    Each file gets a fingerprint (line count plus two independent sums of
    per-line hashes of (line_no, line)); files are grouped by fingerprint,
    and each candidate is then verified line by line against its group's
    least file name, so the result is exact without gathering any file body
    into one row.
    """
    h1 = F.xxhash64("line_no", "line").cast("decimal(20,0)")
    h2 = F.hash("line_no", "line").cast("bigint")
    prints = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2"))
    prints = files.join(prints, "file_name", "left").select(
        "file_name", F.coalesce("n", F.lit(0)).alias("n"),
        F.coalesce("h1", F.lit(0).cast("decimal(30,0)")).alias("h1"),
        F.coalesce("h2", F.lit(0)).alias("h2"))
    originals = prints.groupBy("n", "h1", "h2").agg(F.min("file_name").alias("original_file_name"))
    cand = (prints.join(originals, ["n", "h1", "h2"])
            .where(F.col("file_name") != F.col("original_file_name"))
            .select("file_name", "original_file_name", "n"))
    a = lines.select("file_name", "line_no", "line")
    b = lines.select(F.col("file_name").alias("original_file_name"), "line_no", F.col("line").alias("oline"))
    matched = (cand.join(a, "file_name", "left")
               .join(b, ["original_file_name", "line_no"], "left")
               .groupBy("file_name", "original_file_name", "n")
               .agg(F.count(F.when(F.col("line") == F.col("oline"), 1)).alias("same")))
    return matched.where(F.col("same") == F.col("n")).select("file_name", "original_file_name")


def feed_resend_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Feed files that re-deliver another file's exact data lines."""
    raw = tables.catalog_feed(spark, folder)
    files = raw.select("file_name").distinct()
    return resend_groups(fo.data_lines(raw), files)


ROUTED_FEED_EXPORT_SQL = "WITH" + BLOCKLIST_KEYS_CTE + "," + DATA_LINES_CTE + r""",
b AS (
  SELECT string_split(line, ',')[2] AS brand FROM data_lines d
  WHERE line <> '' AND NOT EXISTS (SELECT 1 FROM keys k WHERE k.brand_name = string_split(d.line, ',')[2])
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
),
kept AS (
  SELECT d.*, string_split(line, ',') AS f FROM data_lines d
  WHERE line <> '' AND NOT EXISTS (SELECT 1 FROM keys k WHERE k.brand_name = string_split(d.line, ',')[2])
)
SELECT CASE WHEN f[2] = (SELECT brand FROM b) THEN 'brand' ELSE 'other' END AS route,
       file_name, line_no, line FROM kept
UNION ALL
SELECT 'women', file_name, line_no, line FROM kept WHERE starts_with(f[5], 'Women')
"""


def top_feed_brand(lines: DataFrame, blocklist: DataFrame) -> str:
    """The most frequent surviving brand field among feed lines; a parameter."""
    b = fo.split_fields(lines).select(F.get("fields", 1).alias("brand_name"))
    b = keyed.exclude_keys(b.where(F.col("brand_name").isNotNull()),
                           blocklist_key_frame(blocklist), "brand_name")
    row = b.groupBy("brand_name").count().orderBy(F.desc("count"), F.asc("brand_name")).first()
    return row["brand_name"] if row else ""


def route_feed_lines(lines: DataFrame, blocklist: DataFrame, brand: str,
                     prefix: str = "Women") -> DataFrame:
    """Drop blank and blocklisted lines; route to 'brand' or 'other', plus 'women'."""
    f = fo.split_fields(lines.where(F.col("line") != ""))
    f = f.withColumn("__brand", F.get("fields", 1))
    kept = keyed.exclude_keys(f, blocklist_key_frame(blocklist), "__brand", "brand_name")
    routed = route(kept, {"brand": F.col("__brand") == F.lit(brand)}, "other",
                   {"women": F.get("fields", 4).startswith(F.lit(prefix))})
    return routed.select("route", "file_name", "line_no", "line")


def routed_feed_export(spark: SparkSession, folder: str, brand: str | None = None,
                       prefix: str = "Women", output: str | None = None) -> DataFrame:
    """Write one text folder per route (brand, other, women), one line per row."""
    lines = feed_line_frame(spark, folder).where(F.col("line") != "")
    blocklist = tables.brand_blocklist(spark, folder)
    brand = brand if brand is not None else top_feed_brand(lines, blocklist)
    routed = route_feed_lines(lines, blocklist, brand, prefix)
    out = output or new_run_folder(spark, "routed_feed_export")
    # The text folders are the deliverable; a Parquet copy keeps the keys.
    write_routes(routed.select("route", "line"), f"{out}/text", fmt="text")
    write_routes(routed, f"{out}/rows", fmt="parquet")
    return spark.read.schema(routed.schema).parquet(f"{out}/rows").select(
        F.col("route").cast("string"), "file_name", "line_no", "line")


BRAND_TABLE_LOAD_SQL = "WITH" + BLOCKLIST_KEYS_CTE + "," + DATA_LINES_CTE + r""",
b AS (
  SELECT string_split(line, ',')[2] AS brand FROM data_lines d
  WHERE line <> '' AND NOT EXISTS (SELECT 1 FROM keys k WHERE k.brand_name = string_split(d.line, ',')[2])
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
),
kept AS (
  SELECT string_split(line, ',') AS f FROM data_lines d
  WHERE line <> '' AND string_split(line, ',')[2] = (SELECT brand FROM b)
    AND NOT EXISTS (SELECT 1 FROM keys k WHERE k.brand_name = (SELECT brand FROM b))
)
SELECT
  CASE WHEN regexp_matches(f[1], '^[+-]?[0-9]+$') THEN TRY_CAST(f[1] AS BIGINT) END AS product_id,
  nullif(f[2], '') AS brand_name, nullif(f[3], '') AS category, nullif(f[4], '') AS individual_category,
  nullif(f[5], '') AS category_by_gender, nullif(f[6], '') AS description,
  CASE WHEN regexp_matches(f[7], '^[+-]?[0-9]+$') THEN TRY_CAST(f[7] AS BIGINT) END AS discount_price,
  CASE WHEN regexp_matches(f[8], '^[+-]?[0-9]+$') THEN TRY_CAST(f[8] AS BIGINT) END AS original_price,
  nullif(f[9], '') AS discount_offer,
  CASE WHEN regexp_matches(f[10], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
       THEN TRY_CAST(f[10] AS DOUBLE) END AS ratings,
  CASE WHEN regexp_matches(f[11], '^[+-]?[0-9]+$') THEN TRY_CAST(f[11] AS BIGINT) END AS reviews
FROM kept
"""


def brand_rows(lines: DataFrame, blocklist: DataFrame, brand: str) -> DataFrame:
    """Typed rows of the feed lines of one brand, unless the brand is blocklisted."""
    f = fo.split_fields(lines.where(F.col("line") != ""))
    f = f.where(F.get("fields", 1) == F.lit(brand))
    f = keyed.exclude_keys(f.withColumn("__brand", F.get("fields", 1)),
                           blocklist_key_frame(blocklist), "__brand", "brand_name")
    return f.select(*fo.lenient_typed_fields(F.col("fields")))


def brand_table_load(spark: SparkSession, folder: str, brand: str | None = None,
                     table_path: str | None = None) -> DataFrame:
    """Replace a typed product table with one surviving brand's feed lines.

    The table is created if missing and all its rows are replaced on every
    run, so running twice leaves the same rows.
    """
    lines = feed_line_frame(spark, folder)
    blocklist = tables.brand_blocklist(spark, folder)
    brand = brand if brand is not None else top_feed_brand(lines.where(F.col("line") != ""), blocklist)
    path = table_path or new_run_folder(spark, "brand_table")
    replace_folder_table(brand_rows(lines, blocklist, brand), path)
    return spark.read.parquet(path)


FEED_REJECTS_BY_REASON_SQL = "WITH" + CSV_RECORDS_CTE + r"""
SELECT file_name, reason, CAST(count(*) AS BIGINT) AS lines FROM (
  SELECT file_name,
    CASE WHEN line = '' THEN 'blank'
         WHEN len(f) <> 11 THEN 'field_count'
         WHEN NOT coalesce(regexp_matches(f[1], '^[+-]?[0-9]+$') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL, false)
           THEN 'product_id'
         WHEN NOT coalesce(regexp_matches(f[8], '^[+-]?[0-9]+$') AND TRY_CAST(f[8] AS BIGINT) IS NOT NULL, false)
           THEN 'original_price'
         WHEN NOT coalesce(regexp_matches(f[11], '^[+-]?[0-9]+$') AND TRY_CAST(f[11] AS BIGINT) IS NOT NULL, false)
           THEN 'reviews'
         WHEN NOT (f[7] = '' OR coalesce(regexp_matches(f[7], '^[+-]?[0-9]+$')
                                         AND TRY_CAST(f[7] AS BIGINT) IS NOT NULL, false))
           THEN 'discount_price'
         WHEN NOT (f[10] = '' OR regexp_matches(f[10], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))
           THEN 'ratings'
    END AS reason
  FROM parsed)
WHERE reason IS NOT NULL GROUP BY file_name, reason
"""


def feed_rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file and reject reason, the number of rejected data lines,
    so a vendor can be told what to fix."""
    lines = with_computed(feed_line_frame(spark, folder), fo.csv_fields(F.col("line")), "__f")
    reasons = lines.select("file_name", fo.reject_reason(F.col("__f"), F.col("line")).alias("reason"))
    return (reasons.where(F.col("reason").isNotNull())
            .groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("lines")))
