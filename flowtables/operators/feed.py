"""Catalog feed operators: data lines, naive splits, CSV records and typing.

A feed is a set of delivered CSV files held as rows of
``(file_name, line_no, line)``. All parsing is done with Spark SQL string
and higher-order functions, so it stays in the JVM and scales with the
number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtables.functions.text import strip_one_cr
from flowtables.operators.partitioning import with_computed

FEED_HEADER = ("Product_id,BrandName,Category,Individual_category,category_by_Gender,"
               "Description,DiscountPrice (in Rs),OriginalPrice (in Rs),DiscountOffer,"
               "Ratings,Reviews")

# Feed columns in header order with their types.
FEED_FIELDS = [
    ("product_id", "bigint"), ("brand_name", "string"), ("category", "string"),
    ("individual_category", "string"), ("category_by_gender", "string"),
    ("description", "string"), ("discount_price", "bigint"), ("original_price", "bigint"),
    ("discount_offer", "string"), ("ratings", "double"), ("reviews", "bigint"),
]

WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# One CSV field after a separator: a quoted field (doubled quotes inside,
# anything up to the next comma after the closing quote), a quoted field left
# open to the end of the line, or a plain field in which quotes are literal.
# Quoted text is never given back (*+), so fields of any length can be read.
_CSV_FIELD = r',("(?:[^"]|"")*+"[^,]*|"(?:[^"]|"")*+$|[^,]*)'


def data_lines(lines: DataFrame) -> DataFrame:
    """Every line except each file's line 1, with one trailing CR removed."""
    return (lines.where(F.col("line_no") != 1)
            .select("file_name", "line_no", strip_one_cr("line").alias("line")))


def with_sections(lines: DataFrame, header: str = FEED_HEADER, run: int = 1_000_000) -> DataFrame:
    """Number the lines of joined files within the file that each came from.

    A line that equals ``header``, but for a byte-order mark before and a
    carriage return after it, starts a section. Added are ``is_header``,
    ``section`` (headers up to the line, 0 before the first) and
    ``section_line`` (1 for the header; before the first one ``line_no``).
    Lines are numbered in runs of ``run`` lines, each going on from the headers
    before it, so a file of any length is shared among tasks.
    """
    is_header = F.regexp_replace(strip_one_cr("line"), r"^\x{FEFF}", "") == header
    marked = lines.withColumns({"is_header": is_header, "__run": F.floor(F.col("line_no") / run)})
    runs = marked.groupBy("file_name", "__run").agg(
        F.count_if("is_header").alias("n"), F.max(F.when(F.col("is_header"), F.col("line_no"))).alias("last"))
    earlier = Window.partitionBy("file_name").orderBy("__run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("file_name", "__run", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__n"),
                       F.max("last").over(earlier).alias("__last"))
    upto = (Window.partitionBy("file_name", "__run").orderBy("line_no")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    start = F.max(F.when(F.col("is_header"), F.col("line_no"))).over(upto)
    inside = marked.withColumns({"section": F.count_if("is_header").over(upto), "__start": start})
    return (inside.join(runs, ["file_name", "__run"])
            .withColumns({"section": F.col("section") + F.col("__n"),
                          "section_line": F.col("line_no") - F.coalesce("__start", "__last", F.lit(1)) + 1})
            .drop("__run", "__n", "__last", "__start"))


def split_fields(lines: DataFrame, col: str = "line", sep: str = ",") -> DataFrame:
    """Add ``fields``: the line split at every separator, quotes ignored.

    Empty pieces are kept: n separators give n+1 fields.
    """
    import re
    return lines.withColumn("fields", F.split(F.col(col), re.escape(sep), -1))


def field_count(col: str = "line") -> Column:
    return F.size(F.split(F.col(col), ",", -1))


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line: comma separated, double-quote quoting."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)

    def unquote(f: Column) -> Column:
        inner = F.regexp_extract(f, r'^"((?:[^"]|"")*+)"?([^,]*)$', 1)
        rest = F.regexp_extract(f, r'^"((?:[^"]|"")*+)"?([^,]*)$', 2)
        quoted = F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)
        return F.when(f.startswith('"'), quoted).otherwise(f)

    return F.transform(raw, unquote)


def _is_whole(c: Column) -> Column:
    return c.rlike(WHOLE_NUMBER)


def _is_decimal(c: Column) -> Column:
    return c.rlike(DECIMAL_NUMBER)


def _typed(c: Column, typ: str) -> Column:
    """Empty -> NULL; numbers cast only when well-formed, else NULL."""
    if typ == "string":
        return F.nullif(c, F.lit(""))
    check = _is_whole(c) if typ == "bigint" else _is_decimal(c)
    return F.when(check, c.try_cast(typ))


def csv_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split data lines into typed feed records and rejected raw lines.

    A record has exactly 11 CSV fields, whole-number product_id,
    original_price and reviews, and empty-or-numeric discount_price and
    ratings. Empty text fields become NULL; text is not trimmed.
    Returns ``(accepted, rejected)``; rejected keeps file_name, line_no, line.
    """
    parsed = with_computed(lines, csv_fields(F.col("line")), "__f")
    ok = _record_ok(F.col("__f"))
    flagged = parsed.withColumn("__ok", F.coalesce(ok, F.lit(False)))
    accepted = flagged.where("__ok").select(
        "file_name", "line_no",
        *[_typed(F.get(F.col("__f"), i), t).alias(n) for i, (n, t) in enumerate(FEED_FIELDS)])
    rejected = flagged.where(~F.col("__ok")).select("file_name", "line_no", "line")
    return accepted, rejected


def record_is_valid(line: Column) -> Column:
    """True when the line parses into an acceptable feed record."""
    return F.coalesce(_record_ok(csv_fields(line)), F.lit(False))


def _record_ok(fields: Column) -> Column:
    def fld(i: int) -> Column:
        return F.get(fields, i)

    def empty_or_num(i: int, whole: bool) -> Column:
        check = _is_whole(fld(i)) if whole else _is_decimal(fld(i))
        return (fld(i) == "") | check

    return ((F.size(fields) == 11)
            & _is_whole(fld(0)) & _is_whole(fld(7)) & _is_whole(fld(10))
            & empty_or_num(6, True) & empty_or_num(9, False)
            & fld(0).try_cast("bigint").isNotNull()
            & fld(7).try_cast("bigint").isNotNull()
            & fld(10).try_cast("bigint").isNotNull()
            & ((fld(6) == "") | fld(6).try_cast("bigint").isNotNull()))


def lenient_typed_fields(fields: Column) -> list[Column]:
    """The 11 feed columns from positional fields; bad or missing -> NULL."""
    return [_typed(F.get(fields, i), t).alias(n) for i, (n, t) in enumerate(FEED_FIELDS)]


def latest_record_per_product(records: DataFrame, cols: list[str]) -> DataFrame:
    """Per product_id, the record with the greatest (file_name, line_no), and
    the number of records. One partially aggregated shuffle on product_id."""
    packed = F.struct("file_name", "line_no", F.struct(*cols).alias("r"))
    agg = records.groupBy("product_id").agg(F.max(packed).alias("__w"),
                                            F.count(F.lit(1)).alias("records"))
    return agg.select("product_id", F.col("__w.file_name").alias("file_name"),
                      F.col("__w.line_no").alias("line_no"),
                      *[F.col("__w.r")[c].alias(c) for c in cols if c != "product_id"],
                      "records")


def reject_reason(fields: Column, line: Column) -> Column:
    """Why a data line is not an acceptable feed record (NULL when it is).

    Checked in order: 'blank', 'field_count' (not 11 CSV fields), then the
    whole numbers 'product_id', 'original_price', 'reviews', then
    'discount_price' and 'ratings' (empty or a number).
    """
    def fld(i: int) -> Column:
        return F.get(fields, i)

    def whole(i: int) -> Column:
        return F.coalesce(_is_whole(fld(i)) & fld(i).try_cast("bigint").isNotNull(), F.lit(False))

    return (F.when(line == "", F.lit("blank"))
            .when(F.size(fields) != 11, F.lit("field_count"))
            .when(~whole(0), F.lit("product_id"))
            .when(~whole(7), F.lit("original_price"))
            .when(~whole(10), F.lit("reviews"))
            .when(~((fld(6) == "") | whole(6)), F.lit("discount_price"))
            .when(~F.coalesce((fld(9) == "") | _is_decimal(fld(9)), F.lit(False)), F.lit("ratings")))
