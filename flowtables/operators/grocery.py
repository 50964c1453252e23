"""Grocery CSV lines carried as messages: parsing into typed rows.

A body is split at every comma (no quoting) into exactly 12 fields in
header order; empty fields become NULL, text is kept unchanged, and a body
with another field count, a malformed number or invalid UTF-8 is rejected.
A body equal to the header line is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtables.operators.feed import DECIMAL_NUMBER, WHOLE_NUMBER
from flowtables.operators.messages import decoded

GROCERY_TOPIC = "grocery-feed"

GROCERY_HEADER = ("Item_Identifier,Item_Weight,Item_Fat_Content,Item_Visibility,Item_Type,"
                  "Item_MRP,Outlet_Identifier,Outlet_Establishment_Yea,Outlet_Size,"
                  "Outlet_Location_Type,Outlet_Type,Item_Outlet_Sales")

GROCERY_FIELDS = [
    ("item_identifier", "string"), ("item_weight", "double"), ("item_fat_content", "string"),
    ("item_visibility", "double"), ("item_type", "string"), ("item_mrp", "double"),
    ("outlet_identifier", "string"), ("outlet_establishment_year", "int"),
    ("outlet_size", "string"), ("outlet_location_type", "string"), ("outlet_type", "string"),
    ("item_outlet_sales", "double"),
]

GROCERY_COLUMNS = ["message_id", "publish_time"] + [n for n, _ in GROCERY_FIELDS]


def parse_grocery(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed grocery rows and rejected messages (header bodies are neither)."""
    good, bad_utf8 = decoded(messages)
    body = good.where(F.col("body") != F.lit(GROCERY_HEADER))
    f = body.withColumn("__f", F.split("body", ",", -1))
    checks = [F.size("__f") == 12]
    for i, (_, t) in enumerate(GROCERY_FIELDS):
        v = F.get(F.col("__f"), i)
        if t == "double":
            checks.append((v == "") | v.rlike(DECIMAL_NUMBER))
        elif t == "int":
            checks.append((v == "") | (v.rlike(WHOLE_NUMBER) & v.try_cast("int").isNotNull()))
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    flagged = f.withColumn("__ok", F.coalesce(ok, F.lit(False)))
    rows = flagged.where("__ok").select(
        "message_id", "publish_time",
        *[(F.nullif(F.get(F.col("__f"), i), F.lit("")) if t == "string"
           else F.nullif(F.get(F.col("__f"), i), F.lit("")).try_cast(t)).alias(n)
          for i, (n, t) in enumerate(GROCERY_FIELDS)])
    cols = messages.columns
    rejects = flagged.where(~F.col("__ok")).select(*cols).unionByName(bad_utf8.select(*cols))
    return rows, rejects
