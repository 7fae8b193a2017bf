"""Landed API result pages as issue rows that remember where and when they were found.

A landed page is a row with its ``page_kind``, ``query``, ``date_window``,
``page`` and ``fetched_at``, and the response as JSON text in ``document``.
Search pages hold their issues under ``items``; repository pages are bare arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from issuelab.sources.tables import PAGE_ITEM

LANDED_PAGE = T.StructType([
    T.StructField("page_kind", T.StringType()), T.StructField("query", T.StringType()),
    T.StructField("date_window", T.StringType()), T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("document", T.StringType()),
])
PAGE_COLUMNS = ["page_kind", "query", "date_window", "page", "fetched_at"]


def write_pages(pages: DataFrame, path: str) -> None:
    """Write landed pages as new JSON-lines files."""
    (pages.select(*LANDED_PAGE.fieldNames()).write.mode("errorifexists")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed pages with ``reject_reason``: null, 'invalid_json' or 'no_issues' where the issues are not in their place."""
    pages = spark.read.schema(LANDED_PAGE).json(path)
    place = F.when(F.col("page_kind") == "search", F.try_variant_get("_v", "$.items", "variant")).otherwise(F.col("_v"))
    reason = (F.when(F.col("_v").isNull(), "invalid_json")
              .when(~F.coalesce(F.schema_of_variant(place).startswith("ARRAY"), F.lit(False)), "no_issues"))
    return pages.withColumn("_v", F.try_parse_json("document")).withColumn("reject_reason", reason).drop("_v")


def issue_rows(pages: DataFrame) -> DataFrame:
    """One row per issue on each readable page, with its ``position`` there and a ``fetch_id`` of its own.

    The columns are those that labelling and collecting a corpus read.
    """
    search = F.from_json("document", T.StructType([T.StructField("items", T.ArrayType(PAGE_ITEM))]))["items"]
    items = F.when(F.col("page_kind") == "search", search).otherwise(F.from_json("document", T.ArrayType(PAGE_ITEM)))
    rows = pages.where("reject_reason is null").select(*PAGE_COLUMNS, F.posexplode(items).alias("position", "item"))
    return rows.select(F.xxhash64(*PAGE_COLUMNS, "position").alias("fetch_id"), *PAGE_COLUMNS, "position", "item.*")
