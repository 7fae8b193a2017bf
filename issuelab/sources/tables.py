"""Table, archive, page and corpus I/O with declared schemas.

Everything is read with an explicit schema, so no job pays for schema
inference and a changed upstream file fails loudly instead of silently
changing types.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from issuelab import schemas
from issuelab.sources import storage


def table_path(location: str, name: str) -> str:
    """Where table ``name`` lives under ``location``: a Parquet file or folder."""
    return os.path.join(location, f"{name}.parquet")


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Load one stored table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(location, name))


def read_or_empty(spark: SparkSession, location: str, name: str, schema: T.StructType) -> DataFrame:
    """A stored table, or an empty one if none was written yet."""
    path = table_path(location, name)
    return spark.read.schema(schema).parquet(path) if storage.exists(spark, path) else spark.createDataFrame([], schema)


def read_event_archive(spark: SparkSession, location: str, start: str | None = None,
                       end: str | None = None, name: str = "archive_events") -> DataFrame:
    """Day shards of the public event archive for an inclusive ``day`` range.

    The filter is on the ``day`` shard column so it prunes partitions (or row
    groups) at the scan; rows stay as landed, copies included.
    """
    df = read_table(spark, location, name)
    if start is not None:
        df = df.where(F.col("day") >= F.lit(dt.date.fromisoformat(start)))
    if end is not None:
        df = df.where(F.col("day") <= F.lit(dt.date.fromisoformat(end)))
    return df


# One issue item of an API page, as returned by the search and repository endpoints.
PAGE_ITEM = T.StructType([
    T.StructField("number", T.LongType()), T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()), T.StructField("html_url", T.StringType()),
    T.StructField("repository_url", T.StringType()),
    T.StructField("labels", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
    T.StructField("pull_request", T.StructType([T.StructField("url", T.StringType())])),
    T.StructField("created_at", T.TimestampType()),
])


def read_issue_pages(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Issue rows from saved API pages, one row per item with its file and position.

    Search pages wrap their items in ``items``; repository pages are bare
    arrays.  ``seq`` orders items by file name, then position in the file.
    """
    if kind == "search":
        page = T.StructType([T.StructField("items", T.ArrayType(PAGE_ITEM))])
        raw = spark.read.schema(page).option("multiLine", True).json(path)
        items = raw.select(F.input_file_name().alias("file"), F.posexplode("items").alias("position", "item"))
    elif kind == "repo":
        raw = (spark.read.text(path, wholetext=True)
               .select(F.input_file_name().alias("file"),
                       F.from_json("value", T.ArrayType(PAGE_ITEM)).alias("items")))
        items = raw.select("file", F.posexplode("items").alias("position", "item"))
    else:
        raise ValueError(f"unknown page kind {kind!r}")
    return items.select("file", "position", "item.*", F.lit(kind).alias("page_kind"))


def read_corpus_csv(spark: SparkSession, path: str, schema: T.StructType = schemas.TAGGED_CORPUS) -> DataFrame:
    """A UTF-8 CSV corpus with a header and quoted multi-line bodies.

    The record separator is set to LF explicitly: left to detect it, the
    parser drops a NUL at the end of a record's last value.
    """
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("escape", '"').option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("lineSep", "\n").csv(path))


def write_corpus_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a new corpus, or append to one (``mode='append'``), as CSV with a header.

    White space is kept as is.  Existing files are never replaced.
    """
    if mode not in ("errorifexists", "append"):
        raise ValueError("mode must be 'errorifexists' or 'append'")
    (df.write.mode(mode).option("header", True).option("escape", '"').option("quoteAll", True).option("lineSep", "\n")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_stats_json(stats: DataFrame, path: str) -> None:
    """Write a one-row profile as one JSON document."""
    stats.coalesce(1).write.mode("errorifexists").json(path)


def write_snapshot(df: DataFrame, base: str, name: str, version: int) -> str:
    """Write a new snapshot version of a table and publish it last.

    The data goes to a fresh attempt folder; the ``_PUBLISHED`` marker,
    written after it, names the attempt.  A version that is already published
    is left alone, so a retried batch never writes twice, and nothing is
    ever overwritten or removed.
    """
    spark = df.sparkSession
    version_dir = os.path.join(base, name, f"v={version:012d}")
    marker = os.path.join(version_dir, "_PUBLISHED")
    if storage.exists(spark, marker):
        return os.path.join(version_dir, storage.read_text(spark, marker).strip())
    attempt = f"a={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(os.path.join(version_dir, attempt))
    storage.write_text(spark, marker, attempt)
    return os.path.join(version_dir, attempt)


def latest_snapshot(spark: SparkSession, base: str, name: str, schema: T.StructType | None = None,
                    before: int | None = None) -> DataFrame | None:
    """The highest published version of a snapshot table, below ``before`` if given, or None."""
    root = os.path.join(base, name)
    for version in reversed([d for d in storage.list_names(spark, root) if d.startswith("v=")]):
        if before is not None and int(version[2:]) >= before:
            continue
        marker = os.path.join(root, version, "_PUBLISHED")
        if storage.exists(spark, marker):
            path = os.path.join(root, version, storage.read_text(spark, marker).strip())
            return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    return None


def write_tables(tables: dict[str, DataFrame], base: str, version: int = 0) -> dict[str, DataFrame]:
    """Publish each table as ``version`` of its name and return the published ones."""
    return {name: df.sparkSession.read.schema(df.schema).parquet(write_snapshot(df, base, name, version))
            for name, df in tables.items()}


def seed_if_empty(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Reference rows when ``table`` is empty, else ``table`` unchanged.

    ``isEmpty`` stops at the first row, so the check costs one small read.
    """
    if table.isEmpty():
        return rows.select(*table.columns) if set(table.columns) <= set(rows.columns) else rows
    return table
