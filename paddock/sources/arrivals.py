"""Files that arrive in a folder: saved result pages, and rows for the race tables."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What a file's name contains, and the table that its rows go to; the first that fits counts.
ROUTES = (("result", "race_result"), ("info", "race_info"), ("pay", "race_pay"))


def short_name(path: Column) -> Column:
    """A file's name with the folder that holds it."""
    return F.substring_index(path, "/", -2)


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)


def read_saved_pages(spark: SparkSession, folder: str, index: DataFrame, charset: str = "euc_jp") -> DataFrame:
    """The text of every saved page: ``url``, ``fetched_at`` and ``html``.

    ``index`` tells the ``url`` and ``fetched_at`` of each ``file_name``. Bytes
    that form no character in ``charset`` are dropped. Spark passes over files
    without bytes, so an indexed page that was not read is an empty text.
    """
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for contents in batches:
            yield pa.array((c.as_py().decode(charset, "ignore") for c in contents), pa.string())

    pages = _files(spark, folder).select(F.element_at(F.split("path", "/"), -1).alias("file_name"),
                                         F.arrow_udf(decode, "string")("content").alias("html"))
    return index.join(pages, "file_name", "left").select("url", "fetched_at", F.coalesce("html", F.lit("")).alias("html"))


def append_routed(spark: SparkSession, folder: str, tables: str) -> DataFrame:
    """Append each file of JSON lines to the table that its name implies; report ``file_name``, ``table_name`` and ``rows``.

    ``tables`` holds the stored tables, whose types the rows take. A file whose
    name implies none is rejected: its table is NULL and its rows are 0. Files
    without bytes are passed over. A line
    that is no JSON object stops the job before its table gets any row.
    """
    def table_of(name: Column) -> Column:
        return F.coalesce(*(F.when(name.contains(part), F.lit(table)) for part, table in ROUTES))

    lines = (spark.read.option("recursiveFileLookup", "true").text(folder)
             .select("value", short_name(F.col("_metadata.file_path")).alias("file_name")).where(F.trim("value") != ""))
    for _, table in ROUTES:
        schema = spark.read.parquet(f"{tables}/{table}").schema
        rows = lines.where(table_of(F.col("file_name")) == table)
        rows.select(F.from_json("value", schema, {"mode": "FAILFAST"}).alias("r")).select("r.*").write.mode("append").parquet(f"{tables}/{table}")
    counts = lines.groupBy("file_name").agg(F.count("*").alias("n"))
    files = _files(spark, folder).select(short_name(F.col("path")).alias("file_name"))
    table = table_of(F.col("file_name"))
    return files.join(counts, "file_name", "left").select(
        "file_name", table.alias("table_name"), F.when(table.isNotNull(), F.coalesce("n", F.lit(0))).otherwise(0).cast("bigint").alias("rows"))
