"""Batch and streaming scans of the event tables, always with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstat import schemas

# Columns that give a row's place in its table: file, then row within the file.
ORDER_COLUMNS = ("source_file", "source_row")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "impressions")


def read_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ad_clicks")


def read_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "campaigns")


def read_messages(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """Records of one topic: ``impressions`` or ``clicks``."""
    name = {"impressions": "impression_messages", "clicks": "click_messages"}[topic]
    return read_table(spark, tables_dir, name)


def with_table_order(df: DataFrame) -> DataFrame:
    """Adds ``source_file`` and ``source_row``: the row's file and its index in that file.

    Together they give the order in which rows were appended (arrival order), without
    depending on how the scan is split into partitions.
    """
    return df.select(
        "*",
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.row_index").alias("source_row"),
    )


def read_ordered(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table with its arrival order columns."""
    return with_table_order(read_table(spark, tables_dir, name))


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files of one table, read as a stream in file order."""
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


EVENT_VIEWS = ("impressions", "ad_clicks", "campaigns", "impression_messages", "click_messages")


def register_views(spark: SparkSession, **frames: DataFrame) -> list[str]:
    """Registers each frame as a temporary view under its keyword name (batch or stream).

    Registering again replaces the view, so setup can run any number of times.
    """
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return sorted(frames)


def register_tables(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = EVENT_VIEWS) -> list[str]:
    """Registers the tables of ``tables_dir`` as temporary views named after them."""
    return register_views(spark, **{name: read_table(spark, tables_dir, name) for name in names})
