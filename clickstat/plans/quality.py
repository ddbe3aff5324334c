"""Data quality of the event tables: repeats, conflicting ids and late arrival."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstat.operators.arrival import behind_ms, with_prior_max
from clickstat.session import fresh_dir, use_utc
from clickstat.sources.tables import read_clicks, read_impressions, read_ordered

EVENT_TABLES = (("impressions", "impr_id"), ("ad_clicks", "click_id"))

# Watermark delays compared by ``watermark_delay_sensitivity``, in seconds.
SENSITIVITY_DELAYS_S = (0, 1, 5, 10, 30, 60, 300)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct rows, null ids and ids carried by several distinct rows, per event table.

    Distinct rows are found with a map-side combine, so a large group of copies shrinks
    before any shuffle; the second grouping is by id.
    """
    use_utc(spark)
    reports = []
    for name, id_col in EVENT_TABLES:
        df = read_impressions(spark, tables_dir) if name == "impressions" else read_clicks(spark, tables_dir)
        distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        per_id = distinct_rows.groupBy(id_col).agg(
            F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions")
        )
        reports.append(
            per_id.agg(
                F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
                F.coalesce(F.sum("versions"), F.lit(0)).cast("long").alias("distinct_rows"),
                F.coalesce(F.sum(F.when(F.col(id_col).isNull(), F.col("rows"))), F.lit(0)).cast("long").alias("null_ids"),
                F.count_if(F.col(id_col).isNotNull() & (F.col("versions") >= 2)).alias("conflicting_ids"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return _union(reports)


def event_dedup(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes both event tables with exact repeated rows removed; returns the impressions.

    Rows repeat when all columns are equal, nulls included. Tables land as Parquet in
    ``output_dir`` (by default a new folder below the session's checkpoint folder).
    """
    use_utc(spark)
    out = output_dir or fresh_dir(spark, "event_dedup")
    read_impressions(spark, tables_dir).distinct().write.mode("errorifexists").parquet(f"{out}/impressions")
    read_clicks(spark, tables_dir).distinct().write.mode("errorifexists").parquet(f"{out}/ad_clicks")
    return spark.read.parquet(f"{out}/impressions")


def _lateness(spark: SparkSession, tables_dir: str) -> list[tuple[str, DataFrame]]:
    frames = []
    for name, _ in EVENT_TABLES:
        ordered = read_ordered(spark, tables_dir, name).select("ts", "source_file", "source_row")
        frames.append((name, with_prior_max(ordered).withColumn("behind_ms", behind_ms())))
    return frames


def late_rows(spark: SparkSession, tables_dir: str, delay_ms: int = 5_000) -> DataFrame:
    """Rows whose time lies more than ``delay_ms`` below the largest earlier time of their table.

    These are the rows a continuous job with that watermark delay would drop.
    """
    use_utc(spark)
    reports = []
    for name, df in _lateness(spark, tables_dir):
        late = F.col("behind_ms") > delay_ms
        reports.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(late).alias("late_rows"),
                F.max(F.when(late, F.col("behind_ms"))).alias("max_behind_ms"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return _union(reports)


def watermark_delay_sensitivity(
    spark: SparkSession, tables_dir: str, delays_s: tuple[int, ...] = SENSITIVITY_DELAYS_S
) -> DataFrame:
    """Rows late, and their share of all rows (null for an empty table), per event table for several watermark delays."""
    use_utc(spark)
    reports = []
    for name, df in _lateness(spark, tables_dir):
        counts = df.agg(
            F.count(F.lit(1)).alias("rows"),
            *(F.count_if(F.col("behind_ms") > d * 1000).alias(f"d{d}") for d in delays_s),
        )
        stacked = ", ".join(f"{d}, d{d}" for d in delays_s)
        reports.append(
            counts.selectExpr(
                f"'{name}' AS table_name", "rows", f"stack({len(delays_s)}, {stacked}) AS (delay_s, late_rows)"
            ).select(
                "table_name",
                F.col("delay_s").cast("int").alias("delay_s"),
                F.col("late_rows").cast("long").alias("late_rows"),
                F.try_divide("late_rows", "rows").alias("late_share"),
            )
        )
    return _union(reports)
