"""When the continuous job would emit each campaign window, given arrival order.

A window is final once both inputs' watermarks (largest time seen minus the 5 s
tolerance) have passed its end plus the attribution bound. Along each table's arrival
order the largest time seen only grows, so for each window the moment of emission on
one input is the first row whose running maximum reaches

    window_end + attribution bound + tolerance.

Running maxima come from the parallel prefix scan of ``clickstat.operators.arrival``.
Each row's running maximum is assigned to the last window whose threshold it reaches;
the smallest running maximum per window, carried back over windows that no row reaches
first (gaps in the data), is the moment that input releases the window. The per-window
table has one row per window of the period, so the final carry runs over a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstat.config import DEFAULT, CtrSettings
from clickstat.operators.arrival import with_prior_max
from clickstat.plans.ctr import ctr_by_campaign
from clickstat.session import use_utc
from clickstat.sources.tables import read_ordered


def _release_clock(
    spark: SparkSession, tables_dir: str, name: str, size_ms: int, lag_ms: int, windows: DataFrame
) -> DataFrame:
    """Per index of ``windows``, the running maximum of ``name`` at which its watermark passes it."""
    ordered = read_ordered(spark, tables_dir, name).select("ts", "source_file", "source_row")
    running = with_prior_max(ordered).select(F.greatest("prior_max", "ts").alias("seen")).where(F.col("seen").isNotNull())
    # The last window w whose threshold (w + 1) * size + lag is reached by ``seen``.
    reached = F.floor((F.col("seen") - F.lit(lag_ms)) / F.lit(size_ms)).cast("long") - 1
    first = running.groupBy(reached.alias("window_index")).agg(F.min("seen").alias("seen"))
    marked = first.unionByName(windows.select("window_index", F.lit(None).cast("long").alias("seen")))
    per_index = marked.groupBy("window_index").agg(F.min("seen").alias("seen"))
    at_or_after = Window.orderBy(F.col("window_index").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_index.select("window_index", F.min("seen").over(at_or_after).alias("released_at_ms"))


def window_finalization_latency(spark: SparkSession, tables_dir: str, settings: CtrSettings = DEFAULT) -> DataFrame:
    """Per result window: when each input releases it, when it is emitted and how late that is.

    ``emitted_at`` is the later of the two inputs' release times, in event time (the
    largest time seen on that input); ``latency_ms`` is how long after the window's end
    that is. Both are null for windows that no later row releases.
    """
    use_utc(spark)
    size_ms = settings.window_ms
    # The join and the window each act only once the watermark has passed their time, by 1 ms.
    lag_ms = settings.attribution_ms + settings.lateness_ms + 2
    results = ctr_by_campaign(spark, tables_dir, settings).withColumn(
        "window_index", F.floor(F.unix_millis("window_start") / F.lit(size_ms)).cast("long")
    )
    windows = results.select("window_index").distinct()
    joined = results
    for name, column in (("impressions", "impressions_release_ms"), ("ad_clicks", "clicks_release_ms")):
        clock = _release_clock(spark, tables_dir, name, size_ms, lag_ms, windows)
        joined = joined.join(clock.withColumnRenamed("released_at_ms", column), "window_index", "left")
    emitted = F.greatest("impressions_release_ms", "clicks_release_ms")
    both = F.col("impressions_release_ms").isNotNull() & F.col("clicks_release_ms").isNotNull()
    return joined.select(
        "campaign_id",
        "window_start",
        "window_end",
        F.timestamp_millis("impressions_release_ms").alias("impressions_released_at"),
        F.timestamp_millis("clicks_release_ms").alias("clicks_released_at"),
        F.when(both, F.timestamp_millis(emitted)).alias("emitted_at"),
        F.when(both, emitted - F.unix_millis("window_end")).alias("latency_ms"),
    )
