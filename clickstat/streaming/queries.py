"""Continuous queries over impression and click streams.

Both inputs carry a watermark on their event time, so the interval join can drop an
impression's state once no click can still match it, and each window is emitted once,
in append mode, when the slower input's watermark has passed its end plus the
attribution bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstat.config import DEFAULT, CtrSettings
from clickstat.functions.time import event_time
from clickstat.operators.attribution import attribute_clicks
from clickstat.operators.counting import window_ctr, window_ctr_all


def attribution_stream(impressions: DataFrame, clicks: DataFrame, settings: CtrSettings = DEFAULT) -> DataFrame:
    """Each attributed pair, emitted once as soon as both rows have arrived."""
    pairs = attribute_clicks(impressions, clicks, settings.attribution_ms, watermark=settings.watermark_delay)
    return pairs.select(
        "impr_id",
        "campaign_id",
        F.col("impr_time").alias("impr_ts"),
        "click_id",
        F.col("click_time").alias("click_ts"),
    )


def ctr_stream(impressions: DataFrame, clicks: DataFrame, settings: CtrSettings = DEFAULT) -> DataFrame:
    """Final click-through rows per campaign and window, each emitted once."""
    pairs = attribute_clicks(impressions, clicks, settings.attribution_ms, watermark=settings.watermark_delay)
    return window_ctr(pairs.drop("click_time"), settings.window)


def ctr_all_stream(impressions: DataFrame, clicks: DataFrame, settings: CtrSettings = DEFAULT) -> DataFrame:
    """Final rows of attributed clicks over all impressions shown, per campaign and window.

    Unclicked impressions leave the outer join once the watermark rules out any click.
    """
    shown = impressions.where(F.col("ts").isNotNull())
    joined = attribute_clicks(shown, clicks, settings.attribution_ms, how="left", watermark=settings.watermark_delay)
    return window_ctr_all(joined.drop("click_time"), settings.window)


def first_arrivals(impressions: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """One row of each ``impr_id``, from the micro-batch in which it first arrives; later rows with that id are dropped.

    Rows without an id or a time are dropped. An id is remembered until the watermark
    (``delay`` behind the largest time seen) passes its first row's time plus ``delay``.
    """
    keyed = impressions.where(F.col("impr_id").isNotNull() & F.col("ts").isNotNull())
    timed = keyed.withColumn("event_time", event_time("ts")).withWatermark("event_time", delay)
    return timed.dropDuplicatesWithinWatermark(["impr_id"]).select("impr_id", "user_id", "campaign_id", "ts")
