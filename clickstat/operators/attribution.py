"""Click attribution: an event-time interval join of clicks to impressions.

A click is attributed to an impression when both carry the same non-null ``impr_id``
and the click happens between the impression and ``within_ms`` later, both ends
included. Users are not compared. Every matching pair of rows is kept, so repeated
rows multiply; distinct counts downstream make that harmless.

The condition is an equi-join on ``impr_id`` plus a constant time range, so Spark
plans a sort-merge (or broadcast, when a side is small enough) join with the range as
a residual filter in batch, and a symmetric hash join whose state the watermarks bound
in streaming.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstat.functions.time import event_time, millis_interval


def impression_side(impressions: DataFrame, watermark: str | None = None, more: Sequence[str] = ()) -> DataFrame:
    """Impressions as ``impr_id, campaign_id, impr_user_id, impr_ts, impr_time``, and the columns ``more``."""
    side = impressions.select(
        F.col("impr_id"),
        F.col("campaign_id"),
        F.col("user_id").alias("impr_user_id"),
        F.col("ts").alias("impr_ts"),
        event_time("ts").alias("impr_time"),
        *more,
    )
    return side.withWatermark("impr_time", watermark) if watermark else side


def click_side(clicks: DataFrame, watermark: str | None = None) -> DataFrame:
    """Clicks as ``click_id, click_impr_id, click_user_id, click_ts, click_time``."""
    side = clicks.select(
        F.col("click_id"),
        F.col("impr_id").alias("click_impr_id"),
        F.col("user_id").alias("click_user_id"),
        F.col("ts").alias("click_ts"),
        event_time("ts").alias("click_time"),
    )
    return side.withWatermark("click_time", watermark) if watermark else side


def pair_condition(within_ms: int, lower_ms: int = 0, outer: bool = False) -> Column:
    """Equal ``impr_id`` and the click within ``[lower_ms, within_ms]`` of the impression.

    ``outer`` is for a subquery over clicks; the query around it calls its rows ``impression``. Without
    that name, ``impr_id`` could mean the column that the clicks were made from.
    """
    impr_id, impr_time = (F.col(f"impression.{c}").outer() if outer else F.col(c) for c in ("impr_id", "impr_time"))
    lower = impr_time if lower_ms == 0 else impr_time + millis_interval(lower_ms)
    return (impr_id == F.col("click_impr_id")) & F.col("click_time").between(lower, impr_time + millis_interval(within_ms))


def join_sides(impressions: DataFrame, clicks: DataFrame, within_ms: int = 15_000, how: str = "inner") -> DataFrame:
    """Joins prepared sides (see ``impression_side`` and ``click_side``).

    With ``how="left"`` every impression is kept; a ``matched`` flag tells attributed
    pairs from impressions without a click, since a pair's ``click_id`` may be null.
    With ``how="exists"`` every impression row comes once, without click columns, and
    ``matched`` tells whether it has a pair.
    """
    if how == "inner":
        return impressions.join(clicks, pair_condition(within_ms), "inner")
    if how == "exists":
        return impressions.alias("impression").withColumn("matched", clicks.where(pair_condition(within_ms, outer=True)).exists())
    flagged = clicks.withColumn("matched", F.lit(True))
    joined = impressions.join(flagged, pair_condition(within_ms), how)
    return joined.withColumn("matched", F.coalesce(F.col("matched"), F.lit(False)))


def attribute_clicks(
    impressions: DataFrame,
    clicks: DataFrame,
    within_ms: int = 15_000,
    how: str = "inner",
    watermark: str | None = None,
    more: Sequence[str] = (),
) -> DataFrame:
    """Pairs of impression and click rows under the attribution rule.

    ``impressions`` and ``clicks`` have the event-table columns. The result has the
    columns of both prepared sides, and the columns ``more`` of the impressions;
    ``how="left"`` keeps unclicked impressions, ``how="exists"`` only flags the clicked ones.
    """
    return join_sides(
        impression_side(impressions, watermark, more),
        click_side(clicks, watermark),
        within_ms,
        how,
    )
