"""Impressions with what their user did or saw before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstat import schemas
from clickstat.operators.attribution import attribute_clicks

# Rows of one user and campaign are numbered in stretches of this much time, so that no task holds all of a busy pair.
STRETCH_MS = 3_600_000


def clicked_impressions(impressions: DataFrame, clicks: DataFrame, within_ms: int = 15_000) -> DataFrame:
    """Each distinct impression row with ``clicked``: whether at least one click is attributed to it.

    Both inputs hold distinct rows. Columns that impressions have besides their own stay. The join
    only looks for a click, so columns that nobody reads afterwards are not shuffled for it.
    """
    more = [c for c in impressions.columns if c not in schemas.IMPRESSION.names]
    flagged = attribute_clicks(impressions, clicks, within_ms, how="exists", more=more)
    return flagged.select("impr_id", F.col("impr_user_id").alias("user_id"), "campaign_id", F.col("impr_ts").alias("ts"), *more, F.col("matched").alias("clicked"))


def with_exposure(rows: DataFrame) -> DataFrame:
    """Adds ``exposure``: how often the row's user has seen its campaign by then, this time included.

    Rows count by rising ``ts``, then ``impr_id``; those without a user, campaign or time are left
    out. They are numbered within stretches of time, and the rows of a pair's earlier stretches are
    added as one sum, so a user who sees one campaign all the time is spread over many tasks. The
    sums come from the numbered rows, which are shuffled once for both, and only stretches that
    have earlier ones need a sum.
    """
    pair = ["user_id", "campaign_id"]
    stretched = rows.dropna(subset=[*pair, "ts"]).withColumn("stretch", F.floor(F.col("ts") / STRETCH_MS))
    inside = Window.partitionBy(*pair, "stretch").orderBy("ts", "impr_id")
    numbered = stretched.withColumn("place", F.row_number().over(inside))
    sizes = numbered.groupBy(*pair, "stretch").agg(F.max("place").alias("size"))
    earlier = Window.partitionBy(*pair).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(*pair, "stretch", F.sum("size").over(earlier).alias("before")).where("before IS NOT NULL")
    exposure = F.coalesce("before", F.lit(0)) + F.col("place")
    return numbered.join(before, [*pair, "stretch"], "left").withColumn("exposure", exposure).drop("stretch", "before", "place")
