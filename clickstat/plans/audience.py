"""Reach, exposure frequency and campaign-list checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstat.config import DEFAULT, CtrSettings
from clickstat.functions.text import strip_unicode
from clickstat.functions.time import utc_day
from clickstat.plans.ctr import shown_and_paired
from clickstat.session import use_utc
from clickstat.sources.tables import read_campaigns, read_impressions


def campaign_reach(spark: SparkSession, tables_dir: str, settings: CtrSettings = DEFAULT) -> DataFrame:
    """Distinct users shown an ad and distinct clicking users, per campaign and UTC day.

    A clicking user is the click's own user, over clicks attributed to the campaign's
    impressions of that day.
    """
    return shown_and_paired(
        spark,
        tables_dir,
        {"campaign_id": F.col("campaign_id"), "day": utc_day("ts")},
        {"users": F.col("user_id")},
        {"clicking_users": F.col("click_user_id")},
        settings,
        users=True,
    )


def campaign_reach_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per campaign and UTC day (HyperLogLog++, ``rsd`` relative error)."""
    use_utc(spark)
    shown = read_impressions(spark, tables_dir).where(F.col("ts").isNotNull())
    return shown.groupBy("campaign_id", utc_day("ts").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).alias("users")
    )


def user_impression_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, how many users saw 1, 2, ... distinct impressions across all campaigns."""
    use_utc(spark)
    shown = read_impressions(spark, tables_dir).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    per_user = shown.groupBy("user_id", utc_day("ts").alias("day")).agg(F.count_distinct("impr_id").alias("seen"))
    return (
        per_user.where(F.col("seen") > 0)
        .groupBy("day", "seen")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def unknown_campaign_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign ids of impressions that are not in the campaign list, with the likely intended id.

    Rows are counted per stored id first, so only one row per distinct id meets the
    campaign list. The likely campaign is the single listed id equal to the value
    after trimming white space (Unicode included) and lower-casing both sides.
    """
    use_utc(spark)
    per_value = read_impressions(spark, tables_dir).groupBy("campaign_id").agg(F.count(F.lit(1)).alias("rows"))
    campaigns = read_campaigns(spark, tables_dir)
    listed = campaigns.select(F.col("campaign_id").alias("listed_id"))
    unknown = per_value.join(listed, per_value.campaign_id == listed.listed_id, "left_anti")
    folded = (
        campaigns.groupBy(F.lower("campaign_id").alias("folded"))
        .agg(F.count(F.lit(1)).alias("matches"), F.min("campaign_id").alias("likely_campaign"))
        .where(F.col("matches") == 1)
    )
    guessed = unknown.join(folded, F.lower(strip_unicode("campaign_id")) == folded.folded, "left")
    return guessed.select("campaign_id", "rows", "likely_campaign")
