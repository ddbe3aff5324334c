"""How users respond to campaigns: fatigue, shared audiences and the chance of a click."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstat.config import DEFAULT, CtrSettings
from clickstat.operators.click_model import MODEL, score, time_cut, train
from clickstat.operators.exposure import clicked_impressions, with_exposure
from clickstat.plans.ctr import distinct_events
from clickstat.session import fresh_dir, stored, use_utc
from clickstat.sources.tables import read_impressions

# Campaigns of one user are paired in square blocks of about this side.
BLOCK_SIDE = 128


def click_rate_by_exposure(spark: SparkSession, tables_dir: str, settings: CtrSettings = DEFAULT) -> DataFrame:
    """Impressions shown and clicked by how often the user had seen the campaign, this time included.

    To judge ad fatigue: a falling rate suggests a limit on how often to show a campaign.
    Impressions that lack a value are left out, and repeated rows count once.
    """
    impressions, clicks = distinct_events(spark, tables_dir, users=True)
    whole = impressions.where(F.col("user_id").isNotNull() & F.col("campaign_id").isNotNull())
    # Numbered first, rows no longer need their user and campaign when they meet the clicks.
    numbered = clicked_impressions(with_exposure(whole), clicks, settings.attribution_ms)
    counts = numbered.groupBy("exposure").agg(F.count(F.lit(1)).alias("shown"), F.count_if("clicked").alias("clicked"))
    return counts.select("exposure", "shown", "clicked", (F.col("clicked") / F.col("shown")).alias("click_rate"))


def campaign_audience_overlap(spark: SparkSession, tables_dir: str, block_side: int = BLOCK_SIDE) -> DataFrame:
    """How many users each two campaigns share, and that number as a share of both audiences together.

    To find campaigns that compete for the same people. Only users of two campaigns or more can
    be shared. A user of very many campaigns would give one task all of its pairs; its campaigns
    are therefore dealt into blocks, and each two blocks meet on their own.
    """
    use_utc(spark)
    seen = read_impressions(spark, tables_dir).where("campaign_id IS NOT NULL AND user_id IS NOT NULL").select("campaign_id", "user_id").distinct()
    sizes = seen.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("users"))
    spread = seen.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / block_side).cast("int").alias("blocks"), F.count(F.lit(1)).alias("campaigns"))
    dealt = seen.join(spread.where("campaigns > 1"), "user_id").withColumn("block", F.pmod(F.xxhash64("campaign_id"), "blocks").cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = dealt.select("user_id", F.col("block").alias("row"), others.alias("column"), F.col("campaign_id").alias("campaign_a"))
    right = dealt.select("user_id", others.alias("row"), F.col("block").alias("column"), F.col("campaign_id").alias("campaign_b"))
    shared = left.join(right, ["user_id", "row", "column"]).where("campaign_a < campaign_b").groupBy("campaign_a", "campaign_b").agg(F.count(F.lit(1)).alias("shared_users"))
    with_a = shared.join(sizes.select(F.col("campaign_id").alias("campaign_a"), F.col("users").alias("users_a")), "campaign_a")
    both = with_a.join(sizes.select(F.col("campaign_id").alias("campaign_b"), F.col("users").alias("users_b")), "campaign_b")
    overlap = F.col("shared_users") / (F.col("users_a") + F.col("users_b") - F.col("shared_users"))
    return both.select("campaign_a", "campaign_b", "users_a", "users_b", "shared_users", overlap.alias("overlap"))


def click_probability_model(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None, train_share: float = 0.8, settings: CtrSettings = DEFAULT
) -> DataFrame:
    """Learns from the earlier ``train_share`` of the impressions how likely a click is, and scores the later ones.

    The model is saved below ``model_dir`` (by default a new folder below the session's checkpoint
    folder), so that ``clickstat.operators.click_model.score`` can apply it to later impressions.
    """
    impressions, clicks = distinct_events(spark, tables_dir, users=True)
    # Training goes over the rows several times; the join behind them runs once.
    rows = stored(clicked_impressions(impressions, clicks, settings.attribution_ms), "clicked-impressions")
    cut = F.lit(time_cut(rows, train_share))
    path = model_dir or fresh_dir(spark, "click-model")
    train(rows.where(F.col("ts") <= cut)).write.parquet(path)
    later = rows.where(F.col("ts") > cut)
    return score(later, spark.read.schema(MODEL).parquet(path)).select("impr_id", "user_id", "campaign_id", "ts", "clicked", "probability")
