"""Inspection of the attribution rule: pairs, lost clicks, users, delays and bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstat.config import DEFAULT, CtrSettings
from clickstat.operators.attribution import attribute_clicks, click_side, impression_side, pair_condition
from clickstat.plans.ctr import attributed_pairs
from clickstat.session import use_utc
from clickstat.sources.tables import read_clicks, read_impressions

# Attribution bounds compared by ``attribution_window_sensitivity``, in seconds.
SENSITIVITY_BOUNDS_S = (5, 10, 15, 30, 60)


def click_attribution(spark: SparkSession, tables_dir: str, settings: CtrSettings = DEFAULT) -> DataFrame:
    """Every impression and click row pair that the attribution rule matches.

    Repeated input rows give repeated pairs, so the inputs are joined as stored.
    """
    use_utc(spark)
    pairs = attribute_clicks(read_impressions(spark, tables_dir), read_clicks(spark, tables_dir), settings.attribution_ms)
    return pairs.select(
        "impr_id",
        "campaign_id",
        F.col("impr_time").alias("impr_ts"),
        "click_id",
        F.col("click_time").alias("click_ts"),
    )


def unmatched_clicks(spark: SparkSession, tables_dir: str, settings: CtrSettings = DEFAULT) -> DataFrame:
    """Click rows without an attributed impression, counted by the first reason that applies.

    Reasons: ``null_key``, ``null_ts``, ``orphan`` (no impression with that id and a
    time), ``too_early`` (all such impressions come after the click), ``too_late`` (all
    are more than the bound before it), else ``between``. An anti join keeps the click
    rows without a pair; they are then compared with the earliest and latest time of
    their impression id, which is one aggregated row per id.
    """
    use_utc(spark)
    impressions = impression_side(read_impressions(spark, tables_dir))
    clicks = click_side(read_clicks(spark, tables_dir))
    lost = clicks.join(impressions, pair_condition(settings.attribution_ms), "left_anti")
    spans = (
        impressions.where(F.col("impr_id").isNotNull() & F.col("impr_ts").isNotNull())
        .groupBy("impr_id")
        .agg(F.min("impr_ts").alias("first_ts"), F.max("impr_ts").alias("last_ts"))
    )
    judged = lost.join(spans, lost.click_impr_id == spans.impr_id, "left")
    reason = (
        F.when(F.col("click_impr_id").isNull(), "null_key")
        .when(F.col("click_ts").isNull(), "null_ts")
        .when(F.col("first_ts").isNull(), "orphan")
        .when(F.col("first_ts") > F.col("click_ts"), "too_early")
        .when(F.col("last_ts") < F.col("click_ts") - settings.attribution_ms, "too_late")
        .otherwise("between")
    )
    return judged.groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("click_rows"), F.count_distinct("click_id").alias("distinct_click_ids")
    )


def foreign_user_clicks(spark: SparkSession, tables_dir: str, settings: CtrSettings = DEFAULT) -> DataFrame:
    """Per campaign, attributed clicks and those whose user differs from the impression's user."""
    pairs = attributed_pairs(spark, tables_dir, settings, users=True)
    foreign = (
        F.col("impr_user_id").isNotNull()
        & F.col("click_user_id").isNotNull()
        & (F.col("impr_user_id") != F.col("click_user_id"))
    )
    counted = pairs.groupBy("campaign_id").agg(
        F.count_distinct("click_id").alias("attributed_clicks"),
        F.count_distinct(F.when(foreign, F.col("click_id"))).alias("foreign_clicks"),
    )
    return counted.withColumn(
        "foreign_share", F.try_divide(F.col("foreign_clicks").cast("double"), F.col("attributed_clicks").cast("double"))
    )


def click_delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between impression and click rows with the same id, by whole seconds of delay.

    Exact repeated rows count once. Each side is reduced to distinct (id, time) with a
    multiplicity before the join, so the join emits one row per pair of distinct times
    and the link count is the product of multiplicities. The join feeds a partial
    aggregation by delay in the same task, so pairs are never shuffled.
    """
    use_utc(spark)
    impressions = (
        read_impressions(spark, tables_dir)
        .distinct()
        .where(F.col("impr_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy("impr_id", F.col("ts").alias("impr_ts"))
        .agg(F.count(F.lit(1)).alias("impr_rows"))
    )
    clicks = (
        read_clicks(spark, tables_dir)
        .distinct()
        .where(F.col("impr_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy(F.col("impr_id").alias("click_impr_id"), F.col("ts").alias("click_ts"))
        .agg(F.count(F.lit(1)).alias("click_rows"))
    )
    links = impressions.join(clicks, impressions.impr_id == clicks.click_impr_id)
    delay = F.floor((F.col("click_ts") - F.col("impr_ts")) / 1000).cast("long")
    return links.groupBy(delay.alias("delay_s")).agg(
        F.sum(F.col("impr_rows") * F.col("click_rows")).cast("long").alias("links")
    )


def attribution_window_sensitivity(
    spark: SparkSession, tables_dir: str, bounds_s: tuple[int, ...] = SENSITIVITY_BOUNDS_S
) -> DataFrame:
    """Attributed impressions and clicks per campaign for several attribution bounds.

    One join with the widest bound finds every candidate pair. The shortest delay of
    each (campaign, impression) and (campaign, click) then decides which bounds count
    it, so each id is counted once per bound without repeating the join.
    """
    use_utc(spark)
    widest = max(bounds_s) * 1000
    pairs = attributed_pairs(spark, tables_dir, CtrSettings(attribution_ms=widest))
    pairs = pairs.withColumn("delay_ms", F.col("click_ts") - F.col("impr_ts"))

    def per_bound(id_col: str, name: str) -> DataFrame:
        first = (
            pairs.where(F.col(id_col).isNotNull())
            .groupBy("campaign_id", id_col)
            .agg(F.min("delay_ms").alias("delay_ms"))
        )
        counts = first.groupBy("campaign_id").agg(
            *(F.count_if(F.col("delay_ms") <= b * 1000).alias(f"b{b}") for b in bounds_s)
        )
        stacked = ", ".join(f"{b}, b{b}" for b in bounds_s)
        return counts.selectExpr("campaign_id", f"stack({len(bounds_s)}, {stacked}) AS (bound_s, {name})")

    impressions = per_bound("impr_id", "impressions")
    clicks = per_bound("click_id", "clicks").withColumnRenamed("campaign_id", "click_campaign_id")
    joined = impressions.join(
        clicks,
        impressions.campaign_id.eqNullSafe(clicks.click_campaign_id) & (impressions.bound_s == clicks.bound_s),
        "left",
    )
    return joined.where(F.col("impressions") > 0).select(
        "campaign_id",
        impressions.bound_s.cast("int").alias("bound_s"),
        F.col("impressions").cast("long").alias("impressions"),
        F.coalesce(F.col("clicks"), F.lit(0)).cast("long").alias("clicks"),
    )


def clicks_per_impression(spark: SparkSession, tables_dir: str, settings: CtrSettings = DEFAULT) -> DataFrame:
    """How many clicked impressions of each campaign have 1, 2, ... distinct attributed clicks."""
    pairs = attributed_pairs(spark, tables_dir, settings)
    per_impression = pairs.groupBy("campaign_id", "impr_id").agg(F.count_distinct("click_id").alias("n"))
    return per_impression.groupBy("campaign_id", F.col("n").alias("clicks_per_impression")).agg(
        F.count(F.lit(1)).alias("impressions")
    )
