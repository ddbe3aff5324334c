"""Click-through rate per campaign over tumbling, sliding, hourly and daily periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstat.config import DEFAULT, CtrSettings
from clickstat.functions.time import utc_day
from clickstat.operators.attribution import attribute_clicks
from clickstat.operators.counting import ratio, sliding_ctr, window_ctr
from clickstat.session import use_utc
from clickstat.sources.tables import read_campaigns, read_clicks, read_impressions


def distinct_events(
    spark: SparkSession, tables_dir: str, users: bool = False, keep_unkeyed: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Impression and click rows reduced to the columns a distinct-count query reads.

    Exact repeats are removed with a map-side combine before any shuffle, so even a
    group of copies holding a large share of all rows reaches the join as a handful of
    rows and cannot multiply the pairs. Queries that count distinct ids give the same
    result either way. ``users`` keeps the user ids; ``keep_unkeyed`` keeps impressions
    without an id (they still count as shown).
    """
    use_utc(spark)
    no_user = F.lit(None).cast("string").alias("user_id")
    impressions = read_impressions(spark, tables_dir).where(F.col("ts").isNotNull())
    if not keep_unkeyed:
        impressions = impressions.where(F.col("impr_id").isNotNull())
    clicks = read_clicks(spark, tables_dir).where(F.col("impr_id").isNotNull() & F.col("ts").isNotNull())
    if users:
        return (
            impressions.select("impr_id", "user_id", "campaign_id", "ts").distinct(),
            clicks.select("click_id", "impr_id", "user_id", "ts").distinct(),
        )
    impressions = impressions.select("impr_id", "campaign_id", "ts").distinct().withColumn("user_id", no_user)
    clicks = clicks.select("click_id", "impr_id", "ts").distinct().withColumn("user_id", no_user)
    return impressions, clicks


def attributed_pairs(
    spark: SparkSession, tables_dir: str, settings: CtrSettings = DEFAULT, users: bool = False
) -> DataFrame:
    """Impression and click pairs under the attribution rule, repeats of input rows collapsed.

    For queries that count distinct ids; ``click_attribution`` keeps every row pair.
    """
    impressions, clicks = distinct_events(spark, tables_dir, users)
    return attribute_clicks(impressions, clicks, settings.attribution_ms)


def shown_and_paired(
    spark: SparkSession,
    tables_dir: str,
    keys: dict[str, Column],
    shown: dict[str, Column],
    paired: dict[str, Column],
    settings: CtrSettings = DEFAULT,
    users: bool = False,
) -> DataFrame:
    """Distinct counts over all impressions shown, beside distinct counts over attributed pairs.

    ``keys`` are expressions of the impression's columns (``campaign_id`` and ``ts``);
    ``shown`` counts run over every impression with a time, ``paired`` counts over the
    attributed pairs placed by their impression. The two are aggregated separately and
    joined per group (one row each), so unclicked impressions never pass through the
    join or an ``Expand``; groups without a pair get 0.
    """
    impressions, clicks = distinct_events(spark, tables_dir, users, keep_unkeyed=True)
    shown_counts = impressions.groupBy(*(c.alias(k) for k, c in keys.items())).agg(
        *(F.count_distinct(c).alias(k) for k, c in shown.items())
    )
    keyed = impressions.where(F.col("impr_id").isNotNull())
    pairs = attribute_clicks(keyed, clicks, settings.attribution_ms).select(
        F.col("impr_id"), F.col("campaign_id"), F.col("impr_ts").alias("ts"), "click_id", "click_user_id"
    )
    paired_counts = pairs.groupBy(*(c.alias(f"p_{k}") for k, c in keys.items())).agg(
        *(F.count_distinct(c).alias(k) for k, c in paired.items())
    )
    on = None
    for k in keys:
        cond = F.col(k).eqNullSafe(F.col(f"p_{k}"))
        on = cond if on is None else on & cond
    joined = shown_counts.join(paired_counts, on, "left")
    return joined.select(
        *keys, *shown, *(F.coalesce(F.col(k), F.lit(0)).alias(k) for k in paired)
    )


def ctr_by_campaign(spark: SparkSession, tables_dir: str, settings: CtrSettings = DEFAULT) -> DataFrame:
    """Distinct clicked impressions, distinct clicks and their ratio per campaign and 30 s window.

    Only groups with an attributed pair appear, so the rate is clicks per clicked
    impression and may exceed 1.
    """
    return window_ctr(attributed_pairs(spark, tables_dir, settings), settings.window)


def ctr_approx_distinct(spark: SparkSession, tables_dir: str, settings: CtrSettings = DEFAULT) -> DataFrame:
    """As ``ctr_by_campaign`` with HyperLogLog estimates (under 1% relative error) of both counts."""
    return window_ctr(attributed_pairs(spark, tables_dir, settings), settings.window, sketch_bits=14)


def ctr_hourly(spark: SparkSession, tables_dir: str, settings: CtrSettings = DEFAULT) -> DataFrame:
    """As ``ctr_by_campaign`` over UTC hours; counts are distinct within the hour."""
    return window_ctr(attributed_pairs(spark, tables_dir, settings), "1 hour")


def ctr_sliding_windows(spark: SparkSession, tables_dir: str, settings: CtrSettings = DEFAULT) -> DataFrame:
    """As ``ctr_by_campaign`` over 5 minute windows starting every minute."""
    return sliding_ctr(attributed_pairs(spark, tables_dir, settings), step_ms=60_000, steps=5)


def ctr_all_impressions(spark: SparkSession, tables_dir: str, settings: CtrSettings = DEFAULT) -> DataFrame:
    """Attributed clicks over all impressions shown, per campaign and 30 s window.

    Every impression with a time counts in its window, clicked or not; ``ctr`` is null
    for a group whose impressions all lack an id.
    """
    size = F.lit(settings.window_ms)
    start = F.col("ts") - F.pmod(F.col("ts"), size)
    counts = shown_and_paired(
        spark,
        tables_dir,
        {"campaign_id": F.col("campaign_id"), "start_ms": start},
        {"impressions": F.col("impr_id")},
        {"clicks": F.col("click_id")},
        settings,
    )
    return counts.select(
        "campaign_id",
        F.timestamp_millis("start_ms").alias("window_start"),
        F.timestamp_millis(F.col("start_ms") + size).alias("window_end"),
        "impressions",
        "clicks",
        ratio("clicks", "impressions").alias("ctr"),
    )


def _shown_clicked(spark: SparkSession, tables_dir: str, keys: dict[str, Column], settings: CtrSettings) -> DataFrame:
    counts = shown_and_paired(
        spark,
        tables_dir,
        keys,
        {"shown": F.col("impr_id")},
        {"clicked": F.col("impr_id"), "clicks": F.col("click_id")},
        settings,
    )
    return counts.select(
        *keys,
        "shown",
        "clicked",
        "clicks",
        ratio("clicks", "clicked").alias("ctr"),
        ratio("clicks", "shown").alias("ctr_all"),
    )


def ctr_daily(spark: SparkSession, tables_dir: str, settings: CtrSettings = DEFAULT) -> DataFrame:
    """Per campaign and UTC day: impressions shown and clicked, clicks, and both rates.

    ``ctr`` divides by clicked impressions, ``ctr_all`` by all impressions shown.
    """
    return _shown_clicked(spark, tables_dir, {"campaign_id": F.col("campaign_id"), "day": utc_day("ts")}, settings)


def campaign_ctr_totals(spark: SparkSession, tables_dir: str, settings: CtrSettings = DEFAULT) -> DataFrame:
    """Whole-period totals per campaign as stored in impressions, with its listed name and status.

    The campaign list is joined after aggregation, when both sides are one row per
    campaign; Spark broadcasts the list only if its measured size is under the
    broadcast threshold.
    """
    totals = _shown_clicked(spark, tables_dir, {"campaign_id": F.col("campaign_id")}, settings)
    listed = read_campaigns(spark, tables_dir).select(
        F.col("campaign_id").alias("listed_id"), "campaign_name", "status"
    )
    joined = totals.join(listed, totals.campaign_id == listed.listed_id, "left")
    return joined.select(
        "campaign_id",
        "campaign_name",
        "status",
        F.col("listed_id").isNotNull().alias("known"),
        "shown",
        "clicked",
        "clicks",
        "ctr",
        "ctr_all",
    )


def campaign_status_ctr(spark: SparkSession, tables_dir: str, settings: CtrSettings = DEFAULT) -> DataFrame:
    """Whole-period totals per campaign status, to spot paused or ended campaigns still serving.

    Each impression takes the status its campaign has in the campaign list;
    impressions whose campaign is not listed (or is null) form the group with
    ``known`` false. ``campaigns`` counts the distinct campaign ids that showed an
    impression in the group; shown, clicked, clicks and both rates are distinct counts
    within the group, as in ``campaign_ctr_totals``. The list is joined to the rows,
    not to per-campaign totals, so an impression id used by two campaigns of one
    status still counts once. Spark broadcasts the list only if its measured size is
    under the broadcast threshold; the distinct counts aggregate by id first, so a
    status holding most rows is still spread over many tasks.
    """
    impressions, clicks = distinct_events(spark, tables_dir, keep_unkeyed=True)
    listed = read_campaigns(spark, tables_dir).select(F.col("campaign_id").alias("listed_id"), "status")

    def with_status(rows: DataFrame) -> DataFrame:
        joined = rows.join(listed, rows.campaign_id == listed.listed_id, "left")
        return joined.withColumn("known", F.col("listed_id").isNotNull())

    shown = with_status(impressions).groupBy("known", "status").agg(
        F.count_distinct("campaign_id").alias("campaigns"), F.count_distinct("impr_id").alias("shown")
    )
    pairs = attribute_clicks(impressions.where(F.col("impr_id").isNotNull()), clicks, settings.attribution_ms)
    paired = with_status(pairs).groupBy(
        F.col("known").alias("p_known"), F.col("status").alias("p_status")
    ).agg(F.count_distinct("impr_id").alias("clicked"), F.count_distinct("click_id").alias("clicks"))
    on = (F.col("known") == F.col("p_known")) & F.col("status").eqNullSafe(F.col("p_status"))
    joined = shown.join(paired, on, "left").select(
        "known",
        "status",
        "campaigns",
        "shown",
        F.coalesce(F.col("clicked"), F.lit(0)).alias("clicked"),
        F.coalesce(F.col("clicks"), F.lit(0)).alias("clicks"),
    )
    return joined.select(
        "*", ratio("clicks", "clicked").alias("ctr"), ratio("clicks", "shown").alias("ctr_all")
    )


def top_campaigns_daily(
    spark: SparkSession, tables_dir: str, settings: CtrSettings = DEFAULT, top: int = 10
) -> DataFrame:
    """The ``top`` campaigns by distinct attributed clicks on each UTC day.

    Ties go to the smaller campaign id in binary order. The rank filter lets Spark keep
    only the leading rows of each day before the final sort.
    """
    pairs = attributed_pairs(spark, tables_dir, settings).where(F.col("campaign_id").isNotNull())
    daily = pairs.groupBy(utc_day("impr_ts").alias("day"), "campaign_id").agg(
        F.count_distinct("click_id").alias("clicks")
    )
    order = Window.partitionBy("day").orderBy(F.col("clicks").desc(), F.col("campaign_id").asc())
    ranked = daily.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "campaign_id", "clicks")
