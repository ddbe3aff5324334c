import pytest
from pyspark.sql import functions as F

from clickstat import schemas
from clickstat.operators.counting import sliding_ctr, window_ctr
from clickstat.plans import attribution, ctr
from tests.conftest import  rows_of, tables_dir

SQL_CHECKED = {
    "ctr_by_campaign": ctr.ctr_by_campaign,
    "ctr_all_impressions": ctr.ctr_all_impressions,
    "ctr_hourly": ctr.ctr_hourly,
    "ctr_sliding_windows": ctr.ctr_sliding_windows,
    "ctr_daily": ctr.ctr_daily,
    "campaign_ctr_totals": ctr.campaign_ctr_totals,
    "campaign_status_ctr": ctr.campaign_status_ctr,
    "top_campaigns_daily": ctr.top_campaigns_daily,
    "click_attribution": attribution.click_attribution,
    "unmatched_clicks": attribution.unmatched_clicks,
    "foreign_user_clicks": attribution.foreign_user_clicks,
    "click_delay_histogram": attribution.click_delay_histogram,
    "attribution_window_sensitivity": attribution.attribution_window_sensitivity,
    "clicks_per_impression": attribution.clicks_per_impression,
}


def test_approx_counts_within_bounds(spark):
    folder = tables_dir("sf0.01")
    exact = ctr.ctr_by_campaign(spark, folder).alias("e")
    approx = ctr.ctr_approx_distinct(spark, folder).alias("a")
    joined = exact.join(
        approx, F.col("e.campaign_id").eqNullSafe(F.col("a.campaign_id")) & (F.col("e.window_start") == F.col("a.window_start")), "full"
    )
    rows = joined.select("e.impressions", "a.impressions", "e.clicks", "a.clicks", "e.window_end", "a.window_end").collect()
    assert rows
    for ei, ai, ec, ac, ee, ae in rows:
        assert ei is not None and ai is not None, "key sets differ"
        assert ee == ae
        for e, a in ((ei, ai), (ec, ac)):
            assert abs(a - e) <= (1 if e < 20 else 0.05 * e)


def test_clicks_never_fall_with_wider_bounds(spark):
    rows = attribution.attribution_window_sensitivity(spark, tables_dir("sf0.01")).collect()
    by_campaign = {}
    for r in rows:
        by_campaign.setdefault(r.campaign_id, []).append((r.bound_s, r.impressions, r.clicks))
    for values in by_campaign.values():
        values.sort()
        for (_, i0, c0), (_, i1, c1) in zip(values, values[1:]):
            assert i1 >= i0 and c1 >= c0


def test_ctr_all_clicks_equal_reference_clicks(spark):
    folder = tables_dir("sf0.01")
    ref = {(r.campaign_id, r.window_start): r.clicks for r in ctr.ctr_by_campaign(spark, folder).collect()}
    for r in ctr.ctr_all_impressions(spark, folder).collect():
        assert r.clicks == ref.get((r.campaign_id, r.window_start), 0)


def test_repeating_input_changes_nothing(spark, tmp_path):
    folder = tables_dir("sf0.001")
    doubled = tmp_path / "doubled"
    for name in ("impressions", "ad_clicks"):
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        df.union(df).orderBy(F.rand(7)).write.parquet(str(doubled / f"{name}.parquet"))
    assert rows_of(ctr.ctr_by_campaign(spark, str(doubled))) == rows_of(ctr.ctr_by_campaign(spark, folder))


def test_campaign_status_ctr_small_tables(spark, tmp_path):
    # Hand-made rows: an impression id used by two paused campaigns, an unlisted and a
    # null campaign, an impression without an id and a click just outside the bound.
    impressions = [
        ("impr-a", "user-1", "campaign-1", 1_000),
        ("impr-a", "user-1", "campaign-2", 1_000),
        ("impr-b", "user-2", "campaign-3", 2_000),
        ("impr-c", "user-3", "Campaign-1", 3_000),
        ("impr-d", "user-4", None, 4_000),
        (None, "user-5", "campaign-3", 5_000),
        ("impr-e", "user-6", "campaign-3", None),
    ]
    clicks = [
        ("click-1", "impr-a", "user-1", 16_000),
        ("click-2", "impr-b", "user-2", 17_001),
        ("click-3", "impr-c", "user-3", 3_000),
        ("click-4", "impr-d", "user-4", 4_500),
    ]
    campaigns = [
        ("campaign-1", "One", "paused", None),
        ("campaign-2", "Two", "paused", None),
        ("campaign-3", "Three", "active", None),
    ]
    for name, rows in (("impressions", impressions), ("ad_clicks", clicks), ("campaigns", campaigns)):
        spark.createDataFrame(rows, schemas.TABLE_SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = {(r.known, r.status): r[2:] for r in ctr.campaign_status_ctr(spark, str(tmp_path)).collect()}
    assert got == {
        (True, "paused"): (2, 1, 1, 1, 1.0, 1.0),
        (True, "active"): (1, 1, 0, 0, None, 0.0),
        (False, None): (1, 2, 2, 2, 1.0, 1.0),
    }


def test_an_id_seen_in_several_steps_counts_once_in_each_sliding_window(spark):
    rows = [("i1", "a", minute * 60_000 + 5) for minute in (-3, 0, 0, 1, 4, 9, 30)] + [("i2", None, 59_999), ("i2", None, 60_000)]
    pairs = spark.createDataFrame([(i, c, t, f"k{t % 7}" if t % 2 else None) for i, c, t in rows], "impr_id string, campaign_id string, impr_ts long, click_id string")
    pairs = pairs.withColumn("impr_time", F.timestamp_millis("impr_ts"))
    assert rows_of(sliding_ctr(pairs, 60_000, 5)) == rows_of(window_ctr(pairs, "5 minutes", slide="1 minute"))


def test_sliding_windows_across_blocks_of_time_need_one_time_column(spark):
    minutes = [*range(-3, 3), *range(55, 66), 119, 120, 121, 300]
    rows = [(f"i{m % 4}", f"k{m}" if m % 3 else None, c, m * 60_000 + 7) for m in minutes for c in ("busy", None)]
    pairs = spark.createDataFrame(rows, "impr_id string, click_id string, campaign_id string, ts long")
    pairs = pairs.select("impr_id", "click_id", "campaign_id", F.timestamp_millis("ts").alias("impr_time"))
    assert rows_of(sliding_ctr(pairs, 60_000, 5)) == rows_of(window_ctr(pairs, "5 minutes", slide="1 minute"))
