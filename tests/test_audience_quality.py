import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickstat.plans import audience, quality
from tests.conftest import assert_matches_sql, plan_sql, rows_of, tables_dir

SQL_CHECKED = {
    "campaign_reach": audience.campaign_reach,
    "user_impression_frequency": audience.user_impression_frequency,
    "unknown_campaign_impressions": audience.unknown_campaign_impressions,
    "duplicate_event_report": quality.duplicate_event_report,
}


@pytest.mark.parametrize("name", sorted(SQL_CHECKED))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_query_matches_sql(spark, duck, sf, name):
    folder = tables_dir(sf)
    assert_matches_sql(SQL_CHECKED[name](spark, folder), duck(folder), plan_sql(name))


def test_reach_estimates_within_bounds(spark):
    folder = tables_dir("sf0.01")
    exact = {(r.campaign_id, r.day): r.users for r in audience.campaign_reach(spark, folder).collect()}
    approx = {(r.campaign_id, r.day): r.users for r in audience.campaign_reach_approx(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for key, e in exact.items():
        assert abs(approx[key] - e) <= (2 if e < 40 else 0.05 * e)


def _brute_lateness(path: str, delays_ms):
    ts = pq.read_table(path, columns=["ts"]).column("ts").to_pandas()
    prior = ts.expanding().max().shift(1)
    behind = prior - ts
    return {d: int((behind > d).sum()) for d in delays_ms}, behind


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_late_rows_match_a_sequential_scan(spark, sf):
    folder = tables_dir(sf)
    got = {r.table_name: r for r in quality.late_rows(spark, folder).collect()}
    for name in ("impressions", "ad_clicks"):
        counts, behind = _brute_lateness(f"{folder}/{name}.parquet", [5000])
        row = got[name]
        assert row.rows == len(behind)
        assert row.late_rows == counts[5000]
        late = behind[behind > 5000]
        assert row.max_behind_ms == (int(late.max()) if len(late) else None)


def test_sensitivity_is_monotone_and_agrees_with_late_rows(spark):
    folder = tables_dir("sf0.01")
    rows = quality.watermark_delay_sensitivity(spark, folder).collect()
    late5 = {r.table_name: r.late_rows for r in quality.late_rows(spark, folder).collect()}
    for name in ("impressions", "ad_clicks"):
        mine = sorted((r.delay_s, r.late_rows, r.late_share) for r in rows if r.table_name == name)
        assert [d for d, _, _ in mine] == [0, 1, 5, 10, 30, 60, 300]
        assert all(a[1] >= b[1] for a, b in zip(mine, mine[1:]))
        assert dict((d, n) for d, n, _ in mine)[5] == late5[name]


def test_event_dedup_removes_exact_repeats_only(spark, tmp_path):
    folder = tables_dir("odd")
    out = str(tmp_path / "dedup")
    got = quality.event_dedup(spark, folder, out)
    src = spark.read.parquet(f"{folder}/impressions.parquet")
    assert rows_of(got) == rows_of(src.distinct())
    clicks = spark.read.parquet(f"{out}/ad_clicks")
    assert clicks.count() == spark.read.parquet(f"{folder}/ad_clicks.parquet").distinct().count()
    assert got.count() == src.select(F.struct(*src.columns)).distinct().count()
