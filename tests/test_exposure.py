"""Exposure, shared audiences and click probabilities against SQL and plain rules."""

import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from clickstat import schemas
from clickstat.operators import exposure as exposures
from clickstat.operators.click_model import MODEL, score
from clickstat.plans import exposure
from tests.conftest import assert_matches_sql, plan_sql, rows_of, tables_dir


@pytest.mark.parametrize("name", ["click_rate_by_exposure", "campaign_audience_overlap"])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_query_matches_sql(spark, duck, sf, name):
    folder = tables_dir(sf)
    assert_matches_sql(getattr(exposure, name)(spark, folder), duck(folder), plan_sql(name))


def test_a_user_of_many_campaigns_is_paired_in_blocks(spark, duck, tmp_path):
    rows = [(f"i{u}-{c}", f"u{u}", f"c{c}", c) for u, many in ((0, 60), (1, 5), (2, 1)) for c in range(many)]
    spark.createDataFrame(rows, schemas.IMPRESSION).coalesce(1).write.parquet(f"{tmp_path}/impressions.parquet")
    got = rows_of(exposure.campaign_audience_overlap(spark, str(tmp_path), block_side=7))
    assert got == rows_of(exposure.campaign_audience_overlap(spark, str(tmp_path))) and len(got) == 60 * 59 // 2


def test_exposure_goes_on_across_stretches_of_time(spark):
    step = exposures.STRETCH_MS // 3
    rows = [(f"i{i:02}", "u", "c", i // 2 * step) for i in range(20)]
    got = exposures.with_exposure(spark.createDataFrame(rows, schemas.IMPRESSION)).orderBy("ts", "impr_id").collect()
    assert [r.exposure for r in got] == list(range(1, 21))


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_later_impressions_get_fair_probabilities(spark, tmp_path, sf):
    folder, saved = tables_dir(sf), str(tmp_path / "model")
    got = exposure.click_probability_model(spark, folder, saved).toPandas()
    rows = pq.read_table(f"{folder}/impressions.parquet").to_pandas().dropna(subset=["impr_id", "ts"]).drop_duplicates()
    smaller = rows["ts"].rank(method="min") - 1
    assert len(got) == (smaller >= 0.8 * len(rows)).sum() and got["ts"].min() == rows["ts"][smaller >= 0.8 * len(rows)].min()
    clicks = defaultdict(list)
    for click in pq.read_table(f"{folder}/ad_clicks.parquet", columns=["impr_id", "ts"]).to_pandas().dropna().itertuples():
        clicks[click.impr_id].append(click.ts)
    rows["clicked"] = [any(ts <= at <= ts + 15_000 for at in clicks[i]) for i, ts in zip(rows["impr_id"], rows["ts"], strict=True)]
    learned = rows[smaller < 0.8 * len(rows)]
    loss = lambda chances: -sum(math.log(p if clicked else 1 - p) for p, clicked in zip(chances, got["clicked"], strict=True)) / len(got)
    assert got["probability"].between(0, 1, inclusive="neither").all()
    assert loss(got["probability"]) <= 1.02 * loss([learned["clicked"].mean()] * len(got))
    known = learned.groupby("campaign_id")["clicked"].agg(["size", "mean"]).query("size >= 1000")["mean"]
    means = got.groupby("campaign_id")["probability"].mean()
    assert all(means[a] > means[b] for a in known.index for b in known.index if known[a] >= 2 * known[b] and a in means and b in means)
    again = score(spark.createDataFrame([("i", None, "never seen", 0)], schemas.IMPRESSION), spark.read.schema(MODEL).parquet(saved)).first()
    assert abs(again.probability - learned["clicked"].mean()) < 0.01


def test_the_model_is_trained_on_stored_rows(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(f"i{n}", f"u{n % 7}", f"c{n % 3}", n) for n in range(100)], schemas.IMPRESSION).write.parquet(f"{tmp_path}/impressions.parquet")
    spark.createDataFrame([(f"k{n}", f"i{n}", f"u{n % 7}", n) for n in range(0, 100, 5)], schemas.CLICK).write.parquet(f"{tmp_path}/ad_clicks.parquet")
    plans, train = [], exposure.train
    monkeypatch.setattr(exposure, "train", lambda rows: plans.append(rows._jdf.queryExecution().optimizedPlan().toString()) or train(rows))
    assert exposure.click_probability_model(spark, str(tmp_path)).count() == 20
    assert len(plans) == 1 and "Join" not in plans[0]


def test_exposure_leaves_out_rows_without_a_user_campaign_or_time(spark):
    hour = exposures.STRETCH_MS
    rows = [("i1", "u", "c", 0), ("i2", None, "c", 1), ("i3", "u", None, 2), ("i4", "u", "c", None), (None, "u", "c", hour), ("i1", "u", "c", 5 * hour), ("i1", "u", "c", 5 * hour)]
    got = exposures.with_exposure(spark.createDataFrame(rows, schemas.IMPRESSION)).collect()
    assert sorted((r.ts, r.exposure) for r in got) == [(0, 1), (hour, 2), (5 * hour, 3), (5 * hour, 4)]


def test_clicked_impressions_come_once_and_keep_further_columns(spark):
    shown = [("i1", "u", "c", 0), ("i1", "u", "c", 9_000), ("i1", None, "c", 0), ("i2", "u", None, 0), ("i3", "u", "c", 0)]
    clicked_at = [("k1", "i1", "u", 0), ("k2", "i1", "v", 15_000), (None, "i2", None, 15_001), ("k3", None, "u", 0), (None, "i3", None, 1)]
    impressions = spark.createDataFrame([(*row, n) for n, row in enumerate(shown)], schemas.IMPRESSION.fieldNames() + ["number"])
    got = exposures.clicked_impressions(impressions, spark.createDataFrame(clicked_at, schemas.CLICK)).orderBy("number").collect()
    assert [(r.impr_id, r.user_id, r.campaign_id, r.ts) for r in got] == shown
    assert [r.clicked for r in got] == [True, True, True, False, True]


def test_exposure_reads_and_shuffles_impressions_once(spark, tmp_path):
    spark.createDataFrame([(f"i{n}", f"u{n % 7}", f"c{n % 3}", n * 600_000) for n in range(300)], schemas.IMPRESSION).write.parquet(f"{tmp_path}/impressions.parquet")
    spark.createDataFrame([(f"k{n}", f"i{n}", "u", n * 600_000) for n in range(0, 300, 5)], schemas.CLICK).write.parquet(f"{tmp_path}/ad_clicks.parquet")
    rates = exposure.click_rate_by_exposure(spark, str(tmp_path))
    assert sum(r.clicked for r in rates.collect()) == 60
    plan = rates._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert "ReusedExchange" in plan and len(scans) == 2
