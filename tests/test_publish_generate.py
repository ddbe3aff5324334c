import json
import time
import math
import re

from pyspark.sql import functions as F
from clickstat.plans import generation, publishing
from clickstat.plans.ctr import ctr_by_campaign
from tests.conftest import rows_of, tables_dir


def test_event_values_are_json_with_integer_ts(spark):
    msgs = publishing.event_publish(spark, tables_dir("odd")).limit(2000).collect()
    for m in msgs:
        doc = json.loads(bytes(m.value).decode("utf-8"))
        assert all(v is not None for v in doc.values())
        if "ts" in doc:
            assert type(doc["ts"]) is int
        id_col = "impr_id" if m.topic == "impressions" else "click_id"
        assert (m.key is None) == (id_col not in doc)


def test_result_messages_match_rows(spark):
    folder = tables_dir("sf0.01")
    rows = {(r.campaign_id, r.window_start): r for r in ctr_by_campaign(spark, folder).collect()}
    msgs = publishing.ctr_results_publish(spark, folder, "results").collect()
    assert len(msgs) == len(rows)
    keys = set()
    for m in msgs:
        assert m.topic == "results"
        doc = json.loads(bytes(m.value).decode("utf-8"))
        keys.add(bytes(m.key))
        from datetime import datetime, timezone

        start = datetime.fromtimestamp(doc["window_start"] / 1000, timezone.utc).replace(tzinfo=None)
        r = rows[(doc.get("campaign_id"), start)]
        assert doc["window_end"] - doc["window_start"] == 30_000
        assert (doc["impressions"], doc["clicks"]) == (r.impressions, r.clicks)
        assert math.isclose(doc["ctr"], r.ctr)
    assert len(keys) == len(msgs)


def test_generated_clicks_follow_the_rules(spark):
    folder = tables_dir("sf0.1")
    clicks = generation.click_generation(spark, folder, seed=7)
    impressions = spark.read.parquet(f"{folder}/impressions.parquet").where("impr_id IS NOT NULL AND ts IS NOT NULL")
    n = impressions.count()
    k = clicks.count()
    p = 0.25
    assert abs(k - n * p) <= 4 * math.sqrt(n * p * (1 - p))
    joined = clicks.alias("c").join(impressions.dropDuplicates(["impr_id"]).alias("i"), "impr_id")
    delays = {r.d: r.n for r in joined.groupBy(((F.col("c.ts") - F.col("i.ts")) / 1000).alias("d")).agg(F.count("*").alias("n")).collect()}
    # Reused impression ids can pair a click with another row's time; nearly all delays are whole seconds 0-10.
    inside = sum(v for d, v in delays.items() if d in {float(x) for x in range(11)})
    assert inside >= 0.99 * sum(delays.values())
    for d in range(11):
        share = delays.get(float(d), 0) / k
        assert abs(share - 1 / 11) <= 4 * math.sqrt((1 / 11) * (10 / 11) / k) + 0.01
    ids = clicks.select("click_id").collect()
    assert all(re.fullmatch(r"click-[a-zA-Z0-9]{8}", r.click_id) for r in ids)


def test_generation_ignores_partitioning(spark):
    folder = tables_dir("sf0.01")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        split = rows_of(generation.click_generation(spark, folder, seed=3))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert split == rows_of(generation.click_generation(spark, folder, seed=3))
    assert split != rows_of(generation.click_generation(spark, folder, seed=4))


def test_generated_impressions_follow_the_rules(spark):
    import duckdb

    from clickstat.operators.generation import generate_impressions

    rows = 30_000
    df = generate_impressions(spark, rows, seed=11, start_ms=1_704_067_200_000, partitions=7)
    got = df.collect()
    assert len(got) == rows
    assert all(re.fullmatch(r"impr-[a-zA-Z0-9]{8}", r.impr_id) for r in got)
    assert all(re.fullmatch(r"user-[a-zA-Z0-9]{6}", r.user_id) for r in got)
    times = sorted(r.ts for r in got)
    assert times[0] == 1_704_067_200_000 and all(b - a == 200 for a, b in zip(times, times[1:]))
    for c in ("campaign-1", "campaign-2", "campaign-3"):
        share = sum(r.campaign_id == c for r in got) / rows
        assert abs(share - 1 / 3) <= 4 * math.sqrt((1 / 3) * (2 / 3) / rows)
    assert len({r.impr_id for r in got}) >= rows - 2
    # The same rows under another partitioning, and the campaign draw repeated in DuckDB.
    assert rows_of(generate_impressions(spark, rows, 11, 1_704_067_200_000, partitions=2)) == rows_of(df)
    sample = sorted(got, key=lambda r: r.ts)[:50]
    picks = duckdb.sql(
        "SELECT CAST('0x' || substr(md5('11:campaign:' || i), 1, 8) AS BIGINT) % 3 + 1 AS k FROM range(50) t(i) ORDER BY i"
    ).fetchall()
    assert [r.campaign_id for r in sample] == [f"campaign-{k}" for (k,) in picks]


def test_generated_stream_agrees_with_table(spark, tmp_path):
    from clickstat.operators.generation import generate_impression_stream, generate_impressions

    stream = generate_impression_stream(spark, rows_per_batch=500, seed=5, start_ms=0)
    out = str(tmp_path / "gen")
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", str(tmp_path / "cp"))
        .trigger(processingTime="1 second")
        .start(out)
    )
    try:
        deadline = time.time() + 60
        while time.time() < deadline and (query.lastProgress is None or query.lastProgress["batchId"] < 1):
            time.sleep(0.5)
    finally:
        query.stop()
    landed = spark.read.parquet(out)
    n = landed.count()
    assert n >= 500 and n % 500 == 0
    assert rows_of(landed) == rows_of(generate_impressions(spark, n, seed=5, start_ms=0))


def test_sql_form_matches_dataframe_form(spark):
    from clickstat.plans import sql
    from clickstat.plans.ctr import ctr_by_campaign

    folder = tables_dir("odd")
    assert rows_of(sql.ctr_by_campaign_sql(spark, folder)) == rows_of(ctr_by_campaign(spark, folder))
    assert {"impressions", "ad_clicks"} <= {t.name for t in spark.catalog.listTables()}
