"""Streaming forms of the queries on small inputs built here, including odd rows."""

import uuid

import pytest

from clickstat import schemas
from clickstat.operators.attribution import attribute_clicks
from clickstat.operators.counting import window_ctr, window_ctr_all
from clickstat.sources.tables import stream_table
from clickstat.streaming.queries import attribution_stream, ctr_all_stream, ctr_stream, first_arrivals
from tests.conftest import rows_of

T0 = 1704067200000

GOLDEN_IMPRESSIONS = [
    ("i01", "u1", "campaign-1", T0),
    ("i02", "u2", "campaign-1", T0 + 1000),
    ("i03", "u3", "campaign-1", T0 + 2000),
    ("i04", "u4", "campaign-1", T0 + 3000),
    ("i05", "u5", "campaign-2", T0 + 5000),
    ("i06", "u6", "campaign-2", T0 + 29999),
    ("i07", "u7", "campaign-2", T0 + 30000),
    ("i07", "u7", "campaign-2", T0 + 30000),
    ("i08", "u8", "campaign-3", T0 + 10000),
    ("i09", "u9", "campaign-1", T0 + 40000),
    ("i10", "u10", None, T0 + 45000),
    (None, "u11", "campaign-1", T0 + 50000),
]
GOLDEN_CLICKS = [
    ("c01", "i01", "u1", T0),
    ("c02", "i02", "u2", T0 + 16000),
    ("c03", "i03", "u3", T0 + 17001),
    ("c04", "i04", "u4", T0 + 2999),
    ("c05", "i05", "u5", T0 + 6000),
    ("c06", "i05", "u5", T0 + 7000),
    ("c07", "i06", "u6", T0 + 35000),
    ("c08", "i07", "u7", T0 + 31000),
    ("c08", "i07", "u7", T0 + 31000),
    ("c09", "i09", "u99", T0 + 41000),
    ("c10", "i10", "u10", T0 + 46000),
    (None, None, "u11", T0 + 50500),
    ("c12", "i99", "u12", T0 + 20000),
]
FLUSH_IMPRESSION = [("zi", "z", "zz", T0 + 600000)]
FLUSH_CLICK = [("zc", "zk", "z", T0 + 600000)]


class Replay:
    def __init__(self, spark, tmp_path):
        self.spark = spark
        self.root = tmp_path / uuid.uuid4().hex[:8]
        self.queries = []

    def put(self, name, rows):
        if rows:
            df = self.spark.createDataFrame(rows, schemas.TABLE_SCHEMAS[name])
            df.coalesce(1).write.mode("append").parquet(str(self.root / name))

    def stream(self, name):
        return stream_table(self.spark, str(self.root / name), name)

    def start(self, frame, label):
        out = str(self.root / f"{label}-out")
        query = (
            frame.writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", str(self.root / f"{label}-cp"))
            .start(out)
        )
        self.queries.append(query)
        return query, out

    def stop(self):
        for q in self.queries:
            q.stop()


@pytest.fixture
def replay(spark, tmp_path):
    r = Replay(spark, tmp_path)
    yield r
    r.stop()


def _batch(spark, rows, name):
    return spark.createDataFrame(rows, schemas.TABLE_SCHEMAS[name])


def test_golden_batch_counts(spark):
    imps = _batch(spark, GOLDEN_IMPRESSIONS, "impressions")
    clicks = _batch(spark, GOLDEN_CLICKS, "ad_clicks")
    assert attribute_clicks(imps, clicks).count() == 11
    got = {(r.campaign_id, r.window_start.second): (r.impressions, r.clicks, r.ctr) for r in window_ctr(attribute_clicks(imps, clicks)).collect()}
    assert got == {
        ("campaign-1", 0): (2, 2, 1.0),
        ("campaign-2", 0): (2, 3, 1.5),
        ("campaign-1", 30): (1, 1, 1.0),
        ("campaign-2", 30): (1, 1, 1.0),
        (None, 30): (1, 1, 1.0),
    }
    shown = imps.where("ts IS NOT NULL")
    all_rows = window_ctr_all(attribute_clicks(shown, clicks, how="left")).collect()
    got_all = {(r.campaign_id, r.window_start.second): (r.impressions, r.clicks, r.ctr) for r in all_rows}
    assert got_all == {
        ("campaign-1", 0): (4, 2, 0.5),
        ("campaign-2", 0): (2, 3, 1.5),
        ("campaign-3", 0): (1, 0, 0.0),
        ("campaign-1", 30): (1, 1, 1.0),
        ("campaign-2", 30): (1, 1, 1.0),
        (None, 30): (1, 1, 1.0),
        ("campaign-1", 30): (1, 1, 1.0),
    }


@pytest.mark.parametrize(
    "label,stream_fn,batch_fn",
    [
        ("ctr", ctr_stream, lambda i, c: window_ctr(attribute_clicks(i, c))),
        ("ctr_all", ctr_all_stream, lambda i, c: window_ctr_all(attribute_clicks(i.where("ts IS NOT NULL"), c, how="left"))),
        (
            "pairs",
            attribution_stream,
            lambda i, c: attribute_clicks(i, c).selectExpr(
                "impr_id", "campaign_id", "impr_time AS impr_ts", "click_id", "click_time AS click_ts"
            ),
        ),
    ],
)
def test_stream_equals_batch_after_flush(spark, replay, label, stream_fn, batch_fn):
    replay.put("impressions", GOLDEN_IMPRESSIONS)
    replay.put("ad_clicks", GOLDEN_CLICKS)
    query, out = replay.start(stream_fn(replay.stream("impressions"), replay.stream("ad_clicks")), label)
    query.processAllAvailable()
    if label != "pairs":
        assert spark.read.parquet(out).count() == 0
    replay.put("impressions", FLUSH_IMPRESSION)
    query.processAllAvailable()
    replay.put("ad_clicks", FLUSH_CLICK)
    query.processAllAvailable()
    expected = batch_fn(_batch(spark, GOLDEN_IMPRESSIONS, "impressions"), _batch(spark, GOLDEN_CLICKS, "ad_clicks"))
    assert rows_of(spark.read.parquet(out)) == rows_of(expected)


def _dropped(query):
    return sum(
        op.get("numRowsDroppedByWatermark", 0) for progress in query.recentProgress for op in progress["stateOperators"]
    )


def test_watermark_steps(spark, replay):
    def pair(tag, t_impr, t_click):
        replay.put("impressions", [(f"i{tag}", "u", "campaign-1", T0 + t_impr)])
        replay.put("ad_clicks", [(f"c{tag}", f"i{tag}", "u", T0 + t_click)])

    def heartbeat(t):
        replay.put("impressions", [(f"hb{t}", "u", "hb", T0 + t)])
        replay.put("ad_clicks", [(f"hc{t}", f"none{t}", "u", T0 + t)])

    pair("a", 1000, 2000)
    query, out = replay.start(ctr_stream(replay.stream("impressions"), replay.stream("ad_clicks")), "steps")
    query.processAllAvailable()
    heartbeat(20000)
    query.processAllAvailable()
    pair("b", 16000, 17000)  # out of order but within the tolerance
    query.processAllAvailable()
    pair("c", 15000, 15000)  # exactly 5 s behind: kept
    query.processAllAvailable()
    assert _dropped(query) == 0
    pair("d", 10000, 11000)  # more than 5 s behind: dropped
    query.processAllAvailable()
    assert _dropped(query) == 2
    heartbeat(35000)
    query.processAllAvailable()
    assert spark.read.parquet(out).count() == 0
    heartbeat(50001)
    query.processAllAvailable()
    heartbeat(50002)
    query.processAllAvailable()
    heartbeat(50003)
    query.processAllAvailable()
    rows = [(r.campaign_id, r.impressions, r.clicks) for r in spark.read.parquet(out).collect()]
    assert rows == [("campaign-1", 3, 3)]
    pair("e", 20000, 21000)  # its window has closed
    query.processAllAvailable()
    assert spark.read.parquet(out).count() == 1


def test_first_arrival_dedup(spark, replay):
    rows = [
        ("a", "u1", "c", T0 + 1000),
        ("b", "u2", "c", T0 + 2000),
        ("a", "u1", "c", T0 + 1000),
        ("a", "other", "c", T0 + 3000),
        (None, "u3", "c", T0 + 4000),
        ("d", "u4", "c", None),
    ]
    replay.put("impressions", rows[:3])
    query, out = replay.start(first_arrivals(replay.stream("impressions")), "dedup")
    query.processAllAvailable()
    replay.put("impressions", rows[3:])
    query.processAllAvailable()
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [("a", "u1", "c", T0 + 1000), ("b", "u2", "c", T0 + 2000)]


def test_landing_keeps_reused_ids_out_beyond_the_watermark(spark, replay, tmp_path):
    from clickstat.streaming.dedup import read_landed, start_first_arrival_landing

    hour = 3_600_000
    replay.put("impressions", [("a", "u1", "c", T0), ("b", "u2", "c", T0 + 1000)])
    out = str(tmp_path / "landed")
    query = start_first_arrival_landing(replay.stream("impressions"), out, str(tmp_path / "cp"), trigger={"availableNow": True})
    query.awaitTermination()
    # The same id again, hours later: its state has long expired.
    replay.put("impressions", [("a", "other", "c", T0 + 5 * hour), ("d", "u4", "c", T0 + 5 * hour)])
    query = start_first_arrival_landing(replay.stream("impressions"), out, str(tmp_path / "cp"), trigger={"availableNow": True})
    query.awaitTermination()
    got = sorted(tuple(r) for r in read_landed(spark, out).select("impr_id", "user_id", "campaign_id", "ts").collect())
    assert got == [("a", "u1", "c", T0), ("b", "u2", "c", T0 + 1000), ("d", "u4", "c", T0 + 5 * hour)]


def test_landing_takes_the_first_arrival_of_a_batch_read_by_many_tasks(spark, tmp_path):
    from pyspark.sql import functions as F

    from clickstat.streaming.dedup import read_landed, start_first_arrival_landing

    schema = "impr_id string, user_id string, campaign_id string, ts long, position long"
    rows = spark.range(2000).select(
        F.concat(F.lit("i"), F.col("id") % 50).alias("impr_id"),
        F.concat(F.lit("u"), F.col("id")).alias("user_id"),
        F.lit("c").alias("campaign_id"),
        F.lit(T0).alias("ts"),
        F.col("id").alias("position"),
    )
    rows.orderBy(F.desc("position")).repartition(7).write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
    start_first_arrival_landing(stream, str(tmp_path / "out"), str(tmp_path / "cp"), ("position",), {"availableNow": True}).awaitTermination()
    got = {(r.impr_id, r.user_id) for r in read_landed(spark, str(tmp_path / "out")).collect()}
    assert got == {(f"i{i}", f"u{i}") for i in range(50)}


def _records(spark, rows, topic):
    import json as _json

    from pyspark.sql import functions as F

    fields = ["impr_id", "user_id", "campaign_id", "ts"] if topic == "impressions" else ["click_id", "impr_id", "user_id", "ts"]
    out = []
    for offset, row in enumerate(rows):
        doc = {k: v for k, v in zip(fields, row) if v is not None}
        key = row[0].encode() if row[0] is not None else None
        out.append((key, _json.dumps(doc).encode(), topic, 0, offset, None))
    return spark.createDataFrame(out, schemas.MESSAGE).withColumn("timestamp", F.current_timestamp())
