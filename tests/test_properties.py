"""Random small inputs against a brute-force reading of the attribution and counting rules."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickstat import schemas
from clickstat.operators.attribution import attribute_clicks
from clickstat.operators.counting import window_ctr, window_ctr_all
from clickstat.sources.topics import topic_options

T0 = 1_704_067_200_000
# Times cluster around window edges and the 15 s bound so that both ends are hit.
times = st.one_of(st.none(), st.sampled_from([0, 1, 14_999, 15_000, 15_001, 29_999, 30_000, 44_999, 45_000, 60_000]).map(lambda t: T0 + t))
ids = st.sampled_from(["a", "b", "c", None])
campaigns = st.sampled_from(["x", "y", "Y ", None])
impression = st.tuples(ids, st.sampled_from(["u1", "u2", None]), campaigns, times)
click = st.tuples(st.sampled_from(["k1", "k2", "k3", None]), ids, st.sampled_from(["u1", None]), times)


def brute(imps, clicks, all_impressions=False):
    groups = defaultdict(lambda: (set(), set()))
    if all_impressions:
        for impr_id, _, campaign, ts in imps:
            if ts is not None:
                key = (campaign, ts - ts % 30_000)
                groups[key]
                if impr_id is not None:
                    groups[key][0].add(impr_id)
    for impr_id, _, campaign, its in imps:
        for click_id, cimpr, _, cts in clicks:
            if impr_id is not None and impr_id == cimpr and its is not None and cts is not None and its <= cts <= its + 15_000:
                key = (campaign, its - its % 30_000)
                if not all_impressions and impr_id is not None:
                    groups[key][0].add(impr_id)
                if click_id is not None:
                    groups[key][1].add(click_id)
    out = set()
    for (campaign, start), (i, c) in groups.items():
        ratio = None if not i else round(len(c) / len(i), 9)
        out.add((campaign, start, len(i), len(c), ratio))
    return out


def spark_rows(df):
    return {
        (r.campaign_id, int(r.window_start.timestamp() * 1000), r.impressions, r.clicks, None if r.ctr is None else round(r.ctr, 9))
        for r in df.collect()
    }


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(impression, max_size=8), st.lists(click, max_size=8))
def test_ctr_matches_brute_force(spark, imps, clicks):
    i = spark.createDataFrame(imps, schemas.IMPRESSION)
    c = spark.createDataFrame(clicks, schemas.CLICK)
    assert spark_rows(window_ctr(attribute_clicks(i, c))) == brute(imps, clicks)
    shown = i.where("ts IS NOT NULL")
    assert spark_rows(window_ctr_all(attribute_clicks(shown, c, how="left"))) == brute(imps, clicks, True)


def test_topic_scan_replays_from_the_start_with_its_own_group():
    a = topic_options("broker:9092", "impressions")
    b = topic_options("broker:9092", "clicks")
    assert a["startingOffsets"] == b["startingOffsets"] == "earliest"
    assert a["subscribe"] == "impressions" and b["subscribe"] == "clicks"
    assert a["groupIdPrefix"] != b["groupIdPrefix"]
    assert "kafka.group.id" not in a
