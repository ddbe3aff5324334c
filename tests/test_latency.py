import pyarrow.parquet as pq

from clickstat.plans.latency import window_finalization_latency
from tests.conftest import tables_dir


def _first_release(path, threshold):
    best = None
    for ts in pq.read_table(path, columns=["ts"]).column("ts").to_pylist():
        if ts is not None:
            best = ts if best is None else max(best, ts)
            if best >= threshold:
                return best
    return None


def test_latency_matches_a_sequential_scan(spark):
    folder = tables_dir("sf0.001")
    rows = window_finalization_latency(spark, folder).collect()
    assert rows
    checked = 0
    for r in rows[:: max(1, len(rows) // 15)]:
        end_ms = int(r.window_end.timestamp() * 1000)
        # The join and the window each wait until the watermark is past their time, by 1 ms.
        threshold = end_ms + 15_000 + 5_000 + 2
        imp = _first_release(f"{folder}/impressions.parquet", threshold)
        clk = _first_release(f"{folder}/ad_clicks.parquet", threshold)
        got_imp = int(r.impressions_released_at.timestamp() * 1000) if r.impressions_released_at else None
        got_clk = int(r.clicks_released_at.timestamp() * 1000) if r.clicks_released_at else None
        assert (got_imp, got_clk) == (imp, clk)
        if imp is not None and clk is not None:
            assert r.latency_ms == max(imp, clk) - end_ms >= 20_002
        else:
            assert r.latency_ms is None
        checked += 1
    assert checked >= 10
