"""Late rows are reported for each input while the job runs, and dropped as the plain query drops them."""

import pytest

from clickstat import schemas
from clickstat.sources.tables import stream_table
from clickstat.streaming import drops, queries
from tests.conftest import rows_of

START = 1_772_409_600_000


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Five triggers of made-up events a minute apart; from the fourth on some come minutes late."""
    root = tmp_path_factory.mktemp("events")
    for i in range(5):
        at, late = START + i * 60_000, i > 2
        impressions = [(f"i{i}-{k}", "u", "c", at + k * 1000) for k in range(9)] + [(None, "u", "c", None)]
        impressions += [(f"late{i}-{k}", "u", "c", at - 170_000) for k in range(3 * late)]
        clicks = [(f"c{i}-{k}", f"i{i}-{k}", "u", at + k * 1000 + 5) for k in range(5)] + [("x", "late3-0", "u", at - 169_000)] * (2 * late)
        for name, rows in (("impressions", impressions), ("ad_clicks", clicks)):
            spark.createDataFrame(rows, schemas.TABLE_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(str(root / name))
    return {name: str(root / name) for name in ("impressions", "ad_clicks")}


def run(spark, tmp_path, folders, name, result):
    streams = [stream_table(spark, folder, table, max_files_per_trigger=1) for table, folder in folders.items()]
    out = str(tmp_path / name)
    writer = result(*streams).writeStream.queryName(name).format("parquet").option("checkpointLocation", f"{out}-checkpoint")
    writer.trigger(availableNow=True).start(out).awaitTermination()
    return spark.read.parquet(out)


def test_each_input_reports_its_late_rows(spark, tmp_path, folders):
    log = str(tmp_path / "log")
    assert drops.read_late_rows(spark, log).count() == 0
    listener = drops.LateRowLog(spark, "counted", log)
    spark.streams.addListener(listener)
    try:
        counted = run(spark, tmp_path, folders, "counted", drops.counted_ctr_stream)
        assert listener.ended.wait(60)
    finally:
        spark.streams.removeListener(listener)
    got = sorted(tuple(row) for row in drops.read_late_rows(spark, log).collect())
    late = [0, 0, 0, 1, 1]
    assert got == sorted(row for i in range(5) for row in ((i, "ad_clicks", 5 + 2 * late[i], 2 * late[i]), (i, "impressions", 10 + 3 * late[i], 3 * late[i])))
    assert rows_of(counted) == rows_of(run(spark, tmp_path, folders, "plain", queries.ctr_stream))
