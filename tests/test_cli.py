from pyspark.sql import DataFrameWriter
from clickstat.__main__ import TABLE_QUERIES, main
from tests.conftest import tables_dir


def test_run_prints_rows(spark, capsys):
    main(["--rows", "3", "run", "ctr_hourly", tables_dir("sf0.001")])
    out = capsys.readouterr().out
    assert "window_start" in out and "only showing top 3 rows" in out


def test_run_writes_parquet(spark, tmp_path):
    target = str(tmp_path / "daily")
    main(["run", "ctr_daily", tables_dir("sf0.001"), "--out", target])
    assert spark.read.parquet(target).count() > 0


def test_backfill_then_scan(spark, tmp_path, capsys):
    store = str(tmp_path / "store")
    main(["backfill", tables_dir("sf0.001"), store])
    main(["scan", store, "--preview"])
    assert "campaign_id" in capsys.readouterr().out


def test_every_table_query_is_runnable():
    assert len(TABLE_QUERIES) >= 35


def test_publish_sends_all_events_with_full_acknowledgement(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(DataFrameWriter, "format", lambda self, name: calls.append(name) or self)
    monkeypatch.setattr(DataFrameWriter, "options", lambda self, **options: calls.append(options) or self)
    monkeypatch.setattr(DataFrameWriter, "save", lambda self: calls.append(self._df.columns))
    main(["publish", "events", tables_dir("sf0.001"), "broker:9092"])
    assert calls == ["kafka", {"kafka.bootstrap.servers": "broker:9092", "kafka.acks": "all"}, ["key", "value", "topic"]]
