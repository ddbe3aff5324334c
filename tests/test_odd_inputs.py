"""Inputs that are empty, stored in another way, or broken in unusual places."""

from clickstat import schemas
from clickstat.plans.generation import click_generation
from clickstat.plans.quality import duplicate_event_report, watermark_delay_sensitivity
from tests.conftest import rows_of, tables_dir


def test_reports_on_empty_tables(spark, tmp_path):
    for name in ("impressions", "ad_clicks"):
        spark.createDataFrame([], schemas.TABLE_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert {tuple(r)[1:] for r in duplicate_event_report(spark, str(tmp_path)).collect()} == {(0, 0, 0, 0)}
    assert {r.late_share for r in watermark_delay_sensitivity(spark, str(tmp_path)).collect()} == {None}


def test_generated_clicks_do_not_depend_on_files(spark, tmp_path):
    whole = tables_dir("sf0.001")
    spark.read.parquet(f"{whole}/impressions.parquet").repartition(5).write.parquet(f"{tmp_path}/impressions.parquet")
    assert rows_of(click_generation(spark, whole)) == rows_of(click_generation(spark, str(tmp_path)))
