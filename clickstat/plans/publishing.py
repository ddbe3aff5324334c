"""Turning events and results into keyed JSON messages for topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstat.config import DEFAULT, CtrSettings
from clickstat.plans.ctr import ctr_by_campaign
from clickstat.session import use_utc
from clickstat.sinks.topics import encode_events, encode_results
from clickstat.sources.tables import read_clicks, read_impressions

RESULTS_TOPIC = "ctr_results"


def event_publish(spark: SparkSession, tables_dir: str, timed_only: bool = False) -> DataFrame:
    """Impressions keyed by ``impr_id`` to topic ``impressions``, clicks by ``click_id`` to ``clicks``.

    Returns the messages; ``clickstat.sinks.topics.publish`` sends them. ``timed_only`` sets rows
    without a time aside, on which the continuous job would fail.
    """
    use_utc(spark)
    kept = F.col("ts").isNotNull() | F.lit(not timed_only)
    impressions = encode_events(read_impressions(spark, tables_dir).where(kept), "impr_id", "impressions")
    clicks = encode_events(read_clicks(spark, tables_dir).where(kept), "click_id", "clicks")
    return impressions.unionByName(clicks)


def ctr_results_publish(
    spark: SparkSession, tables_dir: str, topic: str = RESULTS_TOPIC, settings: CtrSettings = DEFAULT
) -> DataFrame:
    """Click-through rows as messages keyed by campaign and window, for ``topic``."""
    return encode_results(ctr_by_campaign(spark, tables_dir, settings), topic)
