"""Synthetic clicks for load tests, derived from a real impression table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstat.operators.generation import CLICK_PROBABILITY, MAX_CLICK_DELAY_S, derive_clicks, with_copy_key
from clickstat.session import use_utc
from clickstat.sources.tables import read_impressions

DEFAULT_SEED = 42


def click_generation(
    spark: SparkSession,
    tables_dir: str,
    seed: int = DEFAULT_SEED,
    probability: float = CLICK_PROBABILITY,
    max_delay_s: int = MAX_CLICK_DELAY_S,
) -> DataFrame:
    """Clicks for the impressions of ``tables_dir`` under the simulator's rules."""
    use_utc(spark)
    impressions = with_copy_key(read_impressions(spark, tables_dir))
    return derive_clicks(impressions, F.col("row_key"), seed, probability, max_delay_s)
