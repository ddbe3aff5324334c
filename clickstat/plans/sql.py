"""The click-through query in Spark SQL over named views.

For teams that keep their queries as SQL: the event tables are registered as
temporary views and the query text runs through ``spark.sql``. Catalyst plans it the
same way as the DataFrame form in ``clickstat.plans.ctr``.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from clickstat.session import use_utc
from clickstat.sources.tables import register_tables

CTR_BY_CAMPAIGN_SPARK_SQL = (Path(__file__).resolve().parent / "ctr_spark_sql.sql").read_text()


def ctr_by_campaign_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-campaign, per-window click-through rate from the SQL text over registered views."""
    use_utc(spark)
    register_tables(spark, tables_dir, ("impressions", "ad_clicks"))
    return spark.sql(CTR_BY_CAMPAIGN_SPARK_SQL)
