"""Load generation with the traffic simulator's rules, as column expressions.

Nothing runs on the driver and no clock is read: every value is drawn from the row's
own identity, so the same seed gives the same rows under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstat.functions.draws import draw_id, draw_u32, draw_unit

CLICK_PROBABILITY = 0.25
MAX_CLICK_DELAY_S = 10
# The simulator's traffic: five impressions a second, spread evenly over three campaigns.
IMPRESSIONS_PER_SECOND = 5
CAMPAIGNS = ("campaign-1", "campaign-2", "campaign-3")


def with_copy_key(df: DataFrame) -> DataFrame:
    """Adds ``row_key``, made of the row's content and a number that tells equal rows apart.

    It does not depend on files or partitions. Equal rows are counted, with a map-side
    combine, and written out again, so that each gets its own number.
    """
    columns = df.columns
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).cast("int").alias("copies"))
    numbered = counted.select(*columns, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return numbered.select(*columns, F.to_json(F.struct(*columns, "copy")).alias("row_key"))


def derive_clicks(
    impressions: DataFrame,
    row_key: Column,
    seed: int,
    probability: float = CLICK_PROBABILITY,
    max_delay_s: int = MAX_CLICK_DELAY_S,
    id_length: int = 8,
) -> DataFrame:
    """At most one click per impression row with an id and a time.

    A row is clicked with ``probability``; the click comes a uniform whole number of
    seconds from 0 to ``max_delay_s`` later, copies ``impr_id`` and ``user_id`` and gets
    a new ``click-`` id. ``row_key`` must differ between rows, so repeated rows decide
    independently. Stateless: no shuffle.
    """
    keyed = impressions.where(F.col("impr_id").isNotNull() & F.col("ts").isNotNull()).withColumn("row_key", row_key)
    clicked = keyed.where(draw_unit(seed, "click", F.col("row_key")) < F.lit(probability))
    delay = F.pmod(draw_u32(seed, "delay", F.col("row_key")), F.lit(max_delay_s + 1))
    return clicked.select(
        draw_id(seed, "click_id", F.col("row_key"), "click", id_length).alias("click_id"),
        F.col("impr_id"),
        F.col("user_id"),
        (F.col("ts") + delay * 1000).alias("ts"),
    )


def impressions_from_counter(
    counter: Column,
    seed: int,
    start_ms: int,
    rate_per_s: float = IMPRESSIONS_PER_SECOND,
    campaigns: tuple[str, ...] = CAMPAIGNS,
    id_length: int = 8,
    user_length: int = 6,
) -> list[Column]:
    """Impression columns for row number ``counter``: evenly spaced times, a uniform
    campaign, a new impression id and a new user id per row."""
    key = counter.cast("string")
    pick = F.pmod(draw_u32(seed, "campaign", key), F.lit(len(campaigns))) + 1
    return [
        draw_id(seed, "impr_id", key, "impr", id_length).alias("impr_id"),
        draw_id(seed, "user_id", key, "user", user_length).alias("user_id"),
        F.element_at(F.array(*(F.lit(c) for c in campaigns)), pick.cast("int")).alias("campaign_id"),
        (F.lit(start_ms) + F.floor(counter * F.lit(1000.0 / rate_per_s))).cast("long").alias("ts"),
    ]


def generate_impressions(
    spark: SparkSession,
    rows: int,
    seed: int,
    start_ms: int,
    rate_per_s: float = IMPRESSIONS_PER_SECOND,
    campaigns: tuple[str, ...] = CAMPAIGNS,
    partitions: int | None = None,
) -> DataFrame:
    """A load-test impression table of ``rows`` rows, built on the executors from ``spark.range``."""
    counter = spark.range(0, rows, 1, partitions)
    return counter.select(*impressions_from_counter(F.col("id"), seed, start_ms, rate_per_s, campaigns))


def generate_impression_stream(
    spark: SparkSession,
    rows_per_batch: int,
    seed: int,
    start_ms: int,
    rate_per_s: float = IMPRESSIONS_PER_SECOND,
    campaigns: tuple[str, ...] = CAMPAIGNS,
) -> DataFrame:
    """An endless impression stream: ``rows_per_batch`` new impressions per micro-batch.

    Uses the ``rate-micro-batch`` source, whose row counter drives the same draws as
    ``generate_impressions``, so a stream and a table with equal parameters agree.
    """
    source = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch).load()
    return source.select(*impressions_from_counter(F.col("value"), seed, start_ms, rate_per_s, campaigns))
