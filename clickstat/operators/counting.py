"""Distinct counts of attributed impressions and clicks per campaign and time window.

Batch plans use ``count(DISTINCT ...)``, which Catalyst turns into an ``Expand`` and two
hash aggregations: the first groups by the id as well, so a busy campaign is spread over
many tasks, and only partial counts cross the second shuffle.

Streams cannot count distinct values directly. They use the same idea made explicit:
ids are first grouped by (window, campaign, kind, id), then counted per (window,
campaign). State is one small row per id and window rather than one growing set per
campaign, and the watermark evicts both levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstat.functions.time import epoch_millis, floor_millis

# Sliding windows are summed up in blocks of time that are this many windows long; few windows reach into two blocks.
WINDOWS_PER_BLOCK = 12


def ratio(numerator: str, denominator: str) -> Column:
    """``numerator / denominator`` as an unrounded double, null when the denominator is 0."""
    return F.try_divide(F.col(numerator).cast("double"), F.col(denominator).cast("double"))


def distinct_counts(df: DataFrame, keys: list[str], counted: dict[str, Column]) -> DataFrame:
    """Per group of ``keys``, the number of distinct non-null values of each ``counted`` column.

    Works on batch and streaming frames. On a stream, values are first grouped with their
    keys (one state row each) and then counted.
    """
    if not df.isStreaming:
        return df.groupBy(*keys).agg(*(F.count_distinct(c).alias(name) for name, c in counted.items()))
    kinds = F.array(*(F.struct(F.lit(name).alias("kind"), c.cast("string").alias("id")) for name, c in counted.items()))
    ids = df.select(*keys, F.inline(kinds))
    level1 = ids.groupBy(*keys, "kind", "id").agg(F.count(F.lit(1)).alias("n"))
    return level1.groupBy(*keys).agg(
        *(F.count_if((F.col("kind") == name) & F.col("id").isNotNull()).alias(name) for name in counted)
    )


def window_ctr(
    pairs: DataFrame,
    window: str = "30 seconds",
    slide: str | None = None,
    sketch_bits: int | None = None,
) -> DataFrame:
    """Impressions, clicks and ``ctr = clicks / impressions`` per campaign and window.

    ``pairs`` comes from ``attribute_clicks``; windows are on the impression's time and
    aligned to the epoch. With ``sketch_bits`` the two counts are estimates from HyperLogLog
    sketches of up to 2 ** ``sketch_bits`` registers, which stay small for small groups.
    """
    w = F.window("impr_time", window, slide) if slide else F.window("impr_time", window)
    keyed = pairs.withColumn("window", w)
    if sketch_bits is not None:
        counted = keyed.groupBy("window", "campaign_id").agg(
            *(
                F.hll_sketch_estimate(F.hll_sketch_agg(column, sketch_bits)).alias(name)
                for column, name in (("impr_id", "impressions"), ("click_id", "clicks"))
            )
        )
    else:
        counted = distinct_counts(
            keyed, ["window", "campaign_id"], {"impressions": F.col("impr_id"), "clicks": F.col("click_id")}
        )
    return counted.select(
        "campaign_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.col("impressions").cast("long").alias("impressions"),
        F.col("clicks").cast("long").alias("clicks"),
        ratio("clicks", "impressions").alias("ctr"),
    )


def _every(first: Column, last: Column, size_ms: int) -> Column:
    """A row for each ``size_ms`` from ``first`` to ``last``, both included."""
    return F.explode(F.sequence(first, last, F.lit(size_ms).cast("long")))


def sliding_ctr(pairs: DataFrame, step_ms: int, steps: int) -> DataFrame:
    """As ``window_ctr`` over windows of ``steps`` steps, one of which starts at every step.

    Ids are filed once per step and not once per window. In order of time, each step of an id
    adds the windows that its step before did not reach, so every window counts it once. Ids that
    add the same windows are counted before these windows are listed, so what goes on from there
    grows with the steps that campaigns have, not with the ids.
    """
    kinds = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_id").cast("string").alias("id")) for kind in ("impr", "click")))
    # The join needs impr_time anyway; with impr_ts, every impression would carry its time twice.
    step = floor_millis(epoch_millis("impr_time"), step_ms)
    seen = pairs.select("campaign_id", step.alias("step"), F.inline(kinds)).where("id IS NOT NULL").distinct()
    before = F.lag("step").over(Window.partitionBy("campaign_id", "kind", "id").orderBy("step"))
    first = F.greatest(F.col("step") - step_ms * (steps - 1), before + step_ms)
    added = seen.withColumn("first", first).groupBy("campaign_id", "first", "step").agg(
        F.count_if(F.col("kind") == "impr").alias("impressions"), F.count_if(F.col("kind") == "click").alias("clicks")
    )
    # Windows are listed where they are summed up: by campaign and block of time, so that a busy campaign is spread over many tasks.
    block_ms = step_ms * steps * WINDOWS_PER_BLOCK
    blocks = _every(floor_millis("first", block_ms), floor_millis("step", block_ms), block_ms)
    dealt = added.withColumn("block", blocks).repartition("campaign_id", "block")
    starts = _every(F.greatest("first", "block"), F.least("step", F.col("block") + block_ms - step_ms), step_ms)
    counted = dealt.withColumn("start", starts).groupBy("campaign_id", "block", "start").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")
    )
    return counted.select(
        "campaign_id",
        F.timestamp_millis("start").alias("window_start"),
        F.timestamp_millis(F.col("start") + step_ms * steps).alias("window_end"),
        "impressions",
        "clicks",
        ratio("clicks", "impressions").alias("ctr"),
    )


def window_ctr_all(joined: DataFrame, window: str = "30 seconds") -> DataFrame:
    """Attributed clicks over all impressions shown, per campaign and window.

    ``joined`` is a left attribution join (``how="left"``) of impressions with a time.
    """
    keyed = joined.withColumn("window", F.window("impr_time", window))
    counted = distinct_counts(
        keyed,
        ["window", "campaign_id"],
        {
            "impressions": F.col("impr_id"),
            "clicks": F.when(F.col("matched"), F.col("click_id")),
        },
    )
    return counted.select(
        "campaign_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.col("impressions").cast("long").alias("impressions"),
        F.col("clicks").cast("long").alias("clicks"),
        ratio("clicks", "impressions").alias("ctr"),
    )
