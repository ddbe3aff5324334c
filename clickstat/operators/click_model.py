"""How likely an impression is to be clicked, from the clicked shares of its campaign and its user.

A share of few impressions says little. It is drawn towards the overall share by as many imagined
impressions as the spread between campaigns (or users) calls for; if they differ no more than
chance makes them, a level has no say at all. The levels add up as log-odds. The model is a table
of one row per campaign and user, so it is trained, saved and applied by Spark whatever its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVELS = ("campaign_id", "user_id")
# With at most this many imagined impressions, clearly different campaigns keep their order.
MOST_PRIOR = 200.0
MODEL = "level string, id string, effect double"


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def time_cut(rows: DataFrame, share: float) -> int | None:
    """The largest ``ts`` with less than ``share`` of the rows before it; None without rows.

    Found among minutes first and then within one minute, so only counts are sorted.
    """
    minutes = rows.groupBy(F.floor(F.col("ts") / 60_000).alias("minute")).count().toPandas().sort_values("minute")
    if minutes.empty:
        return None
    needed, before = share * minutes["count"].sum(), minutes["count"].cumsum() - minutes["count"]
    last = int((before < needed).sum()) - 1
    inside = rows.where(F.floor(F.col("ts") / 60_000) == int(minutes["minute"].iloc[last])).groupBy("ts").count().toPandas().sort_values("ts")
    earlier = before.iloc[last] + inside["count"].cumsum() - inside["count"]
    return int(inside["ts"][earlier < needed].max())


def train(rows: DataFrame) -> DataFrame:
    """The model (``level``, ``id``, ``effect``) of impressions with ``clicked``; ``id`` is null for the overall share."""
    total = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("clicked").alias("k")).first()
    overall = (total["k"] + 0.5) / (total["n"] + 1)
    base = F.lit(overall)
    model = rows.sparkSession.range(1).select(F.lit("all").alias("level"), F.lit(None).cast("string").alias("id"), _log_odds(base).alias("effect"))
    for level in LEVELS:
        groups = rows.where(F.col(level).isNotNull()).groupBy(F.col(level).alias("id")).agg(F.count(F.lit(1)).alias("n"), F.count_if("clicked").alias("k"))
        spread = groups.agg(
            F.count(F.lit(1)).alias("groups"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n").cast("double")).alias("squares"),
            F.sum(F.col("n") * F.pow(F.col("k") / F.col("n") - base, F.lit(2))).alias("between"),
        ).first()
        free = spread["n"] - spread["squares"] / spread["n"] if spread["n"] else 0
        variance = (spread["between"] - (spread["groups"] - 1) * overall * (1 - overall)) / free if free else 0
        if variance <= 0:
            continue
        prior = min(max(overall * (1 - overall) / variance - 1, 1.0), MOST_PRIOR if level == "campaign_id" else float("inf"))
        share = (F.col("k") + prior * base) / (F.col("n") + prior)
        model = model.unionByName(groups.select(F.lit(level).alias("level"), "id", (_log_odds(share) - _log_odds(base)).alias("effect")))
    return model


def score(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Adds ``probability``; unknown and null campaigns and users count as average ones."""
    odds = F.lit(model.where("level = 'all'").first()["effect"])
    for level in LEVELS:
        effects = model.where(F.col("level") == level).select(F.col("id").alias(level), F.col("effect").alias(f"{level}_effect"))
        rows = rows.join(effects, level, "left")
        odds = odds + F.coalesce(f"{level}_effect", F.lit(0.0))
    return rows.withColumn("probability", 1 / (1 + F.exp(-odds))).drop(*(f"{level}_effect" for level in LEVELS))
