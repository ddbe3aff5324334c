"""Landing the first arrival of each impression id, once, from a stream.

Streaming state could remember an id only until the watermark passes it; an id reused much
later would then pass again. The landed table is the memory instead: each micro-batch is cut
to the first row of every id, checked against the ids already landed and then appended, so an
id lands at most once however far apart its rows are, and the stream itself keeps no state.
Every batch lands in its own ``batch_id=N`` directory, finished by a ``_SUCCESS`` marker: a
batch replayed after a failure finds its marker and is skipped, or replaces its own
unfinished attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickstat.sources.files import path_exists

EVENT_COLUMNS = ("impr_id", "user_id", "campaign_id", "ts")


def first_rows(events: DataFrame, arrival: tuple[str, ...]) -> DataFrame:
    """The row of each ``impr_id`` that comes first by the columns ``arrival``; rows without an id or a time are dropped."""
    timed = events.where(F.col("impr_id").isNotNull() & F.col("ts").isNotNull())
    if not arrival:
        return timed.select(*EVENT_COLUMNS).dropDuplicates(["impr_id"])
    first = F.min_by(F.struct(*EVENT_COLUMNS), F.struct(*arrival))
    return timed.groupBy("impr_id").agg(first.alias("first")).select("first.*")


def _land_batch(output_dir: str, arrival: tuple[str, ...]):
    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{output_dir}/batch_id={batch_id}"
        if path_exists(spark, f"{target}/_SUCCESS"):
            return
        fresh = first_rows(batch, arrival)
        if path_exists(spark, output_dir):
            landed = spark.read.parquet(output_dir).where(F.col("batch_id") < batch_id).select("impr_id")
            fresh = fresh.join(landed, "impr_id", "left_anti")
        fresh.write.mode("overwrite").parquet(target)

    return land


def start_first_arrival_landing(
    impressions: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    arrival: tuple[str, ...] = (),
    trigger: dict | None = None,
) -> StreamingQuery:
    """Continuously appends the first arrival of each ``impr_id`` to ``output_dir``.

    ``arrival`` names the columns that order rows within a micro-batch, such as a topic's
    append time and offset. Without it, any row of an id's first batch may land.
    """
    return (
        impressions.writeStream.foreachBatch(_land_batch(output_dir, arrival))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"processingTime": "30 seconds"}))
        .start()
    )


def read_landed(spark, output_dir: str) -> DataFrame:
    """The landed impressions, without the batch directory column."""
    return spark.read.parquet(output_dir).drop("batch_id")
