"""How many rows of each input a continuous job drops as late, from its progress reports.

Spark reports dropped rows for each stateful step, but the join that attributes clicks takes in
both inputs and reports one number. With ``counted`` each input passes a step of its own first.
It drops exactly the rows that the join would drop, since both compare with the same watermark,
and lets all others through: every row gets an id of its own, so none is a duplicate. That step
keeps a row's id until the watermark passes it, a few seconds on a live stream.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from clickstat.config import DEFAULT, CtrSettings
from clickstat.operators.attribution import click_side, impression_side, join_sides
from clickstat.operators.counting import window_ctr
from clickstat.sources.files import path_exists

_STEP = "dedupeWithinWatermark"
INPUTS = ("impressions", "ad_clicks")
_REPORT = "trigger long, table_name string, input_rows long, dropped_rows long"


def counted(side: DataFrame) -> DataFrame:
    """A watermarked input whose late rows are dropped, and reported, by a step of its own."""
    return side.withColumn("row_id", F.uuid()).dropDuplicatesWithinWatermark(["row_id"]).drop("row_id")


def counted_ctr_stream(impressions: DataFrame, clicks: DataFrame, settings: CtrSettings = DEFAULT) -> DataFrame:
    """The rows of ``clickstat.streaming.queries.ctr_stream``, with late rows reported for each input."""
    sides = (
        impression_side(impressions.where(F.col("ts").isNotNull()), settings.watermark_delay),
        click_side(clicks.where(F.col("ts").isNotNull()), settings.watermark_delay),
    )
    return window_ctr(join_sides(*map(counted, sides), settings.attribution_ms).drop("click_time"), settings.window)


def late_rows_of(progress) -> list[tuple[int, str, int, int]]:
    """Trigger, input, rows read and rows dropped, for a trigger that read rows; both reports name impressions first."""
    read = [source.numInputRows for source in progress.sources]
    dropped = [step.numRowsDroppedByWatermark for step in progress.stateOperators if step.operatorName == _STEP]
    if not any(read) or len(dropped) != len(INPUTS):
        return []
    return [(progress.batchId, *row) for row in zip(INPUTS, read, dropped, strict=True)]


class LateRowLog(StreamingQueryListener):
    """Writes the late rows of each trigger of the query called ``query_name`` to ``folder``.

    Add it with ``spark.streams.addListener`` before the query starts. The log grows while the job runs; a
    trigger that runs again after a failure replaces its entry.
    """

    def __init__(self, spark: SparkSession, query_name: str, folder: str) -> None:
        self._spark, self._name, self._folder = spark, query_name, folder
        self.ended = threading.Event()
        self._run = None

    def onQueryStarted(self, event):
        if event.name == self._name:
            self._run = event.runId

    def onQueryProgress(self, event):
        rows = late_rows_of(event.progress) if event.progress.name == self._name else []
        if rows:
            self._spark.createDataFrame(rows, _REPORT).coalesce(1).write.mode("overwrite").parquet(f"{self._folder}/batch={rows[0][0]}")

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        if event.runId == self._run:
            self.ended.set()


def read_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The log so far: ``trigger``, ``table_name``, ``input_rows`` and ``dropped_rows``."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], _REPORT)
    return spark.read.schema(_REPORT).parquet(folder).select("trigger", "table_name", "input_rows", "dropped_rows")
