"""Removal of long lines that many documents repeat, such as licence texts and menus.

``LineRuns`` remembers which lines earlier batches of documents held. It keeps sorted runs
of line hashes on levels: each batch is merged against the runs, lines that are settled
there are left out (an anti-join), and the rest becomes a new run. When a level holds
``fanout`` runs, they are compacted into one run of the next level. Only hashes and
document ids are kept, never texts, and only DataFrame operations are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstat.session import shared_root

SPACES = " \t\n\x0b\f\r"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class LineRuns:
    """Levelled sorted runs with, for each line, the number of documents and the largest document id.

    ``settled_at`` is the number of documents from which the exact count no longer matters.
    """

    def __init__(self, settled_at: int, fanout: int = 3) -> None:
        self.settled_at, self.fanout = settled_at, fanout
        self.levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> None:
        """Adds a batch with the columns ``line`` and ``doc``. All lines of a document must come in one batch."""
        shared_root(lines.sparkSession)
        run = lines.distinct().groupBy("line").agg(F.count(F.lit(1)).alias("docs"), F.max("doc").alias("last"))
        if self.levels:
            settled = self.lines().where(F.col("docs") >= self.settled_at).select(F.col("line").alias("known"), F.col("last").alias("known_last"))
            run = run.join(settled.hint("merge"), (F.col("line") == F.col("known")) & (F.col("last") <= F.col("known_last")), "left_anti")
        self._put(run.sortWithinPartitions("line").checkpoint(), 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._put(_merged(full).sortWithinPartitions("line").checkpoint(), level + 1)

    def lines(self) -> DataFrame:
        """Every line of all runs once: ``line``, ``docs`` (exact below ``settled_at``) and ``last``."""
        return _merged([run for level in self.levels for run in level])


def _merged(runs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, runs).groupBy("line").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in small form; other letters keep their case."""
    bare = F.btrim(line, F.lit(SPACES))
    # lower() is the fast way, and right where a line has ASCII only.
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, _CAPITALS, _SMALL))


def drop_repeated_lines(docs: DataFrame, text: str, key: str, min_docs: int = 5, min_chars: int = 40, batches: int = 4, report: str = "line_dedup") -> DataFrame:
    """``docs`` with every line removed that ``min_docs`` documents share, except in the one with the largest ``key``.

    Lines are compared by ``line_key`` and count from ``min_chars`` characters on. The other
    lines stay as they are. The struct column ``report`` holds ``n_lines`` before the removal
    and ``n_dropped``; a column of that name is replaced, all others pass through.

    A null or empty text is one empty line and comes back as an empty text. Rows that repeat
    a key count as one document. A row with a null key keeps all its lines.
    """
    rows = docs.select(F.struct(*(c for c in docs.columns if c != report)).alias("row"))
    body = F.coalesce(F.col("row")[text], F.lit(""))
    rows = rows.select("row", F.col("row")[key].alias("doc"), F.xxhash64(body).alias("body"))
    exploded = rows.select("doc", "body", F.posexplode(F.split(body, "\n")).alias("at", "text"))
    keyed = exploded.where(F.octet_length("text") >= min_chars).select("doc", "body", "at", line_key(F.col("text")).alias("text"))
    shared_root(docs.sparkSession)
    lines = keyed.where(F.char_length("text") >= min_chars).select("doc", "body", "at", F.xxhash64("text").alias("line")).checkpoint()

    runs = LineRuns(min_docs)
    for batch in range(batches):
        runs.add(lines.where(F.pmod(F.xxhash64("doc"), F.lit(batches)) == batch).select("line", "doc"))
    repeated = runs.lines().where(F.col("docs") >= min_docs).select("line", "last")
    dropped = lines.join(repeated, "line").where(F.col("doc") < F.col("last")).groupBy("doc", "body").agg(F.sort_array(F.collect_set("at")).alias("dropped"))

    found = rows.join(dropped, ["doc", "body"], "left").withColumn("dropped", F.coalesce("dropped", F.array().cast("array<int>")))
    parts = F.split(body, "\n")
    # The kept stretches lie between one dropped line and the next.
    edges = F.concat(F.array(F.lit(-1)), F.col("dropped"), F.array(F.size("parts")))
    stretches = F.transform(F.sequence(F.lit(1), F.size("dropped") + 1), lambda i: F.slice("parts", F.get("edges", i - 1) + 2, F.get("edges", i) - F.get("edges", i - 1) - 1))
    kept = F.when(F.size("dropped") == 0, body).otherwise(F.array_join(F.flatten(stretches), "\n"))
    found = found.withColumn("parts", parts).withColumn("edges", edges)
    columns = [kept.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns if c != report]
    return found.select(*columns, F.struct(F.size("parts").cast("long").alias("n_lines"), F.size("dropped").cast("long").alias("n_dropped")).alias(report))
