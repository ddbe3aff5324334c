"""Language identification with n-gram filters that hold one bit per language.

All languages share one table of bit rows, a Bloom filter cut into slices. An n-gram sets
its language's bit in a few rows; to look it up, the same rows are combined with AND, which
gives every language that contains the n-gram in one step. A text's language is the one
with the most n-grams, after the hits that a filter of that fill gives by chance are taken
off. A tie goes to the first language in text order.

``predict`` is a column expression, so other columns and their names do not matter. A null
text and a text without a letter are ``und`` with score 0; so is every text if nothing
could be learned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstat.llm.texts import LETTERS, mixed, text_blocks

UNDETERMINED = "und"
GRAM_BYTES = 5
SLOT_BITS = 21


@dataclass(frozen=True)
class LanguageFilters:
    """Bit i of a row of ``rows`` (counted over its bytes) belongs to ``languages[i]``."""

    languages: tuple[str, ...]
    rows: np.ndarray
    hashes: int

    def lookup(self, grams: np.ndarray) -> np.ndarray:
        """A row of bits for each n-gram: the languages that contain it."""
        found = self.rows[_slots(grams, 0)]
        for i in range(1, self.hashes):
            found &= self.rows[_slots(grams, i)]
        return found

    def chance(self) -> np.ndarray:
        """How often each language's filter finds an n-gram that was never added."""
        fill = np.array([np.bitwise_and(self.rows[:, i // 8] >> (i % 8), 1).mean() for i in range(len(self.languages))])
        return fill**self.hashes


def _slots(grams: np.ndarray, which: int) -> np.ndarray:
    return (grams >> np.uint64(SLOT_BITS * which)) & np.uint64((1 << SLOT_BITS) - 1)


def _grams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams and their places. A blank may stand at either end of one, not inside."""
    folded = LETTERS[data]
    size = len(folded) - GRAM_BYTES + 1
    if size <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    letter = folded != 0x20
    inside = letter[1 : size + 1].copy()
    for i in range(2, GRAM_BYTES - 1):
        inside &= letter[i : size + i]
    places = np.flatnonzero(inside)
    codes = np.zeros(len(places), np.uint64)
    for i in range(GRAM_BYTES):
        codes = (codes << np.uint64(8)) | folded[places + i]
    return mixed(codes), places


def _count_grams(batches):
    for batch in batches:
        languages = batch["language"].to_numpy(zero_copy_only=False)
        for block in text_blocks(batch["text"]):
            grams, places = _grams(block.data)
            owner = languages[block.first + np.searchsorted(block.bounds, places, "right") - 1]
            for i in np.unique(owner):
                found, n = np.unique(grams[owner == i], return_counts=True)
                yield pa.RecordBatch.from_pydict({"language": np.full(len(found), i, np.int32), "gram": found.view(np.int64), "n": n.astype(np.int64)})


def learn(docs: DataFrame, text: str, language: str, key: str, docs_per_language: int = 3000, min_count: int = 3, min_share: float = 0.2, hashes: int = 3) -> LanguageFilters:
    """Filters from about ``docs_per_language`` documents of each language at most, picked by a hash of ``key``.

    An n-gram belongs to a language if it occurs ``min_count`` times there and is at least
    ``min_share`` times as frequent as in the language where it is most frequent; this keeps
    quoted foreign passages and wrong labels out. A null text or language teaches nothing.
    Only the finished filter table, whose size is fixed, comes to the driver.
    """
    known = docs.select(F.col(text).alias("text"), F.col(language).alias("name"), F.col(key).alias("key")).where("text is not null and name is not null")
    totals = {row["name"]: row["count"] for row in known.groupBy("name").count().collect()}
    names = sorted(totals)
    if not names:
        return LanguageFilters((), np.zeros((1 << SLOT_BITS, 1), np.uint8), hashes)
    spark = docs.sparkSession
    share = spark.createDataFrame([(name, i, min(1.0, docs_per_language / totals[name])) for i, name in enumerate(names)], "name string, language int, share double")
    draw = F.pmod(F.xxhash64("key", F.lit("language sample")), F.lit(1 << 30)) / (1 << 30)
    sample = known.join(F.broadcast(share), "name").where(draw < F.col("share")).select("language", "text")

    counts = sample.mapInArrow(_count_grams, "language int, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    sums = counts.groupBy("language").agg(F.sum("n").alias("all"))
    rates = counts.join(F.broadcast(sums), "language").withColumn("rate", F.col("n") / F.col("all"))
    most = F.max("rate").over(Window.partitionBy("gram"))
    kept = rates.withColumn("most", most).where((F.col("n") >= min_count) & (F.col("rate") >= min_share * F.col("most")))
    slots = F.array(*(F.shiftrightunsigned("gram", SLOT_BITS * i).bitwiseAND(F.lit((1 << SLOT_BITS) - 1)) for i in range(hashes)))
    plane, bit = F.floor(F.col("language") / 8).cast("int"), F.expr("shiftleft(1, language % 8)")
    table = kept.select(plane.alias("plane"), bit.alias("bit"), F.explode(slots).alias("slot")).groupBy("slot", "plane").agg(F.bit_or("bit").alias("bits")).toPandas()
    rows = np.zeros((1 << SLOT_BITS, -(-len(names) // 8)), np.uint8)
    rows[table["slot"], table["plane"]] = table["bits"]
    return LanguageFilters(tuple(names), rows, hashes)


def scores(filters: LanguageFilters, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text: the best language's index (-1: none), its corrected share of the n-grams, and whether it has a letter."""
    size, chance = len(filters.languages), filters.chance()
    best, share = np.full(len(texts), -1), np.zeros(len(texts))
    letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
    masks = np.arange(256)[:, None] >> np.arange(8) & 1
    for block in text_blocks(texts):
        grams, places = _grams(block.data)
        owner = np.searchsorted(block.bounds, places, "right") - 1
        found = filters.lookup(grams)
        hits = np.hstack([np.bincount(owner * 256 + found[:, i], minlength=256 * len(block)).reshape(-1, 256) @ masks for i in range(found.shape[1])])[:, :size]
        total = np.bincount(owner, minlength=len(block))[:, None]
        rows = slice(block.first, block.first + len(block))
        if size:
            true = np.clip((hits - total * chance) / np.maximum(total * (1 - chance), 1e-9), 0, 1)
            best[rows], share[rows] = true.argmax(axis=1), true.max(axis=1)
    return best, share, letters


def predict(spark: SparkSession, filters: LanguageFilters, text: Column) -> Column:
    """A struct of ``language`` and ``score``: the share of the text's n-grams that the language has."""
    shared = spark.sparkContext.broadcast(filters)

    @F.arrow_udf("struct<language: string, score: double>")
    def language_of(texts: pa.Array) -> pa.Array:
        best, share, letters = scores(shared.value, texts)
        names = np.array([*shared.value.languages, UNDETERMINED], object)
        known = letters & (best >= 0)
        return pa.StructArray.from_arrays([pa.array(names[np.where(known, best, -1)], pa.string()), pa.array(np.where(known, share, 0.0))], ["language", "score"])

    return language_of(text)
