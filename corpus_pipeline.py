"""From raw documents to token counts: five stages, each over all that the one before kept.

``run(spark, tables_dir)`` writes every stage as Parquet below the shared folder and reads
it again, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstat.llm import byte_bpe, decontamination, language_id, line_dedup, simhash
from clickstat.llm.queries import held_out, read_documents
from clickstat.session import fresh_dir
from clickstat.sources.tables import table_path

LEAST_LANGUAGE_SCORE = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without a letter and those whose letters fit no language that ``docs`` teaches."""
    filters = language_id.learn(docs.where(~held_out(F.col("doc_id"))), "text", "lang", "doc_id")
    found = docs.select(F.struct("*").alias("doc"), language_id.predict(spark, filters, F.col("text")).alias("found"))
    known = (F.col("found.language") != language_id.UNDETERMINED) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes long lines that five or more documents share out of all but one; ``n_chars`` follows the text."""
    found = line_dedup.drop_repeated_lines(docs, "text", "doc_id")
    return found.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies. Rows that repeat an id stay or go together."""
    groups = simhash.group_near_duplicates(docs, "text", "doc_id", shingle_words=4, radius=4)
    others = groups.where(F.col("doc_id") != F.col("group")).select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that give away an item of the benchmark."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    leaks = decontamination.find_leaks(docs, "text", "doc_id", benchmark, "text", "item_id")
    return docs.join(leaks.select(F.col("doc").alias("doc_id")).distinct(), "doc_id", "left_anti").select(docs.columns)


def count_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packed token ids of each document, their number, and whether they decode to the same text."""
    codec = byte_bpe.Codec(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    ids = docs.select("doc_id", "text", byte_bpe.encode(spark, codec, F.col("text")).alias("ids"))
    decoded = ids.select("doc_id", "ids", (byte_bpe.decode(spark, codec, F.col("ids")) == F.coalesce("text", F.lit(""))).alias("round_trip"))
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids", "round_trip")


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokenization", count_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last stage's rows for the documents of ``tables_dir``."""
    docs, root = read_documents(spark, tables_dir), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
