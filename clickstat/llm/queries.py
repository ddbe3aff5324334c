"""The operators of this package over the tables of a folder, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstat.llm import byte_bpe, decontamination, language_id, line_dedup, page_text, periodic_runs, personal_data, quality, repeated_passages, ring_sharding, simhash, token_alignment, toxicity
from clickstat.sources.tables import table_path


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents that models never learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = read_documents(spark, tables_dir)
    filters = language_id.learn(docs.where(~held_out(F.col("doc_id"))), "text", "lang", "doc_id")
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_id.predict(spark, filters, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the long lines that five or more documents share."""
    found = line_dedup.drop_repeated_lines(read_documents(spark, tables_dir).select("doc_id", "text"), "text", "doc_id")
    return found.select("doc_id", "line_dedup.n_lines", "line_dedup.n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, named by its smallest document id."""
    found = simhash.group_near_duplicates(read_documents(spark, tables_dir), "text", "doc_id")
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("group").alias("component_id"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again.

    The vocabulary lies in ``tokenizer_dir``, by default the folder named by TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    codec = byte_bpe.Codec(byte_bpe.read_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken")))
    ids = read_documents(spark, tables_dir).select("doc_id", byte_bpe.encode(spark, codec, F.col("text")).alias("ids"))
    texts = ids.select("doc_id", "ids", byte_bpe.decode(spark, codec, F.col("ids")).alias("decoded"))
    return texts.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts of every document and whether it is good enough to keep."""
    docs, labels = read_documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "labels"))
    model = quality.learn(docs, "text", "doc_id", labels, "quality")
    counted = docs.select("doc_id", quality.rule_counts(F.col("text")).alias("counts"))
    judged = counted.select("doc_id", "counts", quality.fails_rules(F.col("counts")).alias("base_failed"), quality.is_usual(spark, model, F.col("counts")).alias("usual"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *(F.col("counts")[name].alias(name) for name in names), "base_failed", (~F.col("base_failed") & F.col("usual")).alias("kept"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the documents that are not held out."""
    docs, labels = read_documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "labels"))
    model = toxicity.learn(docs.where(~held_out(F.col("doc_id"))), "text", "doc_id", labels.where(~held_out(F.col("doc_id"))), "toxic")
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shards whose row counts differ by one at most."""
    body = F.coalesce(F.col("text"), F.lit(""))
    docs = read_documents(spark, tables_dir).select("doc_id", (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body.cast("binary")).alias("text_crc32"))
    placed = ring_sharding.place(docs, "doc_id", 8, [F.col("text_crc32"), F.col("size")])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "place.shard", "place.slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that give away an item of the benchmark, with the item."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    found = decontamination.find_leaks(read_documents(spark, tables_dir), "text", "doc_id", benchmark, "text", "item_id")
    return found.select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), "cosine", "common")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, the places of all spans, and a digest of the text without them."""
    found = personal_data.find_personal_data(read_documents(spark, tables_dir), "text", "doc_id")
    names = F.array(*map(F.lit, personal_data.KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    by_pattern = F.filter("spans", lambda s: s["kind"] < personal_data.KINDS.index("term"))
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(i)).cast("long").alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(written(by_pattern), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"), F.sha2("redacted", 256).alias("redacted_sha256"))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 100 bytes or more that stand earlier in the collection."""
    found = repeated_passages.remove_repeats(read_documents(spark, tables_dir), "text", "doc_id")
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", (F.length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def periodic_runs_of(docs: DataFrame) -> DataFrame:
    """For each of ``docs`` (``doc_id``, ``text``): its self-repeating stretches, the strongest of them, and the text without the repetitions."""
    found = docs.select("doc_id", periodic_runs.find_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    # Runs are in order, so of equally strong ones the first stays.
    stronger = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    best = F.aggregate(F.slice("runs", 2, F.greatest(F.size("runs") - 1, F.lit(0))), F.get("runs", F.lit(0)), lambda best, run: F.when(stronger(best, run), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period", F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256"
    )


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, without what its site repeats on other pages."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url", "html")
    return page_text.with_main_text(pages, "url", "html", "text").select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers correspond in every document.

    Both vocabularies lie in ``tokenizer_dir``, by default the folder named by TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    found = token_alignment.align(read_documents(spark, tables_dir), "text", "doc_id", *files)
    groups = F.when(F.col("n_groups") > 0, F.sha2("token_groups", 256)).otherwise(F.lit("")).alias("groups_sha256")
    counted = token_alignment.with_link_counts(found.select("doc_id", "n_a", "n_b", "n_groups", "links", groups))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
