"""Runs and collapsed texts against a check of every start and period."""

import random

from pyspark.sql import functions as F

from clickstat.llm import periodic_runs


def plain_runs(words, min_words, repeats):
    """For every period, the longest stretches whose words repeat; the smallest period of a stretch counts."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_words, repeats * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def test_runs_equal_a_check_of_every_period(spark):
    draw = random.Random(5)
    texts = [None, "", " \n\t", "a", "a " * 11, "a " * 12, "a " * 3000, "a b " * 20, "x" * 5000]
    texts += [" ".join(draw.choices("ab", k=draw.randint(1, 120))) for _ in range(150)]
    for _ in range(60):
        phrase = draw.choices("abcdef", k=draw.randint(1, 20))
        body = draw.choices("abcdef", k=10) + phrase * draw.randint(2, 6) + phrase[: draw.randint(0, len(phrase))] + draw.choices("abcdef", k=10)
        texts.append("\n".join(body * draw.randint(1, 3)))
    texts += texts[-5:]
    rows = spark.createDataFrame([(i % 40, text, 1, "r") for i, text in enumerate(texts)], "doc_id int, text string, start int, runs string")
    for min_words, repeats in ((12, 3), (5, 2)):
        got = rows.select("text", periodic_runs.find_runs(F.col("text"), min_words, repeats).alias("found")).collect()
        assert len(got) == len(texts)
        for row in got:
            words = (row["text"] or "").encode().split()
            words = [word.decode() for word in words]
            runs = plain_runs(words, min_words, repeats)
            assert [tuple(run) for run in row.found.runs] == runs, row["text"]
            assert row.found.collapsed == collapse(words, runs)
    assert rows.where("false").select(periodic_runs.find_runs(F.col("text"))).count() == 0


def test_a_long_text_of_one_word_is_one_run(spark):
    text = "again " * 300_000
    found = spark.createDataFrame([(text,)], "text string").select(periodic_runs.find_runs(F.col("text")).alias("found")).first().found
    assert [tuple(run) for run in found.runs] == [(0, 300_000, 1)] and found.collapsed == "again"
