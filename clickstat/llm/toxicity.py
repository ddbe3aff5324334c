"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Unlabelled text holds toxic texts too, so it must not simply count as harmless. With the
share of toxic texts known, the loss on harmless texts is the loss on unlabelled texts less
the part that toxic ones cause there. That estimate may fall below zero when the model
starts to memorise; the training then steps back, which keeps it non-negative.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstat.llm.texts import LETTERS, SpanHasher, mixed, per_text, text_blocks, word_spans

FEATURE_BITS = 18


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed distinct words of each text, one after another, and how many each text has."""
    found, sizes, hashed = [], np.zeros(len(texts), np.int64), SpanHasher()
    for block in text_blocks(texts):
        starts, ends, firsts = word_spans(block, LETTERS == 0x20)
        words = hashed(LETTERS[block.data], starts, ends) >> np.uint64(64 - FEATURE_BITS)
        owner = np.repeat(np.arange(len(block), dtype=np.uint64), np.diff(firsts))
        both = np.sort(owner << np.uint64(FEATURE_BITS) | words)
        both = both[np.diff(both, prepend=~np.uint64(0)) != 0]
        found.append((both & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int32))
        sizes[block.first : block.first + len(block)] = np.bincount((both >> np.uint64(FEATURE_BITS)).astype(np.int64), minlength=len(block))
    return np.concatenate([np.zeros(0, np.int32), *found]), sizes


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def scores(self, words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_sums(self.weights[words], sizes) + self.bias, -30, 30)))


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    ends = np.cumsum(sizes)
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return sums[ends] - sums[ends - sizes]


def telling_words(words: np.ndarray, sizes: np.ndarray, toxic: np.ndarray, min_texts: int, min_errors: float) -> np.ndarray:
    """Marks the words in ``min_texts`` different texts or more whose share of toxic texts is not due to chance.

    That share must lie ``min_errors`` standard errors from the share of all texts. The limits
    do not grow with the sample: a word of a rare language, or one that only toxic texts hold,
    is in a small share of all texts and still tells much.
    """
    firsts = np.concatenate([[0], np.cumsum(sizes)])
    codes = per_text(mixed(words.astype(np.uint64)).view(np.int64), firsts)
    different = np.zeros(len(sizes), bool)
    different[np.unique(codes, return_index=True)[1]] = True
    among = lambda texts: np.bincount(words[np.repeat(texts, sizes)], minlength=1 << FEATURE_BITS)
    texts, share = among(different), (different & toxic).sum() / different.sum()
    errors = (among(different & toxic) - share * texts) / np.sqrt(np.maximum(texts * share * (1 - share), 1e-9))
    return (texts >= min_texts) & (np.abs(errors) >= min_errors)


def fit(words: np.ndarray, sizes: np.ndarray, toxic: np.ndarray, prior: float, steps: int = 200, rate: float = 0.05, decay: float = 1e-4, min_texts: int = 10, min_errors: float = 3.0) -> ToxicityModel:
    """Logistic weights for the non-negative risk. ``toxic`` marks confirmed texts, all others are unlabelled.

    Only ``telling_words`` get a weight; the others would just be memorised.
    """
    telling = telling_words(words, sizes, toxic, min_texts, min_errors)
    owner = np.repeat(np.arange(len(sizes)), sizes)[telling[words]]
    words = words[telling[words]]
    sizes = np.bincount(owner, minlength=len(sizes))
    parameters = np.zeros((1 << FEATURE_BITS) + 1)
    parameters[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros((2, len(parameters)))
    share_toxic, share_open = toxic / toxic.sum(), ~toxic / (~toxic).sum()
    for step in range(1, steps + 1):
        score = ToxicityModel(parameters[:-1], parameters[-1]).scores(words, sizes)
        # Losses: -log(score) for toxic, -log(1 - score) for harmless; their slopes are score - 1 and score.
        harmless = ((share_open - prior * share_toxic) * -np.log1p(-np.minimum(score, 1 - 1e-12))).sum()
        slope = (share_open - prior * share_toxic) * score
        slope = slope + prior * share_toxic * (score - 1) if harmless >= 0 else -slope
        change = np.append(np.bincount(words, np.repeat(slope, sizes), 1 << FEATURE_BITS), slope.sum())
        change[:-1] += decay * parameters[:-1]
        mean, square = 0.9 * mean + 0.1 * change, 0.99 * square + 0.01 * change**2
        parameters -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return ToxicityModel(parameters[:-1].astype(np.float32), float(parameters[-1]))


def learn(docs: DataFrame, text: str, key: str, labels: DataFrame, toxic: str, sample_toxic: int = 3000, sample_open: int = 9000) -> ToxicityModel:
    """Trains on about ``sample_toxic`` confirmed and ``sample_open`` unlabelled texts, picked by a hash of ``key``.

    Of the labels, only the toxic ones mark single texts; all together give the share of
    toxic texts. A text without a key teaches nothing. Without a toxic text every score is 0.
    """
    marks = labels.select(F.col(key).alias("key"), F.col(toxic).alias("toxic")).where("toxic is not null").dropDuplicates(["key"])
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    marked = texts.select("key").join(marks, "key", "left")  # ids and labels alone choose the sample
    n = marked.agg(F.count("*").alias("all"), F.count("toxic").alias("marked"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    if not n["toxic"]:
        return ToxicityModel(np.zeros(1 << FEATURE_BITS, np.float32), -30.0)
    prior = min(n["toxic"] / n["marked"], 0.99)
    draw = F.pmod(F.xxhash64("key", F.lit("toxicity sample")), F.lit(1 << 30)) / (1 << 30)
    confirmed = F.coalesce(F.col("toxic") == 1, F.lit(False))
    share = F.when(confirmed, sample_toxic / n["toxic"]).otherwise(0.0)
    picked = marked.select("key", (draw < share).alias("as_toxic"), (1 - draw < sample_open / n["all"]).alias("as_open")).where("as_toxic or as_open").distinct()
    sample = texts.join(F.broadcast(picked), "key")  # about sample_toxic + sample_open ids

    def features(batches):
        for batch in batches:
            words, sizes = word_features(batch["text"])
            lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(words))
            yield pa.RecordBatch.from_arrays([lists, batch["as_toxic"], batch["as_open"]], names=["words", "as_toxic", "as_open"])

    found = sample.select("text", "as_toxic", "as_open").mapInArrow(features, "words array<int>, as_toxic boolean, as_open boolean").toArrow().combine_chunks()
    lists, as_toxic, as_open = (found[c].combine_chunks() for c in found.column_names)
    rows = np.concatenate([np.flatnonzero(as_toxic), np.flatnonzero(as_open)])
    lists = lists.take(pa.array(rows))
    sizes = np.diff(lists.offsets.to_numpy())
    return fit(lists.flatten().to_numpy(), sizes, np.arange(len(rows)) < as_toxic.true_count, prior)


def score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """From 0 (harmless) to 1 (toxic); a null text is scored like an empty one."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(*word_features(texts)))

    return toxicity(text)
