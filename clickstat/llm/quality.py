"""Document quality by simple rules and an isolation forest over word length and signs.

Plain rules reject texts that are very short or repeat themselves. The forest judges the
rest by what the rules do not look at: random splits of the statistics isolate an odd document after few steps, a usual one
only after many. The splits are drawn at random; how many documents they isolate is counted over
the whole collection. How odd is too odd is set by all labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstat.llm.texts import IS_SPACE, SpanHasher, line_spans, mixed, per_text, text_blocks, word_spans
from clickstat.session import stored

WINDOW_WORDS = 5
TREES, TREE_DOCS = 100, 256
ODDNESS_STEPS = 1 << 16
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True


def count_rules(texts: pa.Array) -> dict[str, np.ndarray]:
    """The numbers named in ``COUNTS`` for each whole text; all zero for a null or blank one."""
    out = {name: np.zeros(len(texts), np.int64) for name in COUNTS}
    hashed = SpanHasher()
    for block in text_blocks(texts):
        rows, data = slice(block.first, block.first + len(block)), block.data
        begins = block.bounds[:-1]
        starts, ends, firsts = word_spans(block)
        out["n_words"][rows] = np.diff(firsts)
        out["word_chars"][rows] = np.add.reduceat(~IS_SPACE[data] & ((data & 0xC0) != 0x80), begins, dtype=np.int64)
        out["n_symbols"][rows] = np.add.reduceat(_IS_SYMBOL[data], begins, dtype=np.int64)

        line_starts, line_ends, first_lines = line_spans(block)
        out["n_lines"][rows] = np.diff(first_lines)
        filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        owner = np.repeat(np.arange(len(block)), np.diff(first_lines))
        codes = hashed(data, line_starts, line_ends) ^ mixed(owner.astype(np.uint64))
        first_seen = np.zeros(len(codes), bool)
        first_seen[np.unique(codes, return_index=True)[1]] = True
        out["n_dup_lines"][rows] = per_text(filled & ~first_seen, first_lines)

        if len(starts) >= WINDOW_WORDS:
            words = hashed(data, starts, ends)
            windows = len(words) - WINDOW_WORDS + 1
            owner = np.repeat(np.arange(len(block)), np.diff(firsts))
            codes = mixed(owner[:windows].astype(np.uint64))
            for i in range(WINDOW_WORDS):
                codes = codes * np.uint64(0x9FB21C651E98DF25) + words[i : windows + i]
            whole = np.flatnonzero(owner[:windows] == owner[WINDOW_WORDS - 1 :])
            order = whole[np.argsort(codes[whole])]
            same = codes[order[1:]] == codes[order[:-1]]
            change = np.zeros(len(words) + 1, np.int64)
            found = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
            change[found] += 1
            change[found + WINDOW_WORDS] -= 1
            out["n_repeat_words"][rows] = per_text(np.cumsum(change[:-1]) > 0, firsts)
    return out


def rule_counts(text: Column) -> Column:
    """A struct of the numbers in ``COUNTS``."""

    @F.arrow_udf(f"struct<{', '.join(f'{name}: long' for name in COUNTS)}>")
    def counts(texts: pa.Array) -> pa.Array:
        found = count_rules(texts)
        return pa.StructArray.from_arrays([pa.array(found[name]) for name in COUNTS], list(COUNTS))

    return counts(text)


def fails_rules(counts: Column, min_words: int = 10, max_repeated_percent: int = 20) -> Column:
    """Too few words, or too many of them in word sequences that the text repeats."""
    return (counts["n_words"] < min_words) | (100 * counts["n_repeat_words"] > max_repeated_percent * counts["n_words"])


def statistics(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Word length and signs per word of each document.

    Repetition is left to the plain rules: good documents differ much in it, so it would
    make some of them look odder than bad ones.
    """
    words = np.maximum(counts["n_words"], 1)
    return np.column_stack([counts["word_chars"] / words, counts["n_symbols"] / words])


@dataclass(frozen=True)
class IsolationForest:
    """Trees as arrays over their nodes: split feature (-1 in a leaf), split value, left child, level, and depth with the leaf's size."""

    feature: np.ndarray
    value: np.ndarray
    child: np.ndarray
    level: np.ndarray
    depth: np.ndarray
    usual_depth: float

    def leaves(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, the leaf that every row falls into."""
        every = np.arange(len(rows))
        for feature, value, child in zip(self.feature, self.value, self.child, strict=True):
            node = np.zeros(len(rows), np.int64)
            while (inner := feature[node] >= 0).any():
                node = np.where(inner, child[node] + (rows[every, feature[node]] >= value[node]), node)
            yield node

    def counts(self, rows: np.ndarray) -> np.ndarray:
        """How many rows fall into each leaf."""
        return np.array([np.bincount(leaf, minlength=self.depth.shape[1]) for leaf in self.leaves(rows)])

    def filled(self, counts: np.ndarray) -> IsolationForest:
        """The same splits, with depths by the number of documents in each leaf."""
        return replace(self, depth=self.level + _path_left(counts), usual_depth=max(float(_path_left(counts[0].sum())), 1e-9))

    def oddness(self, rows: np.ndarray) -> np.ndarray:
        """0.5 for a usual document, towards 1 the sooner random splits isolate it."""
        total = np.zeros(len(rows))
        for leaf, depth in zip(self.leaves(rows), self.depth, strict=True):
            total += depth[leaf]
        return 2.0 ** (-total / len(self.feature) / self.usual_depth)


def _path_left(size: int | np.ndarray) -> np.ndarray:
    """Mean depth of a search in ``size`` unsorted values, for what a leaf did not split."""
    many = np.maximum(size, 2)
    return np.where(np.less(size, 2), 0.0, 2 * (np.log(many - 1) + 0.5772156649) - 2 * (many - 1) / many)


def grow_forest(rows: np.ndarray, trees: int = TREES, sample: int = TREE_DOCS, seed: int = 5) -> IsolationForest:
    random, sample = np.random.default_rng(seed), min(sample, len(rows))
    size, depth_limit = 2 * sample + 1, int(np.ceil(np.log2(max(sample, 2))))
    feature, child = np.full((trees, size), -1), np.zeros((trees, size), np.int64)
    value, levels, depth = np.zeros((3, trees, size))
    for tree in range(trees):
        todo, free = [(0, 0, rows[random.choice(len(rows), sample, replace=False)])], 1
        while todo:
            node, level, part = todo.pop()
            spread = np.flatnonzero(np.ptp(part, axis=0)) if len(part) > 1 else []
            if level == depth_limit or not len(spread):
                levels[tree, node], depth[tree, node] = level, level + _path_left(len(part))
                continue
            split = random.choice(spread)
            feature[tree, node], child[tree, node] = split, free
            value[tree, node] = cut = random.uniform(part[:, split].min(), part[:, split].max())
            todo += [(free, level + 1, part[part[:, split] < cut]), (free + 1, level + 1, part[part[:, split] >= cut])]
            free += 2
    return IsolationForest(feature, value, child, levels, depth, max(float(_path_left(sample)), 1e-9))


@dataclass(frozen=True)
class QualityModel:
    forest: IsolationForest | None
    limit: float


def _arrays(batch: pa.RecordBatch | pa.StructArray) -> dict[str, np.ndarray]:
    return {name: (batch[name] if isinstance(batch, pa.RecordBatch) else batch.field(name)).to_numpy(zero_copy_only=False) for name in COUNTS}


def _fill(found: DataFrame, forest: IsolationForest) -> IsolationForest:
    """``forest`` with depths by the documents of ``found`` in each leaf."""
    shared = found.sparkSession.sparkContext.broadcast(forest)
    shape = forest.depth.shape

    def count(batches):
        total = np.zeros(shape, np.int64)
        for batch in batches:
            total += shared.value.counts(statistics(_arrays(batch)))
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"place": places, "n": total.ravel()[places]})

    counts = np.zeros(forest.depth.size, np.int64)
    leaves = found.select(*COUNTS).mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    counts[leaves["place"]] = leaves["n"]
    return forest.filled(counts.reshape(shape))


def _steps_of_oddness(labelled: DataFrame, forest: IsolationForest) -> np.ndarray:
    """How many bad (row 0) and good (row 1) documents have each oddness, rounded up to ``ODDNESS_STEPS`` steps."""
    shared = labelled.sparkSession.sparkContext.broadcast(forest)

    def count(batches):
        for batch in batches:
            steps = np.ceil(shared.value.oddness(statistics(_arrays(batch))) * ODDNESS_STEPS).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"good": batch["good"], "step": steps})

    counts = np.zeros((2, ODDNESS_STEPS + 1), np.int64)
    found = labelled.select(*COUNTS, "good").mapInArrow(count, "good int, step long").groupBy("good", "step").count().toPandas()
    counts[found["good"], found["step"]] = found["count"]
    return counts


def learn(docs: DataFrame, text: str, key: str, labels: DataFrame, good: str, good_kept: float = 0.95) -> QualityModel:
    """A forest over all documents that pass the plain rules, and the limit of oddness.

    Each tree draws its splits from a few documents, as isolation needs; every document counts
    in its leaves. The limit is the one that best parts good from bad labelled documents (``good``
    is 1 or 0), among those that keep a share of ``good_kept`` of the good ones. Without
    labels of both kinds nothing is odd.
    """
    counted = docs.select(F.col(key).alias("key"), rule_counts(F.col(text)).alias("counts")).where(~fails_rules(F.col("counts")))
    marks = labels.select(F.col(key).alias("key"), F.col(good).cast("int").alias("good")).dropDuplicates(["key"])
    found = stored(counted.join(marks, "key", "left").select("key", "counts.*", "good"), "rule-counts")
    drawn = found.orderBy(F.xxhash64("key", F.lit("trees")), *COUNTS).limit(TREES * TREE_DOCS).select(*COUNTS).toPandas()
    if not len(drawn):
        return QualityModel(None, 1.0)
    drawn = drawn.sort_values(list(COUNTS))  # the same forest whatever order the rows come in
    forest = _fill(found, grow_forest(statistics({name: drawn[name].to_numpy() for name in COUNTS})))
    ill, well = _steps_of_oddness(found.where("good IN (0, 1)"), forest)
    if not well.any() or not ill.any():
        return QualityModel(forest, 1.0)
    kept, caught = np.cumsum(well) / well.sum(), 1 - np.cumsum(ill) / ill.sum()
    return QualityModel(forest, float(np.argmax(np.where(kept >= good_kept, kept + caught, 0)) / ODDNESS_STEPS))


def is_usual(spark: SparkSession, model: QualityModel, counts: Column) -> Column:
    """True where the forest does not find the document too odd."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("boolean")
    def usual(found: pa.Array) -> pa.Array:
        if shared.value.forest is None:
            return pa.array(np.ones(len(found), bool))
        rows = statistics(_arrays(found))
        return pa.array(shared.value.forest.oddness(rows) <= shared.value.limit)

    return usual(counts)
