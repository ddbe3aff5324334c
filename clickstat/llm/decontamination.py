"""Documents that give away benchmark items, also reworded ones, by latent semantic retrieval.

Passages and items are compared in a small latent space: the leading singular vectors of
the passages' TF-IDF matrix over the words of the benchmark. One pass over the corpus counts
words, a second multiplies that matrix with a random one; a small decomposition on the driver
then gives the vectors. In a last pass, stretches of text whose cosine with an item is high are
candidates. A candidate counts if it has most of the item's words in the same order and the
end of the item, where the answer stands, among them.

An item that many documents give away makes its own words usual. Items with few rare words
are therefore also sought in a second space, in which each of their words has a weight.

Only the benchmark is broadcast, in blocks of a fixed number of items.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstat.llm.texts import LETTERS, SpanHasher, TextBlock, text_blocks, word_spans

PASSAGE_WORDS = 32
DIMENSIONS = 64


@dataclass(frozen=True)
class Thresholds:
    """``cosine`` admits candidates; ``common`` and ``answer`` are shares of an item's words and of its last ones.

    Words in more than ``usual`` of all passages tell items apart badly and have no weight at
    first. An item with no more other words than a match may lack is sought by all its words too.
    """

    usual: float = 0.005
    cosine: float = 0.55
    common: float = 0.7
    answer: float = 0.5
    answer_words: int = 5
    min_words: int = 8


def block_words(block: TextBlock, hashed: SpanHasher) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, without case and signs, and the index of each text's first word."""
    starts, ends, firsts = word_spans(block, LETTERS == 0x20)
    return hashed(LETTERS[block.data], starts, ends), firsts


class Vocabulary:
    """Numbers for the benchmark's words; a small table of marks rules most other words out at once."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = np.unique(words)
        self.marks = np.zeros(1 << 20, bool)
        self.marks[self.words >> np.uint64(44)] = True

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of known words and their numbers."""
        places = np.flatnonzero(self.marks[words >> np.uint64(44)])
        numbers = np.minimum(np.searchsorted(self.words, words[places]), len(self.words) - 1)
        known = self.words[numbers] == words[places]
        return places[known], numbers[known]


def passage_words(batches, known: Vocabulary):
    """For each block of texts, its number of passages and the distinct pairs of word and passage, sorted."""
    hashed = SpanHasher()
    for batch in batches:
        for block in text_blocks(batch["text"]):
            words, firsts = block_words(block, hashed)
            places, numbers = known.find(words)
            starts = np.concatenate([[0], np.cumsum(-(-np.diff(firsts) // PASSAGE_WORDS))])
            text = np.searchsorted(firsts, places, "right") - 1
            passages = max(int(starts[-1]), 1)
            cells = np.sort(numbers * passages + starts[text] + (places - firsts[text]) // PASSAGE_WORDS)
            cells = cells[np.diff(cells, prepend=-1) != 0]
            yield int(starts[-1]), cells // passages, cells % passages


def word_weights(docs: DataFrame, vocabulary: Vocabulary, max_share: float) -> tuple[np.ndarray, np.ndarray]:
    """Inverse document frequency of each word over all passages, and whether it is in more than ``max_share`` of them.

    Such a usual word weighs as much as one just below the limit, so its weight is never zero.
    """
    shared, size = docs.sparkSession.sparkContext.broadcast(vocabulary), len(vocabulary.words)

    def count(batches):
        counts = np.zeros(size + 1, np.int64)
        for passages, numbers, _ in passage_words(batches, shared.value):
            counts[:size] += np.bincount(numbers, minlength=size)
            counts[size] += passages
        rows = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"word": rows, "passages": counts[rows]})

    found = docs.select("text").mapInArrow(count, "word long, passages long").groupBy("word").agg(F.sum("passages").alias("passages")).toPandas()
    counts = np.zeros(size + 1, np.int64)
    counts[found["word"]] = found["passages"]
    # In a small corpus a word may be in a few passages whatever their share.
    limit = max(max_share * counts[-1], 5)
    return np.log((2 + counts[-1]) / (1 + np.minimum(counts[:-1], min(limit, counts[-1])))), counts[:-1] > limit


def latent_words(docs: DataFrame, vocabulary: Vocabulary, weights: np.ndarray) -> np.ndarray:
    """A row for each word: its weight times its part in the leading singular vectors of the passages' TF-IDF matrix A.

    The tasks add up C R for C = A'A and random columns R. C is then nearly
    (C R) (R' C R)^-1 (C R)', whose factors give the singular vectors.
    """
    size = len(vocabulary.words)
    random = np.random.default_rng(3).standard_normal((size, DIMENSIONS))
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, weights, (weights[:, None] * random).astype(np.float32)))
    columns = [f"y{i}" for i in range(DIMENSIONS)]

    def multiply(batches):
        known, weight, weighted = shared.value
        product = np.zeros((size, DIMENSIONS))
        for passages, numbers, passage in passage_words(batches, known):
            rare = weight[numbers] > 0
            numbers, passage = numbers[rare], passage[rare]
            if not len(numbers):
                continue
            order = np.argsort(passage, kind="stable")
            cuts = np.flatnonzero(np.diff(passage[order], prepend=-1))
            sums = np.zeros((passages, DIMENSIONS), np.float32)
            sums[passage[order][cuts]] = np.add.reduceat(weighted[numbers[order]], cuts, axis=0)
            cuts = np.flatnonzero(np.diff(numbers, prepend=-1))
            product[numbers[cuts]] += np.add.reduceat(sums[passage], cuts, axis=0)
        rows = np.flatnonzero(product.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(product[rows, i]) for i in range(DIMENSIONS))], names=["word", *columns])

    sums = docs.select("text").mapInArrow(multiply, "word long, " + ", ".join(f"{c} double" for c in columns)).groupBy("word").agg(*(F.sum(c).alias(c) for c in columns)).toPandas()
    product = np.zeros((size, DIMENSIONS))
    product[sums["word"]] = sums[columns]
    product *= weights[:, None]
    core = random.T @ product
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    good = values > 1e-6 * max(values.max(), 1e-12)
    return (weights[:, None] * np.linalg.svd(product @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)[0]).astype(np.float32)


def common_words(masks: dict[int, int], size: int, words: list[int]) -> int:
    """Length of the longest common subsequence; ``masks`` has a bit for each place of a word in the item."""
    row = whole = (1 << size) - 1
    for word in words:
        hit = row & masks.get(word, 0)
        row = ((row + hit) | (row - hit)) & whole
    return size - row.bit_count()


class Items:
    """Benchmark items as word numbers, with their vectors, by length."""

    def __init__(self, keys: list, words: list[np.ndarray], latent: np.ndarray, limits: Thresholds) -> None:
        self.keys, self.limits = keys, limits
        self.masks, self.answers, self.sizes = [], [], np.array([len(w) for w in words])
        vectors = np.array([latent[w].sum(axis=0) for w in words])
        self.vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        for item in words:
            self.masks.append(_places(item))
            self.answers.append(_places(item[-limits.answer_words :]))
        # An item's match lacks few of its words, so it has at least ``need`` of the rare ones.
        self.rare = latent.any(axis=1)
        spans = 2 ** np.ceil(np.log2(np.maximum(self.sizes, 16))).astype(np.int64)
        need = np.array([self.rare[w].sum() for w in words]) - (1 - limits.common) * self.sizes - spans / 8
        need = np.select([need >= 8, need >= 4], [8, 4], 1)
        # Items of about the same length and need share their stretches of text.
        self.groups = {pair: np.flatnonzero((spans == pair[0]) & (need == pair[1])) for pair in sorted(set(zip(spans.tolist(), need.tolist(), strict=True)))}

    def search(self, known: np.ndarray, numbers: np.ndarray, latent: np.ndarray, firsts: np.ndarray) -> dict[tuple[int, int], tuple[float, float]]:
        """Share of common words and cosine for each text and key of an item that it gives away."""
        rare = np.flatnonzero(self.rare[numbers])
        sums = np.zeros((len(rare) + 1, latent.shape[1]))
        np.cumsum(latent[numbers[rare]], axis=0, out=sums[1:])
        # How many rare words stand before each word of the block.
        before = np.concatenate([[0], np.cumsum(np.bincount(known[rare], minlength=firsts[-1]))])
        best: dict[tuple[int, int], tuple[float, float]] = {}
        for (span, need), items in self.groups.items():
            step = span // 4
            counts = np.diff(firsts)
            stretches = np.where(counts > 0, np.maximum(-(-(counts - span) // step), 0) + 1, 0)
            text = np.repeat(np.arange(len(counts)), stretches)
            begin = firsts[text] + step * (np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches))
            low, high = before[begin], before[np.minimum(begin + span, firsts[text + 1])]
            enough = np.flatnonzero(high - low >= need)
            vectors = sums[high[enough]] - sums[low[enough]]
            vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
            cosines = vectors @ self.vectors[items].T
            for row, column in zip(*np.nonzero(cosines >= self.limits.cosine), strict=True):
                at, item = enough[row], int(items[column])
                first, last = firsts[text[at]], firsts[text[at] + 1]
                low_word, high_word = np.searchsorted(known, [max(first, begin[at] - step), min(last, begin[at] + span + step)])
                words = numbers[low_word:high_word].tolist()
                share = common_words(self.masks[item], int(self.sizes[item]), words) / self.sizes[item]
                end = min(int(self.sizes[item]), self.limits.answer_words)
                if share >= self.limits.common and common_words(self.answers[item], end, words) >= self.limits.answer * end:
                    pair = (int(text[at]), self.keys[item])
                    best[pair] = max(best.get(pair, (0.0, 0.0)), (float(share), float(cosines[row, column])))
        return best


def _places(words: np.ndarray) -> dict[int, int]:
    masks: dict[int, int] = {}
    for place, word in enumerate(words.tolist()):
        masks[word] = masks.get(word, 0) | 1 << place
    return masks


def find_leaks(docs: DataFrame, text: str, key: str, benchmark: DataFrame, item_text: str, item_key: str, limits: Thresholds = Thresholds(), block_items: int = 2000) -> DataFrame:
    """A row for each document and benchmark item that it gives away: ``doc``, ``item``, ``cosine``, ``common``.

    ``common`` is the share of the item's words found in order. Items of fewer than
    ``min_words`` words are too short to tell from chance and are left out, and so are null
    texts on either side. Keys are whole numbers. Rows that repeat a key give repeated rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    benchmark = benchmark.select(F.col(item_key).cast("long").alias("item"), F.col(item_text).alias("text")).where("item is not null and text is not null")
    blocks = -(-benchmark.count() // block_items)
    found = [spark.createDataFrame([], "doc long, item long, cosine double, common double")]
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).orderBy("item", "text").toArrow()
        hashed, words = SpanHasher(), []
        for texts in text_blocks(part["text"].combine_chunks()):
            all_words, firsts = block_words(texts, hashed)
            words += np.split(all_words, firsts[1:-1])
        long_enough = [i for i, item in enumerate(words) if len(item) >= limits.min_words]
        if long_enough:
            found.append(_search(docs, [part["item"][i].as_py() for i in long_enough], [words[i] for i in long_enough], limits))
    return reduce(DataFrame.unionByName, found)


def _search(docs: DataFrame, keys: list[int], words: list[np.ndarray], limits: Thresholds) -> DataFrame:
    vocabulary = Vocabulary(np.concatenate(words))
    weights, usual = word_weights(docs, vocabulary, limits.usual)
    numbers = [np.searchsorted(vocabulary.words, item) for item in words]

    def space(chosen: list[int], known: Vocabulary, weight: np.ndarray) -> tuple[Vocabulary, np.ndarray, Items]:
        latent = latent_words(docs, known, weight)
        return known, latent, Items(chosen, [np.searchsorted(known.words, words[i]) for i in chosen], latent, limits)

    spaces = [space(list(range(len(words))), vocabulary, np.where(usual, 0.0, weights))]
    short = [i for i, item in enumerate(numbers) if usual[item].mean() >= limits.common]
    if short:
        known = Vocabulary(np.concatenate([words[i] for i in short]))
        spaces.append(space(short, known, weights[np.searchsorted(vocabulary.words, known.words)]))
    shared = docs.sparkSession.sparkContext.broadcast(spaces)

    def search(batches):
        hashed = SpanHasher()
        for batch in batches:
            for block in text_blocks(batch["text"]):
                all_words, firsts = block_words(block, hashed)
                best: dict[tuple[int, int], tuple[float, float]] = {}
                for known, latent, items in shared.value:
                    for pair, found in items.search(*known.find(all_words), latent, firsts).items():
                        best[pair] = max(best.get(pair, found), found)
                if best:
                    doc = batch["doc"].take(pa.array([block.first + text for text, _ in best]))
                    common, cosine = zip(*best.values(), strict=True)
                    yield pa.RecordBatch.from_arrays([doc, pa.array([keys[item] for _, item in best], pa.int64()), pa.array(cosine), pa.array(common)], names=["doc", "item", "cosine", "common"])

    return docs.mapInArrow(search, "doc long, item long, cosine double, common double")
