"""Which tokens of one tokenizer stand for which tokens of another.

Two tokenizers cut one text in different places. Where a token of both ends at the same byte,
the text can be cut for both. These shared cuts are found by halving: look for a common end
near the middle, then go on with both halves; a stretch without one is a group of tokens that
belong together. The last tokens of a group end together and are linked. How often two ids are
linked in the whole collection tells which pairs correspond.

No token of either kind goes on from a word over the blank behind it. So each distinct word of a
batch of texts is encoded and aligned once, with the blank before it.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstat.session import stored

BLANK_MARK = "▁"
SLICE_CHARS = 1 << 19
WORDS_KEPT = 1 << 20
# A blank that needs a closer look: the first or last character, or one behind other white space.
_ODD_BLANK = re.compile(rf"\A | \Z|[\s{BLANK_MARK}] ")
_WORD_START = re.compile(rf"(?<=[^\s{BLANK_MARK}]) (?!\Z)")
_SCHEMA = "text_id {key}, n_a long, n_b long, n_groups long, token_groups string, links array<struct<a: int, b: int, n: long>>"


def common_end(a: Sequence[int], b: Sequence[int], a_from: int, a_to: int, b_from: int, b_to: int) -> tuple[int, int] | None:
    """Where both rising lists, within the given bounds, hold the same value near the middle of ``a``; None if nowhere.

    Each side leaps to the first value that can equal the other's, first upwards, then downwards.
    """
    middle = i = (a_from + a_to) // 2
    while i < a_to:
        j = bisect_left(b, a[i], b_from, b_to)
        if j == b_to:
            break
        if a[i] == b[j]:
            return i, j
        i = bisect_left(a, b[j], i, a_to)
    i = middle - 1
    while i >= a_from:
        j = bisect_right(b, a[i], b_from, b_to) - 1
        if j < b_from:
            break
        if a[i] == b[j]:
            return i, j
        i = bisect_right(a, b[j], a_from, i + 1) - 1
    return None


def group_ends(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """For the token ends of two encodings of the same bytes: up to which token of each every group goes, in order."""
    found, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a_from, a_to, b_from, b_to = todo.pop()
        cut = common_end(a, b, a_from, a_to - 1, b_from, b_to - 1)
        if cut is None:
            found.append((a_to, b_to))
        else:
            i, j = cut[0] + 1, cut[1] + 1
            todo += (i, a_to, j, b_to), (a_from, i, b_from, j)
    return found


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write a printable byte as itself, and the others as the characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


def _words(text: str) -> list[str]:
    """Cuts the text at each blank behind a word; other blanks stay inside."""
    return _WORD_START.split(text) if _ODD_BLANK.search(text) else text.split(" ")


@dataclass(frozen=True, slots=True)
class Word:
    """A word's tokens: how many of each kind, the groups in writing, and each link as ``a << 32 | b``."""

    n_a: int
    n_b: int
    groups: str
    links: tuple[int, ...]


class Aligner:
    """Two tokenizers, given by the contents of their files."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        self.first = tokenizers.Tokenizer.from_str(byte_level)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        letters = _byte_letters()
        self.first_bytes = {i: bytes(map(letters.get, token)) for token, i in self.first.get_vocab(with_added_tokens=False).items() if letters.keys() >= set(token)}
        written = [(self.second.id_to_piece(i), self.second.is_byte(i)) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(piece[3:5], 16)]) if is_byte else piece.replace(BLANK_MARK, " ").encode() for piece, is_byte in written]
        self.words: dict[str, Word | None] = {}

    def _learn(self, words: list[str]) -> None:
        """Aligns words, each after a blank. None marks one whose bytes the tokens don't give back."""
        first = self.first.encode_batch_fast([" " + word for word in words], add_special_tokens=False)
        for word, encoding, b in zip(words, first, self.second.encode(words, num_threads=1), strict=True):
            a, whole = encoding.ids, b" " + word.encode()
            a_bytes, b_bytes = [self.first_bytes.get(i, b"") for i in a], [self.second_bytes[i] for i in b]
            if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
                self.words[word] = None
                continue
            if len(a) == 1 or len(b) == 1:
                ends = [(len(a), len(b))]
            else:
                ends = group_ends(list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes))))
            groups, i, j = [], 0, 0
            for a_to, b_to in ends:
                groups.append(f"{','.join(map(str, a[i:a_to]))}|{','.join(map(str, b[j:b_to]))}")
                i, j = a_to, b_to
            self.words[word] = Word(len(a), len(b), ";".join(groups), tuple([a[i - 1] << 32 | b[j - 1] for i, j in ends]))

    def align(self, texts: list[str]) -> Iterator[list[Word]]:
        """The words of each text; none for an empty text or one that a tokenizer changes."""
        split = [_words(text) for text in texts]
        if len(self.words) > WORDS_KEPT:
            self.words.clear()
        new = set(chain.from_iterable(split)).difference(self.words)
        self._learn(list(new))
        for text, words in zip(texts, split, strict=True):
            found = [self.words[word] for word in words] if text else []
            yield [] if None in found else found


def align(docs: DataFrame, text: str, key: str, byte_level_file: str, piece_file: str) -> DataFrame:
    """How the tokens of every text correspond: a row for each row of ``docs``.

    Tokenizer a is a byte-level one of the library tokenizers, b a piece model of sentencepiece;
    both encode the text after one blank, and special tokens have no meaning. Columns:
    ``key``; the numbers of tokens ``n_a`` and ``n_b`` and of groups; ``token_groups`` with the ids
    of each group (``a,a|b;a|b,b``); ``links``, the linked ids and how often each pair is linked
    in the text. A null or empty text, or one that a tokenizer does not give back unchanged, has
    no tokens. Other columns are not read.
    """
    with open(byte_level_file, encoding="utf-8") as first, open(piece_file, "rb") as second:
        shared = docs.sparkSession.sparkContext.broadcast((first.read(), second.read()))
    schema = _SCHEMA.format(key=docs.schema[key].dataType.simpleString())

    def aligned(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already gives every core a task
        aligner = Aligner(*shared.value)
        for batch in batches:
            for first, texts in _slices(batch["text"]):
                columns: dict[str, list] = {name: [] for name in ("n_a", "n_b", "n_groups", "token_groups")}
                pairs, counts, ends = array("q"), array("q"), array("i", [0])
                for words in aligner.align(texts):
                    links = Counter(chain.from_iterable([word.links for word in words]))
                    columns["n_a"].append(sum([word.n_a for word in words]))
                    columns["n_b"].append(sum([word.n_b for word in words]))
                    columns["n_groups"].append(links.total())
                    columns["token_groups"].append(";".join([word.groups for word in words]))
                    pairs.extend(links.keys())
                    counts.extend(links.values())
                    ends.append(len(pairs))
                packed = np.array(pairs)
                linked = [(packed >> 32).astype(np.int32), packed.astype(np.int32), np.array(counts)]
                links = pa.ListArray.from_arrays(np.array(ends), pa.StructArray.from_arrays([pa.array(ids) for ids in linked], ["a", "b", "n"]))
                yield pa.RecordBatch.from_pydict({"text_id": batch["text_id"][first : first + len(texts)]} | columns | {"links": links})

    return docs.select(F.col(key).alias("text_id"), F.col(text).alias("text")).mapInArrow(aligned, schema).withColumnRenamed("text_id", key)


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The texts in parts of about ``SLICE_CHARS`` characters, each with the index of its first text; null counts as ''."""
    first, part, size = 0, [], 0
    for text in texts:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= SLICE_CHARS:
            yield first, part
            first, part, size = first + len(part), [], 0
    if part:
        yield first, part


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of ``links``.

    A pair's count is how often its two ids are linked in all texts. ``count_sum`` adds up the
    counts of a text's links, and ``n_best`` counts those links whose pair is the most frequent
    one of its id b, ties included.
    """
    others = [column for column in aligned.columns if column != "links"]
    table = stored(aligned.select(F.monotonically_increasing_id().alias("row"), F.struct(*others).alias("own"), "links"), "token-links")
    links = table.select("row", F.inline("links"))
    counts = links.groupBy("a", "b").agg(F.sum("n").alias("count"))
    most = Window.partitionBy("b")
    counts = stored(counts.withColumn("best", F.col("count") == F.max("count").over(most)), "token-pairs")
    summed = links.join(counts, ["a", "b"]).groupBy("row").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")
    )
    sums = [F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name) for name in ("n_links", "n_best", "count_sum")]
    return table.join(summed, "row", "left").select("own.*", *sums)
