"""Stretches of a text that repeat themselves, such as a sentence pasted again and again.

A run is a stretch of words with a period: words that many places apart are equal. Take the
words from its first place and from one period later. Both go on alike until the run ends,
and differ in the word to their left. Such a pair of places is called maximal, and every
maximal pair that lies close enough together is a run. So nothing has to be extended:

1. sort all word suffixes of a text by doubling, and note how many words neighbours share;
2. walk the tree of suffixes that share a beginning, from the longest shared part upwards;
3. keep each branch's places in order, each with its left word. Where two branches meet, a new
   place is compared with its neighbours only: within half the shared part, equal beginnings
   lie one period apart, so a run's first two places always stand side by side.

Suffixes of one text are sorted on their own, and texts in which no stretch of the least
shared length occurs twice are left out before.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickstat.llm.texts import SpanHasher, TextBlock, mixed, text_blocks, word_spans

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_TYPE = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


def _numbered(block: TextBlock, hashed: SpanHasher) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word, equal for equal words of one text only, with an own number after each text's last word.

    Also returns where each text begins among them.
    """
    starts, ends, firsts = word_spans(block)
    owner = np.repeat(np.arange(len(block)), np.diff(firsts))
    words = mixed(hashed(block.data, starts, ends) + owner.astype(np.uint64))
    marks = mixed(np.arange(len(block), dtype=np.uint64) ^ np.uint64(0xA5A5 << 48))
    return np.insert(words, firsts[1:], marks), firsts + np.arange(len(block) + 1)


def _repetitive(words: np.ndarray, firsts: np.ndarray, size: int) -> np.ndarray:
    """The texts in which some ``size`` words in a row, rounded down to a power of two, occur twice."""
    grams, step = words, 1
    while 2 * step <= size and len(grams) > step:
        grams = mixed(grams[:-step] + grams[step:] * np.uint64(0x9E3779B97F4A7C15))
        step *= 2
    order = np.argsort(grams, kind="stable")
    twice = order[1:][grams[order[1:]] == grams[order[:-1]]]
    return np.unique(np.searchsorted(firsts, twice, "right") - 1)


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order, and how many words each shares with the one before it.

    The last word must occur once. Ranks by the first words are refined by the ranks of the
    words that follow, so the sorted length doubles; places with a rank of their own are done.
    """
    ranks = np.searchsorted(np.sort(words), words).astype(np.int32)
    levels, size = [ranks], 1
    while True:
        counts = np.bincount(ranks, minlength=len(ranks))
        tied = np.flatnonzero(counts[ranks] > 1)
        if not len(tied):
            break
        keys = ranks[tied].astype(np.int64) << 32 | ranks[tied + size]
        order = np.argsort(keys, kind="stable")
        tied, keys = tied[order], keys[order]
        begin = np.arange(len(keys))
        fresh = np.diff(keys, prepend=-1) != 0
        group = np.diff(keys >> 32, prepend=-1) != 0
        inside = np.maximum.accumulate(np.where(fresh, begin, 0)) - np.maximum.accumulate(np.where(group, begin, 0))
        ranks = ranks.copy()
        ranks[tied] += inside.astype(np.int32)
        levels.append(ranks)
        size *= 2
    suffixes = np.empty(len(ranks), np.int64)
    suffixes[ranks] = np.arange(len(ranks))
    shared = np.zeros(len(ranks), np.int64)
    before, after = suffixes[:-1], suffixes[1:]
    for level in range(len(levels) - 1, -1, -1):
        same = levels[level][before + shared[1:]] == levels[level][after + shared[1:]]
        shared[1:] += same.astype(np.int64) << level
    return suffixes, shared


def maximal_pairs(suffixes: np.ndarray, shared: np.ndarray, words: np.ndarray, least: int, repeats: int) -> Iterator[tuple[int, int, int]]:
    """Place, period and shared length of the maximal pairs that share ``least`` words or more and ``repeats - 1`` periods."""
    left = np.concatenate([words[-1:], words[:-1]]).tolist()

    def join(places: list[int], others: list[int], depth: int) -> list[int]:
        if len(places) < len(others):
            places, others = others, places
        inserted = -1
        for place in others:
            at = bisect(places, place)
            near = [(places[at - 1], place)] if at and places[at - 1] != inserted else []
            near += [(place, places[at])] if at < len(places) else []
            found.extend((a, b - a, depth) for a, b in near if (repeats - 1) * (b - a) <= depth and left[a] != left[b])
            places.insert(at, place)
            inserted = place
        return places

    # Only stretches of suffixes that share enough words, each with the suffix before it.
    close = shared >= least
    wanted = close | np.append(close[1:], False)
    open_nodes: list[tuple[int, list[int]]] = []
    found: list[tuple[int, int, int]] = []
    before = 0
    for place, depth in zip(suffixes[wanted].tolist(), np.where(close, shared, 0)[wanted].tolist(), strict=True):
        places = [before]
        while open_nodes and open_nodes[-1][0] >= depth:
            node, held = open_nodes.pop()
            places = join(held, places, node)
            if node == depth:
                break
        if depth:
            open_nodes.append((depth, places))
        before = place
        yield from found
        found.clear()
    places = [before]
    while open_nodes:
        node, held = open_nodes.pop()
        places = join(held, places, node)
    yield from found


def _runs(block: TextBlock, hashed: SpanHasher, min_words: int, repeats: int) -> dict[int, list[tuple[int, int, int]]]:
    """Start, length and period of all runs in each text of the block that has any, in order."""
    least = min_words - min_words // repeats
    words, firsts = _numbered(block, hashed)
    texts = _repetitive(words, firsts, least)
    found: dict[int, list[tuple[int, int, int]]] = {}
    for text in texts.tolist():
        own = words[firsts[text] : firsts[text + 1]]
        periods: dict[tuple[int, int], int] = {}
        for start, period, depth in maximal_pairs(*sorted_suffixes(own), own, least, repeats):
            if depth + period >= min_words:
                run = start, depth + period
                periods[run] = min(period, periods.get(run, period))
        if periods:
            found[text] = sorted((start, length, period) for (start, length), period in periods.items())
    return found


def find_runs(text: Column, min_words: int = 24, repeats: int = 3) -> Column:
    """A struct of ``runs`` (``start``, ``length`` and smallest ``period``, in words) and the ``collapsed`` text.

    A run has ``min_words`` words at least, holds its period ``repeats`` times at least, and no
    word beside it would continue it. Runs are ordered by start, then period. The collapsed text
    keeps the first period of each run, with one blank between words; a word in several runs
    goes if it is a repetition in any. A null text counts as empty: no runs and an empty text.
    """

    @F.arrow_udf(_TYPE)
    def runs_of(texts: pa.Array) -> pa.Array:
        hashed, runs, collapsed = SpanHasher(), [], []
        for block in text_blocks(texts):
            found = _runs(block, hashed, min_words, repeats)
            data, bounds = block.data.tobytes(), block.bounds.tolist()
            for i in range(len(block)):
                words = data[bounds[i] : bounds[i + 1]].split()
                own = found.get(i, [])
                if own:
                    keep = bytearray(b"\1" * len(words))
                    for start, length, period in own:
                        keep[start + period : start + length] = bytes(length - period)
                    words = compress(words, keep)
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in own])
                collapsed.append(b" ".join(words))
        return pa.StructArray.from_arrays([pa.array(runs, pa.list_(_RUN)), pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return runs_of(text)
