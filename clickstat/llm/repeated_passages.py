"""Removal of passages that stand earlier in the collection, found with suffix arrays.

A byte goes if a string of ``MATCH`` bytes that covers it also starts earlier: in a document
with a smaller key, or before it in the same one. Every window of ``MATCH`` bytes is filed
under its seed, the smallest hash among its ``SEED``-byte strings, so equal windows always
share a seed. Neighbouring windows with one seed form a piece.

Most pieces are settled by their hashes alone: a seed that occurs once cannot repeat, and of
equal pieces all but the earliest go. Texts travel only for different pieces with one seed.
They are dealt into shards by seed. Each shard gets a suffix array by rank doubling, which
gives equal windows the same rank. The pieces of a very frequent seed are split into parts;
every two parts meet in a shard that looks up the windows of one in the sorted other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstat.llm.texts import SpanHasher, TextBlock, mixed, text_blocks
from clickstat.session import stored

MATCH = 100
SEED = 32
PIECE_WINDOWS = 1 << 10
BLOCK_BYTES = 1 << 19
SHARD_BYTES = 1 << 21
PART_PIECES = 1 << 15


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes at each place as one number that sorts like them; the data must go on for seven bytes."""
    return np.ndarray((len(data) - 7,), ">u8", np.ascontiguousarray(data), strides=(1,))


def seed_codes(data: np.ndarray) -> np.ndarray:
    """A hash for the ``SEED`` bytes from each place on."""
    if len(data) < MATCH:
        return np.zeros(0, np.uint64)
    eights = _eights(data).astype(np.uint64)
    codes = np.zeros(len(eights) - SEED + 8, np.uint64)
    for i in range(0, SEED, 8):
        codes = mixed(codes + eights[i : i + len(codes)])
    return codes


def pieces(block: TextBlock, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same smallest seed hash: the hash, the text, and first and last window start."""
    none = np.zeros(0, np.int64)
    if not len(codes):
        return codes, none, none, none
    width, least = 1, codes
    while 2 * width <= MATCH - SEED + 1:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = MATCH - SEED + 1 - width
    least = np.minimum(least[: len(least) - rest], least[rest:])
    # Windows may not reach into the next text or cover the line feed that ends their own.
    counts = np.maximum(np.diff(block.bounds) - MATCH, 0)
    text = np.repeat(np.arange(len(block)), counts)
    starts = block.bounds[text] + np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    least = least[starts]
    new = np.flatnonzero((np.diff(least, prepend=0) != 0) | (np.diff(text, prepend=-1) != 0) | (np.arange(len(text)) == 0)) if len(text) else none
    if not len(new):
        return least[new], none, none, none
    first, last = starts[new], starts[np.append(new[1:], len(text)) - 1]
    # Long runs come from text that repeats itself; cut up, they become equal pieces.
    cuts = (last - first) // PIECE_WINDOWS + 1
    run = np.repeat(np.arange(len(new)), cuts)
    begin = first[run] + (np.arange(len(run)) - (np.cumsum(cuts) - cuts)[run]) * PIECE_WINDOWS
    return least[new][run], text[new][run], begin, np.minimum(begin + PIECE_WINDOWS - 1, last[run])


def holds_twice(codes: np.ndarray, seed: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which pieces hold their seed at two places; only these can repeat a window of their own."""
    marks = np.zeros(1 << 20, bool)
    marks[seed >> np.uint64(44)] = True
    places = np.flatnonzero(marks[codes >> np.uint64(44)])
    known, number = np.unique(codes[places], return_inverse=True)
    filed = np.sort(number * len(codes) + places)
    begin = np.searchsorted(known, seed) * len(codes)
    return np.searchsorted(filed, begin + last + MATCH - SEED, "right") - np.searchsorted(filed, begin + first) > 1


def sort_suffixes(eights: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The places 0 to ``size`` - 1 in the order of the ``MATCH`` bytes from each on, and their ranks in that order.

    Places are ranked by eight bytes first. The rank of the place ``depth`` bytes further on
    then parts those still tied, which doubles the depth each time. The last step is shorter, so
    that it ends at ``MATCH`` bytes: places share a rank exactly if those bytes are equal.
    """
    key, open_slots, depth = eights[:size], np.arange(size), 8
    order, rank = np.arange(size), np.zeros(size + MATCH, np.int64)
    while True:
        turn = np.argsort(key)
        key, suffix = key[turn], order[open_slots][turn]
        order[open_slots] = suffix
        new = np.ones(len(key) + 1, bool)
        new[1:-1] = key[1:] != key[:-1]
        rank[suffix] = np.maximum.accumulate(np.where(new[:-1], open_slots, 0)) + 1
        open_slots = open_slots[~(new[:-1] & new[1:])]
        if depth == MATCH or not len(open_slots):
            return order, rank[order]
        tied, step = order[open_slots], min(depth, MATCH - depth)
        key = rank[tied] * (size + 1) + rank[tied + step]
        depth += step


class Shard:
    """The windows of some pieces in sorted order: ``heads`` are the earliest of equal ones, ``repeats`` the others."""

    def __init__(self, doc: np.ndarray, start: np.ndarray, texts: list[bytes]) -> None:
        length = np.array([len(text) for text in texts], np.int64)
        data = np.frombuffer(b"".join([*texts, bytes(MATCH + 8)]), np.uint8)
        self.eights = _eights(data).astype(np.uint64)
        size = int(length.sum())
        piece = np.repeat(np.arange(len(texts)), length)
        inside = np.arange(size) - (np.cumsum(length) - length)[piece]
        self.doc, self.start = doc[piece], start[piece] + inside
        order, group = sort_suffixes(self.eights, size)
        whole = (inside <= length[piece] - MATCH)[order]  # the others run over the end of their piece
        order, group = order[whole], group[whole]
        tied = np.flatnonzero(np.bincount(group)[group] > 1)
        places = order[tied]
        order[tied] = places[np.lexsort((self.start[places], self.doc[places], group[tied]))]
        first = np.diff(group, prepend=0) != 0
        self.heads, self.repeats = order[first], order[~first]

    def find(self, other: Shard) -> tuple[np.ndarray, np.ndarray]:
        """The heads here and in ``other`` that are equal windows, by binary search."""
        low, high = np.zeros(len(other.heads), np.int64), np.full(len(other.heads), len(self.heads))
        found = np.full(len(other.heads), -1)
        going = np.arange(len(other.heads))
        while len(going := going[low[going] < high[going]]):
            middle = (low[going] + high[going]) // 2
            sign, tied = np.zeros(len(going), np.int8), np.arange(len(going))
            for depth in (*range(0, MATCH - 8, 8), MATCH - 8):
                here, there = self.eights[self.heads[middle[tied]] + depth], other.eights[other.heads[going[tied]] + depth]
                sign[tied] = (here > there).astype(np.int8) - (here < there)
                tied = tied[here == there]
            found[going[tied]] = middle[tied]
            low[going[sign <= 0]] = middle[sign <= 0] + 1
            high[going[sign >= 0]] = middle[sign >= 0]
        return self.heads[found[found >= 0]], other.heads[found >= 0]


def repeats_in_shard(shards: list[Shard]) -> tuple[np.ndarray, np.ndarray]:
    """Document and start of every window of one shard, or of two that are merged, that stands earlier in them."""
    doc, start = [s.doc[s.repeats] for s in shards], [s.start[s.repeats] for s in shards]
    if len(shards) == 2:
        left, right = shards
        a, b = left.find(right)
        later = (left.doc[a] > right.doc[b]) | (left.doc[a] == right.doc[b]) & (left.start[a] > right.start[b])
        doc.append(np.where(later, left.doc[a], right.doc[b]))
        start.append(np.where(later, left.start[a], right.start[b]))
    return np.concatenate(doc), np.concatenate(start)


def _spans(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """Joins overlapping and touching spans of the same document."""
    order = np.lexsort((starts, docs))
    docs, starts, ends = docs[order], starts[order], ends[order]
    if len(docs):
        # Documents follow each other, so the furthest end so far only counts within one.
        shift = np.cumsum(np.diff(docs, prepend=docs[0]) != 0) * (int(ends.max()) + 1)
        reach = np.maximum.accumulate(ends + shift)
        new = np.flatnonzero(np.append(True, (starts + shift)[1:] > reach[:-1]))
        last = np.append(new[1:], len(docs)) - 1
        yield pa.RecordBatch.from_pydict({"doc": docs[new], "start": starts[new], "end": (reach - shift)[last]})


def _cut(batches):
    """The pieces of all texts; ``known`` ones repeat an earlier piece of the same block."""
    hashed = SpanHasher()
    for batch in batches:
        keys = batch["doc"].to_numpy(zero_copy_only=False)
        for block in text_blocks(batch["text"], BLOCK_BYTES):
            codes = seed_codes(block.data)
            seed, text, first, last = pieces(block, codes)
            doc, start, end = keys[block.first + text], first - block.bounds[text], last + MATCH - block.bounds[text]
            code = hashed(block.data, first, last + MATCH)
            order = np.lexsort((start, doc, code))
            known = np.zeros(len(code), bool)
            known[order[1:]] = code[order[1:]] == code[order[:-1]]
            twice = holds_twice(codes, seed, first, last) if len(seed) else known
            # Known repeats need not meet the others of their seed; they are spread over all tasks.
            seed = np.where(known, mixed(code + mixed(doc.astype(np.uint64)) + start.astype(np.uint64)), seed) if len(seed) else seed
            yield pa.RecordBatch.from_pydict({"seed": seed.view(np.int64), "code": code.view(np.int64), "doc": doc, "start": start, "end": end, "known": known, "twice": twice})


def _fetch(batches):
    """The texts of the wanted pieces of each document."""
    for batch in batches:
        for doc, text, wanted in zip(batch["doc"].to_pylist(), batch["text"], batch["wanted"], strict=True):
            body, wanted = text.as_py().encode(), wanted.values
            shard, side, start, end = (wanted.field(i) for i in range(4))
            texts = [body[i:j] for i, j in zip(start.to_pylist(), end.to_pylist(), strict=True)]
            rows = pa.RecordBatch.from_arrays([shard, side, pa.array([doc] * len(texts), pa.int64()), start, pa.array(texts, pa.binary())], names=["shard", "side", "doc", "start", "piece"])
            # Where rows share a key, the wanted piece may lie beyond the end of one of them.
            yield rows.filter(pa.array([len(t) >= MATCH for t in texts], pa.bool_()))


def _search(batches):
    """Spans that stand earlier in their shard; the rows of a shard follow each other."""
    held, shard = [], None
    for batch in batches:
        values = batch["shard"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            if high > low and values[low] != shard:
                yield from _compare(held)
                held, shard = [], values[low]
            held.append(batch.slice(low, high - low))
    yield from _compare(held)


def _compare(held: list[pa.RecordBatch]):
    if held:
        rows = pa.Table.from_batches(held)
        side = rows["side"].to_numpy()
        sides = [rows.filter(pa.array(side == n)) for n in np.unique(side)]
        doc, start = repeats_in_shard([Shard(s["doc"].to_numpy(), s["start"].to_numpy(), s["piece"].to_pylist()) for s in sides])
        yield from _spans(doc, start, start + MATCH)


def find_repeats(docs: DataFrame, part_pieces: int = PART_PIECES) -> DataFrame:
    """Spans to remove, ``doc``, ``start`` and ``end`` in bytes, for ``docs`` with ``doc`` and ``text``. Spans may overlap.

    A seed with more than ``part_pieces`` different pieces is split into parts.
    """
    by_seed = Window.partitionBy("seed")
    cut_up = docs.select("doc", "text").mapInArrow(_cut, "seed long, code long, doc long, start long, end long, known boolean, twice boolean")
    same = F.col("code").eqNullSafe(F.lag("code").over(by_seed.orderBy("code", "doc", "start")))
    counted = cut_up.withColumn("first", ~F.col("known") & ~same).withColumn("contents", F.sum(F.col("first").cast("long")).over(by_seed))
    found = stored(counted.where("not first or contents > 1 or twice").drop("known", "twice"), "repeated-pieces")

    wanted = found.where("first")
    shards = max(1, (wanted.agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 0) // SHARD_BYTES)
    parts = F.ceil(F.col("contents") / part_pieces)
    part = F.pmod("code", parts)
    others = F.when(parts > 1, F.filter(F.sequence(F.lit(0), parts - 1), lambda other: other != part)).otherwise(F.array(part))
    met = wanted.select("seed", "doc", "start", "end", part.alias("part"), F.explode(others).alias("other"))
    pair = F.xxhash64("seed", F.least("part", "other"), F.greatest("part", "other"))
    shard = F.when(F.col("part") == F.col("other"), F.pmod(F.xxhash64("seed"), F.lit(shards))).otherwise(pair)
    met = met.select("doc", F.struct(shard.alias("shard"), (F.col("part") > F.col("other")).cast("int").alias("side"), "start", "end").alias("piece"))
    texts = docs.join(met.groupBy("doc").agg(F.collect_list("piece").alias("wanted")), "doc").mapInArrow(_fetch, "shard long, side int, doc long, start long, piece binary")
    searched = texts.repartition("shard").sortWithinPartitions("shard").mapInArrow(_search, "doc long, start long, end long")
    return found.where("not first").select("doc", "start", "end").union(searched)


def remove_repeats(docs: DataFrame, text: str, key: str, part_pieces: int = PART_PIECES) -> DataFrame:
    """For each row: ``key``, ``kept`` (the remaining bytes), and ``removed``, the maximal removed spans in bytes.

    ``key`` is a whole number that tells documents apart; rows that share one are all cut
    where any of them repeats something. A null text is empty, a null key counts as -1.
    Strings are judged on the input, not on what is left. Other columns are not read.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(key).cast("long"), F.lit(-1)).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    spans = find_repeats(rows, part_pieces).groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))

    @F.arrow_udf("struct<kept: binary, removed: array<struct<start: long, end: long>>>")
    def cut_out(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for value, places in zip(texts, found, strict=True):
            body, joined = value.as_py().encode(), []
            for place in places.as_py() or []:
                start, end = place["start"], min(place["end"], len(body))
                if joined and start <= joined[-1]["end"]:
                    joined[-1]["end"] = max(joined[-1]["end"], end)
                elif start < end:
                    joined.append({"start": start, "end": end})
            edges = [0, *(place[side] for place in joined for side in ("start", "end")), len(body)]
            out.append({"kept": b"".join(body[i:j] for i, j in zip(edges[::2], edges[1::2], strict=True)), "removed": joined})
        return pa.array(out, pa.struct([("kept", pa.binary()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]))

    cut = rows.join(spans, "doc", "left").select("key", cut_out("text", "spans").alias("cut"))
    return cut.select(F.col("key").alias(key), "cut.kept", "cut.removed")
