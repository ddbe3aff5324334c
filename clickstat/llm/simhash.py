"""Near-duplicate documents by SimHash fingerprints, with a search that misses no pair.

A fingerprint has 64 bits, each the majority of that bit over the hashes of all word
shingles. Fingerprints that differ in at most ``radius`` bits are linked. To find them, the
bits are masked in 2 ** (radius + 1) - 1 ways. The masks are built from vectors over two
elements such that for any ``radius`` differing bits, one mask leaves all of them out;
each pair within the radius therefore meets in at least one table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstat.llm.components import connected_components
from clickstat.llm.texts import IS_SPACE, LOWER, text_blocks, word_spans
from clickstat.session import shared_root

BITS = 64
HASH_SEED = 42
SMALL_BUCKET = 4096


def fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """A 64-bit fingerprint for each text; zero for one without words.

    A text with fewer than ``shingle_words`` words is one shingle of all its words.
    """
    prints = np.zeros(len(texts), np.uint64)
    for block in text_blocks(texts):
        starts, ends, firsts = word_spans(block)
        if not len(starts):
            continue
        # Each word and one blank after it, so that a shingle is one stretch of bytes.
        word = ~IS_SPACE[block.data]
        kept = word | np.concatenate([[False], word[:-1]])
        packed = np.where(word, LOWER[block.data], 0x20)[kept].tobytes()
        lengths = ends - starts
        starts = np.concatenate([[0], np.cumsum(lengths[:-1] + 1)])
        ends = starts + lengths

        words = np.diff(firsts)
        some = np.flatnonzero(words)
        shingles = np.maximum(words[some] - shingle_words + 1, 1)
        offsets = np.concatenate([[0], np.cumsum(shingles[:-1])])
        begin = np.arange(shingles.sum()) + np.repeat(firsts[:-1][some] - offsets, shingles)
        end = begin + np.repeat(np.minimum(words[some], shingle_words), shingles) - 1
        spans = zip(starts[begin].tolist(), ends[end].tolist(), strict=True)
        hashes = np.fromiter((xxhash.xxh64_intdigest(packed[i:j], HASH_SEED) for i, j in spans), np.uint64, len(begin))
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, offsets, axis=0, dtype=np.int64)
        majority = np.packbits(2 * ones > shingles[:, None], axis=1, bitorder="little")
        prints[block.first + some] = majority.view("<u8")[:, 0]
    return prints


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The fingerprint as a signed 64-bit integer; a null text counts as empty."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(texts, shingle_words).view(np.int64))

    return simhash(text)


def covering_masks(radius: int, bits: np.ndarray = np.arange(BITS)) -> np.ndarray:
    """Masks over the places ``bits``, of which at least one is zero on any ``radius`` of them.

    Each bit gets a vector of radius + 1 binary elements; mask v keeps the bits whose vector
    has an odd product with v. For ``radius`` vectors some v is even with all of them. More
    than ``radius`` bits get vectors that span all elements, so no mask is zero everywhere.
    """
    numbers = np.arange(1, 1 << (radius + 1))
    units_first = numbers[np.argsort(np.bitwise_count(numbers), kind="stable")]
    vectors = np.random.default_rng(7).permutation(np.resize(units_first, len(bits)))
    kept = np.bitwise_count(numbers[:, None] & vectors) & 1
    return (kept.astype(np.uint64) << bits.astype(np.uint64)).sum(axis=1, dtype=np.uint64)


def spanning_links(prints: np.ndarray, radius: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect just what is connected within ``radius``, one at most for each distinct fingerprint and table.

    A fingerprint that is reached once leaves the search, so a dense group costs little. A
    large bucket is cut again, as its pairs may also be far apart. The masks for that cover
    the bits that still vary in it: the mask that made the bucket would not cut it, and the
    others part pairs that only that mask brings together.
    """
    varying = np.flatnonzero(np.bitwise_or.reduce(prints ^ prints[0]) >> np.arange(BITS, dtype=np.uint64) & np.uint64(1))
    if len(prints) > SMALL_BUCKET and len(varying) > radius:
        found = []
        for mask in covering_masks(radius, varying):
            bucket = prints & mask
            order = np.argsort(bucket, kind="stable")
            cuts = np.flatnonzero(np.diff(bucket[order])) + 1
            for part in np.split(prints[order], cuts):
                if len(part) > 1:
                    found += spanning_links(part, radius)
        return found
    found, rest = [], prints
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            node = reached.pop()
            near = np.bitwise_count(rest ^ node) <= radius
            if near.any():
                found.append((np.full(near.sum(), node), rest[near]))
                reached.extend(rest[near])
                rest = rest[~near]
    return found


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints of the column ``print`` within ``radius`` bits, directly or by others."""
    masks = covering_masks(radius)
    table = F.explode(F.array(*(F.struct(F.lit(i).cast("short").alias("table"), F.col("print").bitwiseAND(F.lit(int(m))).alias("bucket")) for i, m in enumerate(masks.view(np.int64)))))
    rows = prints.select("print").distinct().select("print", table.alias("t")).select("t.table", "t.bucket", "print")
    dealt = rows.repartition("table", "bucket").sortWithinPartitions("table", "bucket")

    def search(batches):
        held = None
        for batch in batches:
            now = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("table", "bucket", "print")])
            held = now if held is None else np.hstack([held, now])
            new = np.flatnonzero((held[0, 1:] != held[0, :-1]) | (held[1, 1:] != held[1, :-1])) + 1
            if len(new):  # the last bucket may go on in the next batch
                yield from links(held[2, : new[-1]], new[:-1])
                held = held[:, new[-1] :]
        if held is not None:
            yield from links(held[2], np.zeros(0, np.int64))

    def links(values, cuts):
        edges = np.concatenate([[0], cuts, [len(values)]])
        sizes, values = np.diff(edges), values.view(np.uint64)
        two = edges[:-1][sizes == 2]
        near = two[np.bitwise_count(values[two] ^ values[two + 1]) <= radius]
        found = [(values[near], values[near + 1])]
        for i in np.flatnonzero(sizes > 2):
            found += spanning_links(values[edges[i] : edges[i + 1]], radius)
        a, b = (np.concatenate(side).view(np.int64) for side in zip(*found, strict=True))
        if len(a):
            yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    return dealt.mapInArrow(search, "a long, b long")


def group_near_duplicates(docs: DataFrame, text: str, key: str, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """For each row of ``docs``: ``key``, its ``fingerprint`` and ``group``, the smallest key it is linked to, itself included.

    Links count through other documents. Texts without words share fingerprint zero and are
    linked like any other. Rows that repeat a key each get a row; null keys are never the
    smallest. Other columns of ``docs`` are not read.
    """
    shared_root(docs.sparkSession)
    prints = docs.select(F.col(key).alias("key"), fingerprint(F.col(text), shingle_words).alias("print")).checkpoint()
    firsts = prints.groupBy("print").agg(F.min("key").alias("first"))
    roots = connected_components(near_links(prints, radius)).withColumnsRenamed({"node": "print"})
    linked = firsts.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    groups = linked.groupBy("root").agg(F.min("first").alias("group"))
    found = linked.join(groups, "root").select("print", "group")
    return prints.join(found, "print").select(F.col("key").alias(key), F.col("print").alias("fingerprint"), "group")
