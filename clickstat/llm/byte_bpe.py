"""Byte-level BPE encoding by a transducer, and streaming decoding.

Merging pairs by rank has a useful property: two tokens may stand side by side exactly if
merging their joined bytes gives the same two tokens back. ``Transducer`` turns that into
a machine that reads a byte at a time. A state holds all ways in which the text so far can
go on: how far into a token each one is, and the tokens on which they still differ. A token
is put out as soon as all ways agree on it. States and steps are built when first needed
and kept. The distinct words of many texts go through the machine side by side, so that
numpy looks up one byte of each at a time.

A token id list is kept as binary, four little-endian bytes for each id.
"""

from __future__ import annotations

import base64
import codecs
import marshal
import mmap
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Letters and numbers that Unicode got after version 16. Vocabularies split as if these were signs.
NEW_CHARACTERS = (
    "558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD-A7F1 AB6C-AB6D 107BB-107BF 10940-10959 10EC5-10EEE 11B0A 11DB0-11DF1 "
    "1246F-1247F 12550-12686 16EA0-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DFFF "
    "1E6C0-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"
)
_NEW = "[" + " ".join("-".join(f"\\U{end:0>8}" for end in part.split("-")) for part in NEW_CHARACTERS.split()).replace(" ", "") + "]"


def split_pattern(letter: str = r"\p{L}", number: str = r"\p{N}", sign: str = r"[^\p{White_Space}\p{L}\p{N}]") -> str:
    """Contractions, words, numbers and signs with the blank before them, then white space.

    White space is spelled out, as regular expression libraries differ on control characters.
    """
    return rf"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?{sign}+|\p{{White_Space}}+(?!\P{{White_Space}})|\p{{White_Space}}+"


_HAS_NEW = regex.compile(_NEW)
_MAY_HAVE_NEW = re.compile("[\u0558-\u0cdc\u208f-\U0010ffff]")  # rules out most texts faster
_SPLIT = regex.compile(split_pattern())
_SPLIT_NEW = regex.compile(split_pattern(rf"(?:(?!{_NEW})\p{{L}})", rf"(?:(?!{_NEW})\p{{N}})", rf"(?:{_NEW}(?<=[\p{{L}}\p{{N}}])|[^\p{{White_Space}}\p{{L}}\p{{N}}])"))


def splitter(text: str) -> regex.Pattern:
    """The pattern whose matches are encoded one by one; texts with new characters need a slower one."""
    return _SPLIT if text.isascii() or not _MAY_HAVE_NEW.search(text) or not _HAS_NEW.search(text) else _SPLIT_NEW


STATE_BITS = 18
STATES_KEPT = 1 << 17
PAIRS_KEPT = 1 << 18
FIRST_STEPS = 1 << 18
STEP_BYTES = 1 << 17
SHORT_PIECE = 64
FEW_TOKENS = 16
END = 0xFF  # never part of UTF-8, so it can stand for the end of a piece
DECODE_TOKENS = 1 << 16
LONG_TEXT = 1 << 20
GROUP_PIECES = 1 << 18


class Transducer:
    """Encodes one piece of bytes; the same ids as merging the pair of lowest rank again and again."""

    def __init__(self, tokens: dict[bytes, int]) -> None:
        self.ranks = tokens
        self.bytes_of = {rank: token for token, rank in tokens.items()}
        self.children: list[dict[int, int]] = [{}]
        self.token_at: dict[int, int] = {}
        below: list[list[int]] = [[]]
        for token, rank in tokens.items():
            node = 0
            for byte in token:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    below.append([])
                node = self.children[node][byte]
                if len(below[node]) <= FEW_TOKENS:
                    below[node].append(rank)
            self.token_at[node] = rank
        # The tokens that go on from a node, where they are few.
        self.below = [tuple(t for t in ranks if t != self.token_at.get(node)) if len(ranks) <= FEW_TOKENS else None for node, ranks in enumerate(below)]
        self.never = max(self.bytes_of) + 1
        self.whole = pa.array(list(tokens), pa.binary())
        self.whole_ranks = np.array(list(tokens.values()))
        self.edges: dict[int, tuple[list[int] | None, list[int] | None]] = {}
        self.fits: dict[int, bool | tuple[int, ...]] = {}
        self._forget()

    def _forget(self) -> None:
        """Only the start: nothing read, no token before."""
        self.states: list[bytes] = []
        self.numbers: dict[bytes, int] = {}
        self._number(((0, None, ()),))
        # The number of the step for each byte and state, 0 where unknown. Keys begin with the byte, so that
        # bytes which never occur take no memory; numpy would ask for large pages and so fill the gaps.
        self.table = np.frombuffer(mmap.mmap(-1, 4 * 256 << STATE_BITS), np.int32)
        # Each step: the place of the output in ``pool``, its length and the next state.
        self.steps = np.zeros(FIRST_STEPS, np.int64)
        self.steps_known = 1
        self.pool = array("I", range(self.never))

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """The ids of each of the binary ``pieces``, none of them empty."""
        token = pc.index_in(pieces, self.whole)  # once for all, as it hashes the vocabulary
        ends = np.cumsum(pc.binary_length(pieces).to_numpy(zero_copy_only=False), dtype=np.int64)
        found, first = [pa.array([], pa.list_(pa.uint32()))], 0
        while first < len(pieces):
            last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + STEP_BYTES, "right")))
            found.append(self._encode_some(pieces[first:last], token[first:last]))
            first = last
        return pa.concat_arrays(found)

    def _encode_some(self, pieces: pa.Array, token: pa.Array) -> pa.ListArray:
        sizes = pc.binary_length(pieces).to_numpy(zero_copy_only=False).astype(np.int64)
        known = np.flatnonzero(token.is_valid())
        longer = [(i, self._encode_long(pieces[i].as_py())) for i in np.flatnonzero((sizes > SHORT_PIECE) & token.is_null().to_numpy(zero_copy_only=False)).tolist()]
        if len(self.states) > STATES_KEPT:
            self._forget()
        owners, places, lengths = [known], [self.whole_ranks[token.drop_null().to_numpy()]], [np.ones(len(known), np.int64)]

        # All short pieces go through the machine side by side, the longest first.
        data = np.frombuffer(b"".join(pieces.to_pylist()) + b"\0", np.uint8)
        todo = np.flatnonzero((sizes <= SHORT_PIECE) & token.is_null().to_numpy(zero_copy_only=False))
        todo = todo[np.argsort(-sizes[todo], kind="stable")]
        begin, state = (np.cumsum(sizes) - sizes)[todo], np.zeros(len(todo), np.int64)
        for at in range(int(sizes[todo].max(initial=-1)) + 1):
            going, reading = np.searchsorted(-sizes[todo], [-at, -at - 1], "right")
            byte = data[begin[:going] + at].astype(np.int64)
            byte[reading:] = END
            keys = byte << STATE_BITS | state[:going]
            number = self.table[keys]
            if not number.all():
                for key in np.unique(keys[number == 0]).tolist():
                    self._step(key)
                number = self.table[keys]
            step = self.steps[number]
            state[:going] = step & 0xFFFFFF
            length = step >> 24 & 0xFF
            output = np.flatnonzero(length)
            owners.append(todo[output])
            places.append(step[output] >> 32)
            lengths.append(length[output])

        pool = [np.array(self.pool, np.uint32)]
        for i, ids in longer:
            owners.append(np.array([i]))
            places.append(np.array([sum(map(len, pool))]))
            lengths.append(np.array([len(ids)]))
            pool.append(np.array(ids, np.uint32))
        owner, place, length = map(np.concatenate, (owners, places, lengths))
        order = np.argsort(owner, kind="stable")
        owner, place, length = owner[order], place[order], length[order]
        ends = np.cumsum(length)
        ids = np.concatenate(pool)[np.repeat(place - ends + length, length) + np.arange(length.sum())]
        starts = np.concatenate([[0], ends])[np.searchsorted(owner, np.arange(len(pieces) + 1))]
        return pa.ListArray.from_arrays(starts.astype(np.int32), ids)

    def _encode_long(self, piece: bytes) -> list[int]:
        state, out = 0, []
        for byte in (*piece, END):
            if len(self.states) > STATES_KEPT:
                ways = self._ways(state)
                self._forget()
                state = self._number(ways)
            key = byte << STATE_BITS | state
            step = int(self.steps[self.table[key]]) or self._step(key)
            out += self.pool[step >> 32 : (step >> 32) + (step >> 24 & 0xFF)]
            state = step & 0xFFFFFF
        return out

    def _number(self, ways: tuple) -> int:
        packed = marshal.dumps(ways, 2)  # a tenth of the memory; equal ways give equal bytes in this version
        number = self.numbers.setdefault(packed, len(self.states))
        if number == len(self.states):
            self.states.append(packed)
        return number

    def _ways(self, state: int) -> tuple:
        return marshal.loads(self.states[state])

    def _keep(self, key: int, goal: int, out: tuple[int, ...]) -> int:
        if self.steps_known == len(self.steps):
            self.steps = np.concatenate([self.steps, np.zeros_like(self.steps)])
        step = (len(self.pool) << 8 | len(out)) << 24 | goal
        self.steps[self.steps_known] = step
        self.table[key] = self.steps_known
        self.steps_known += 1
        self.pool.extend(out)
        return step

    def _step(self, key: int) -> int:
        """Finds the next state and the output for a state and a byte. At the end, the one way that ends in a token wins."""
        byte, state = key >> STATE_BITS, key & (1 << STATE_BITS) - 1
        if byte == END:
            return self._keep(key, 1, next(tail for node, _, tail in self._ways(state) if node == 0))
        ways = []
        for node, last, tail in self._ways(state):
            node = self.children[node].get(byte)
            if node is None:
                continue
            token = self.token_at.get(node)
            if token is not None and (token in last if type(last) is tuple else self._may_follow(last, token)):
                ways.append((0, token, (*tail, token)))
            if self.children[node]:
                left = self._still_open(last, node)
                if left != ():
                    ways.append((node, left, tail))
        tails = [tail for _, _, tail in ways]
        low, high = min(tails), max(tails)
        agreed = 0
        while agreed < len(low) and low[agreed] == high[agreed]:
            agreed += 1
        after = tuple([(node, last, tail[agreed:]) for node, last, tail in ways] if agreed else ways)
        return self._keep(key, self._number(after), low[:agreed])

    def _still_open(self, last: int | tuple[int, ...] | None, node: int) -> int | tuple[int, ...] | None:
        """The tokens that may yet come of ``node`` after ``last`` if they are few, else ``last`` itself.

        It ends hopeless ways early and makes states alike, so that there are fewer of them.
        """
        below = self.below[node]
        if below is None:
            return last
        if type(last) is tuple:
            return tuple([t for t in last if t in below])
        pair = ~self._pair(last, node)
        left = self.fits.get(pair)
        if left is None:
            left = self.fits[pair] = tuple([t for t in below if self._may_follow(last, t)])
        return left

    def _pair(self, last: int | None, other: int) -> int:
        """One number for a token, or none, and what comes after it; it takes less memory than a pair."""
        return (self.never if last is None else last) << 32 | other

    def _may_follow(self, last: int | None, token: int) -> bool:
        """Whether merging leaves the border between two tokens alone.

        Tokens grow by merges of rising rank. While two grow side by side, their parts at the
        border change; a merge across it happens if its rank comes before the next change on
        either side. Of equal merges the left one is first.
        """
        pair = self._pair(last, token)
        fits = self.fits.get(pair)
        if fits is None:
            if len(self.fits) > PAIRS_KEPT:
                self.fits.clear()
            fits = self.fits[pair] = self._border_holds(last, token)
        return fits

    def _border_holds(self, last: int | None, token: int) -> bool:
        starts = self._grown(token, 0)
        if last is None or starts is None:
            return starts is not None
        ends = self._grown(last, 1)
        left = right = 0
        while True:
            left_change = ends[left + 1] if left + 1 < len(ends) else self.never
            right_change = starts[right + 1] if right + 1 < len(starts) else self.never
            across = self.ranks.get(self.bytes_of[ends[left]] + self.bytes_of[starts[right]], self.never)
            if across < left_change and across <= right_change and across != self.never:
                return False
            if left_change == right_change == self.never:
                return True
            if left_change <= right_change:
                left += 1
            else:
                right += 1

    def _grown(self, token: int, side: int) -> list[int] | None:
        """The parts that stand at a token's start (side 0) or end (1) while it is merged; None if merging never gives it."""
        if token not in self.edges:
            parts = [self.ranks[bytes([byte])] for byte in self.bytes_of[token]]
            first, final = parts[:1], parts[-1:]
            while len(parts) > 1:
                rank, at = min((self.ranks.get(self.bytes_of[parts[i]] + self.bytes_of[parts[i + 1]], self.never), i) for i in range(len(parts) - 1))
                if rank == self.never:
                    break
                parts[at : at + 2] = [rank]
                if at == 0:
                    first.append(rank)
                if at == len(parts) - 1:
                    final.append(rank)
            self.edges[token] = (first, final) if len(parts) == 1 else (None, None)
        return self.edges[token][side]


class Codec:
    """A vocabulary with what has been learned about it so far; travels as the vocabulary alone."""

    def __init__(self, tokens: dict[bytes, int]) -> None:
        self.tokens = tokens
        self.transducer: Transducer | None = None
        self.vocabulary: pa.Array | None = None

    def __reduce__(self):
        return Codec, (self.tokens,)

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The packed ids of each text."""
        if self.transducer is None:
            self.transducer = Transducer(self.tokens)
        pieces: list[str] = []
        ends = [0]
        for text in texts:
            if len(text) >= LONG_TEXT:
                yield from self._packed(pieces, ends)
                pieces, ends = [], [0]
                parts = batched((match[0] for match in splitter(text).finditer(text)), GROUP_PIECES)
                yield b"".join(ids for part in parts for ids in self._packed(part, [0, len(part)]))
                continue
            pieces += splitter(text).findall(text)
            ends.append(len(pieces))
            if len(pieces) >= GROUP_PIECES:
                yield from self._packed(pieces, ends)
                pieces, ends = [], [0]
        yield from self._packed(pieces, ends)

    def _packed(self, pieces: Sequence[str], ends: list[int]) -> Iterator[bytes]:
        """The packed ids of each stretch of ``pieces`` between two ``ends``; each distinct piece is looked up once."""
        coded = pa.array(pieces, pa.string()).dictionary_encode()
        found = self.transducer.encode(coded.dictionary.cast(pa.binary())).take(coded.indices)
        ids, edges = found.flatten().to_numpy(), found.offsets.to_numpy()[ends]
        for first, last in pairwise(edges - edges[0]):
            yield ids[first:last].tobytes()

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """The text in parts, as soon as their characters are complete; broken bytes become U+FFFD."""
        if self.vocabulary is None:
            bytes_of = {rank: token for token, rank in self.tokens.items()}
            self.vocabulary = pa.array(map(bytes_of.get, range(max(bytes_of) + 1)), pa.binary())
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        ids = np.asarray(ids)
        for first in range(0, len(ids), DECODE_TOKENS):
            tokens = self.vocabulary.take(pa.array(ids[first : first + DECODE_TOKENS]))
            yield decoder.decode(tokens.buffers()[2] or b"")
        yield decoder.decode(b"", final=True)


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode(spark: SparkSession, codec: Codec, text: Column) -> Column:
    """Packed token ids of a whole text. Special tokens have no meaning here; a null text gives no ids."""
    shared = spark.sparkContext.broadcast(codec)

    @F.arrow_udf("binary")
    def token_ids(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.encode(t.as_py() or "" for t in texts), pa.binary())

    return token_ids(text)


def decode(spark: SparkSession, codec: Codec, ids: Column) -> Column:
    """The text of packed token ids; null counts as no ids."""
    shared = spark.sparkContext.broadcast(codec)

    @F.arrow_udf("string")
    def text_of(packed: pa.Array) -> pa.Array:
        return pa.array(("".join(shared.value.decode(np.frombuffer(p.as_py() or b"", "<u4"))) for p in packed), pa.string())

    return text_of(ids)
