"""Personal data in texts: patterns, and terms that give away whom a pattern protects.

E-mail addresses, network addresses, card and phone numbers are found by their form.
Removing them is not enough if a word of the text occurs almost only with them: who reads the
word knows the entity, wherever in the text it stands. How much a term tells is the pointwise mutual information of term
and entity over the corpus, as a share of the entity's own information. Terms above a limit
are marked as spans too, so that ``redact`` can take them out with the rest.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstat.llm.texts import LETTERS, SpanHasher, text_blocks, word_spans
from clickstat.session import shared_root

KINDS = ("email", "ip", "card", "phone", "term")
NEAR_WORDS = 5
NEAR_CHARS = 200
MARKS = 1 << 22

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A digit run that fails from its start fails from every later start, so it is tried once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile("[A-Za-z\x80-\U0010ffff]+")


def emails(text: str):
    """Start and end of each address, from one @ to the next, so that long words cost no more than short ones."""
    done, at = 0, text.find("@")
    while at >= 0:
        local = text[done:at]
        start = at - (len(local) - len(local.rstrip(_LOCAL)))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def patterns(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of all matches in order. The end is exclusive; places count characters."""
    found = [(start, 0, end) for start, end in emails(text)]
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]  # a part may have more digits than int() takes
        if all(len(part) < 4 and int(part or 0) <= 255 for part in parts):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, match[0])) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


def _near_terms(text: str, start: int, end: int) -> list[tuple[int, int]]:
    before = [m.span() for m in _TERM.finditer(text, max(0, start - NEAR_CHARS), start)][-NEAR_WORDS:]
    return before + [m.span() for m, _ in zip(_TERM.finditer(text, end, end + NEAR_CHARS), range(NEAR_WORDS), strict=False)]


def _word_codes(words: list[str]) -> np.ndarray:
    """The hashes that ``word_spans`` and ``SpanHasher`` give the same words inside a text."""
    hashed, codes = SpanHasher(), [np.zeros(0, np.uint64)]
    for block in text_blocks(pa.array(words, pa.string())):
        codes.append(hashed(LETTERS[block.data], block.bounds[:-1], block.bounds[1:] - 1))
    return np.concatenate(codes).view(np.int64)


def terms_outside(text: Column, spans: Column) -> Column:
    """All words of the text but those inside a span: an array of ``term``, ``start`` and ``end``."""

    @F.arrow_udf("array<struct<term: long, start: int, end: int>>")
    def terms(texts: pa.Array, found: pa.Array) -> pa.Array:
        sizes, places, words = [0], [], []
        for value, inside in zip(texts.to_pylist(), found.to_pylist(), strict=True):
            at, reached = 0, 0
            for match in _TERM.finditer(value):
                while at < len(inside) and inside[at]["start"] <= match.start():
                    reached, at = max(reached, inside[at]["end"]), at + 1
                if match.end() > reached:
                    places.append(match.span())
                    words.append(match[0])
            sizes.append(len(places))
        starts, ends = np.array(places, np.int32).reshape(-1, 2).T
        values = pa.StructArray.from_arrays([pa.array(_word_codes(words)), pa.array(starts), pa.array(ends)], ["term", "start", "end"])
        return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), values)

    return terms(text, spans)


_SPAN = "struct<start: int, kind: int, end: int>"
_FOUND = f"struct<spans: array<{_SPAN}>, near: array<struct<entity: string, term: long, context: long>>>"


def find_patterns(text: Column) -> Column:
    """A struct of ``spans`` and ``near``: the words beside each match, with the matched value."""

    @F.arrow_udf(_FOUND)
    def found(texts: pa.Array) -> pa.Array:
        rows, words, contexts = [], [], []
        for value in texts:
            text = value.as_py() or ""
            spans, near = patterns(text), []
            for start, kind, end in spans:
                beside = _near_terms(text, start, end)
                context = " ".join(text[a:b] for a, b in beside)
                for a, b in beside or [(start, start)]:  # an entity that stands alone has an empty word beside it
                    near.append({"entity": f"{KINDS[kind]}:{text[start:end].lower()}"})
                    words.append(text[a:b])
                    contexts.append(context)
            rows.append({"spans": [{"start": s, "kind": k, "end": e} for s, k, e in spans], "near": near})
        codes = iter(zip(_word_codes(words).tolist(), _word_codes(contexts).tolist(), strict=True))
        for row in rows:
            for term in row["near"]:
                term["term"], term["context"] = next(codes)
        return pa.array(rows, found_type)

    found_type = pa.struct([
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))),
        ("near", pa.list_(pa.struct([("entity", pa.string()), ("term", pa.int64()), ("context", pa.int64())]))),
    ])
    return found(text)


class Sums:
    """Counts codes over all blocks of a task, so that each code is put out once; its size follows the distinct codes."""

    def __init__(self) -> None:
        self.codes, self.counts, self.waiting, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64), [], 0

    def add(self, codes: np.ndarray) -> None:
        self.waiting.append(codes)
        self.size += len(codes)
        if self.size > len(self.codes) + (1 << 16):
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        codes = np.concatenate([self.codes, *self.waiting])
        counts = np.concatenate([self.counts, np.ones(self.size, np.int64)])
        self.codes, places = np.unique(codes, return_inverse=True)
        self.counts = np.bincount(places, counts, len(self.codes)).astype(np.int64)
        self.waiting, self.size = [], 0
        return self.codes, self.counts


def document_frequency(docs: DataFrame, text: str, terms: DataFrame) -> DataFrame:
    """In how many documents each of ``terms`` occurs: ``term``, ``docs``.

    Tasks count only words whose hash is marked in a table of fixed size, and the join with
    ``terms`` drops those that share a mark by chance.
    """
    marked = terms.select(F.pmod("term", F.lit(MARKS)).alias("mark")).distinct().toPandas()["mark"].to_numpy()
    marks = np.zeros(MARKS, bool)
    marks[marked] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(marks))

    def count(batches):
        wanted, hashed = np.unpackbits(shared.value).astype(bool), SpanHasher()
        sums = Sums()
        for batch in batches:
            for block in text_blocks(batch[0]):
                starts, ends, firsts = word_spans(block, LETTERS == 0x20)
                codes = hashed(LETTERS[block.data], starts, ends).view(np.int64)
                places = np.flatnonzero(wanted[codes % MARKS])
                owner = np.searchsorted(firsts, places, "right") - 1
                pairs = np.unique(np.column_stack([codes[places], owner]), axis=0)
                sums.add(pairs[:, 0])
        found, n = sums.total()
        yield pa.RecordBatch.from_pydict({"term": found, "docs": n})

    counts = docs.select(text).mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    return counts.join(terms.select("term").distinct(), "term")


def find_personal_data(docs: DataFrame, text: str, key: str, disclosed: float = 0.6, min_contexts: int = 3) -> DataFrame:
    """For each row of ``docs``: ``key``, ``spans`` and the ``redacted`` text.

    ``spans`` is an ordered array of ``start``, ``kind`` (place in ``KINDS``) and ``end``.
    ``redacted`` has them all replaced by their kinds, and is null where there is nothing to replace.

    A term is marked, at each of its places in a document with the entity, if it tells at least
    the share ``disclosed`` of the entity's information, and was found with it in
    ``min_contexts`` different wordings, so that copies of one text prove nothing. A wording is
    that around the entity; terms far from it count one for each document. A null text has no
    spans. Other columns are not read.
    """
    shared_root(docs.sparkSession)
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), find_patterns(F.col(text)).alias("found"))
    found = found.select(F.monotonically_increasing_id().alias("row"), "key", F.when(F.size("found.spans") > 0, F.col("text")).alias("text"), "found.*").checkpoint()
    near = found.select("row", "key", F.explode("near").alias("near")).select("row", "key", "near.*")
    entities = near.groupBy("entity").agg(F.count_distinct("key").alias("entity_docs"), F.count_distinct("context").alias("contexts")).where(F.col("contexts") >= min_contexts).drop("contexts").checkpoint()
    # Entities in fewer wordings have no term to mark, so only documents with the others are read whole.
    held = near.groupBy("row", "entity").agg(F.min("context").alias("context")).join(entities, "entity").groupBy("row").agg(F.collect_list(F.struct("entity", "context")).alias("held"))
    whole = found.join(held, "row").select("row", "key", "held", terms_outside(F.col("text"), F.col("spans")).alias("terms")).checkpoint()
    far = whole.select("key", "held", F.explode(F.array_distinct("terms.term")).alias("term")).select("key", "term", F.explode("held").alias("held")).select("held.entity", "term", "held.context", "key")
    together = far.unionByName(near.join(entities, "entity").select("entity", "term", "context", "key"))
    pairs = together.groupBy("entity", "term").agg(F.count_distinct("context").alias("contexts"), F.count_distinct("key").alias("both")).where(F.col("contexts") >= min_contexts).checkpoint()
    total = found.count()
    told = pairs.join(entities, "entity").join(document_frequency(docs, text, pairs), "term")
    information = F.log(total / F.col("entity_docs"))
    told = told.where(F.log(F.col("both") * total / (F.col("entity_docs") * F.col("docs"))) >= disclosed * information).select("entity", "term")
    telling = whole.select("row", F.explode("held.entity").alias("entity")).join(told, "entity").select("row", "term").distinct()
    places = whole.select("row", F.explode("terms").alias("at")).select("row", "at.*").join(telling, ["row", "term"])
    terms = places.groupBy("row").agg(F.collect_list(F.struct("start", F.lit(KINDS.index("term")).alias("kind"), "end")).alias("terms"))
    spans = F.array_sort(F.concat("spans", F.coalesce("terms", F.array().cast(f"array<{_SPAN}>"))))
    joined = found.select("row", "key", "text", "spans").join(terms, "row", "left").select(F.col("key").alias(key), "text", spans.alias("spans"))
    return joined.select(F.col(key), "spans", F.when(F.col("text").isNotNull(), redact(F.col("text"), F.col("spans"))).alias("redacted"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; terms become ``[term]``. Overlapping spans give one mark."""

    @F.arrow_udf("string")
    def redacted(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for value, places in zip(texts.to_pylist(), found.to_pylist(), strict=True):
            parts, done = [], 0
            for place in places or []:
                if value is not None and place["start"] >= done:
                    parts += [value[done : place["start"]], f"[{KINDS[place['kind']]}]"]
                done = max(done, place["end"])
            out.append(None if value is None else "".join([*parts, value[done:]]))
        return pa.array(out, pa.string())

    return redacted(text, spans)
