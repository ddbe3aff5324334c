"""Each operator against a plain rule on small rows that hold nulls, empty texts, ties and copies."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from clickstat.llm import byte_bpe, decontamination, language_id, line_dedup, personal_data, quality, repeated_passages, ring_sharding, simhash, toxicity
from clickstat.llm.components import connected_components

SCHEMA = "doc_id long, text string, doc string, row int, line string, print int, place string, `group` int"
LONG_LINE = "This made-up notice stands in many documents of the test."


def words(seed, n, letters="abcdefgh"):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(n))


TEXTS = [
    None, "", " \t\n ", "a", words(1, 60), words(1, 60), words(1, 59) + " end", "x" * 3000, "ab" * 400,
    words(2, 3000), *(f"{words(i, 20)}\n {LONG_LINE.upper() if i % 2 else LONG_LINE}\t\n{words(i, 5)}" for i in range(10, 17)),
    words(3, 50) + "\n" + words(1, 40) + "\nÄÖÜ é 日本語 " + words(3, 50), LONG_LINE + "\n" + LONG_LINE,
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text, "d", 1, "l", 2, "p", 3) for i, text in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_language_filters_tell_languages_apart(spark):
    vocabularies = words(0, 60, "abcdefst").split(), words(0, 60, "mnopqrst").split()
    rows = [(i, " ".join(random.Random(i).choices(vocabularies[i % 2], k=40)), ("two", "one")[i % 2]) for i in range(200)]
    rows += [(900, None, "one"), (901, "123 !", None), (902, "abc", None), (903, "— … “” 😀 123 ٣", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = language_id.learn(table.where("doc_id < 150"), "text", "lang", "doc_id")
    found = {r.doc_id: r for r in table.select("*", language_id.predict(spark, filters, F.col("text")).alias("found")).collect()}
    assert all(r.found.language == r.lang and r.found.score > 0.5 for i, r in found.items() if 150 <= i < 200)
    assert [found[i].found.language for i in (900, 901, 903)] == ["und", "und", "und"]
    nothing = language_id.learn(table.where("false"), "text", "lang", "doc_id")
    assert {r[0] for r in table.select(language_id.predict(spark, nothing, F.col("text"))["language"]).collect()} == {"und"}


def test_repeated_lines_stay_in_the_last_document(docs, empty):
    found = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs, "text", "doc_id").collect()}
    key = lambda line: line.strip(line_dedup.SPACES).lower()
    holders = [i for i, text in enumerate(TEXTS) if key(LONG_LINE) in map(key, (text or "").split("\n"))]
    for i, text in enumerate(TEXTS):
        lines = (text or "").split("\n")
        kept = [line for line in lines if key(line) != key(LONG_LINE) or i == max(holders)]
        assert (found[i].text, found[i].line_dedup.n_lines, found[i].line_dedup.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert found[i].line == "l"
    assert line_dedup.drop_repeated_lines(empty, "text", "doc_id").count() == 0


def test_simhash_groups_match_all_pairs(docs, empty):
    def fingerprint(text):
        parts = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(parts[i : i + 4]) for i in range(max(1, len(parts) - 3))] if parts else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(text) for text in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        group = [min(group[j] for j in range(len(TEXTS)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(TEXTS))]
    found = simhash.group_near_duplicates(docs, "text", "doc_id").collect()
    assert sorted((r.doc_id, r.fingerprint % 2**64, r.group) for r in found) == [(i, prints[i], group[i]) for i in range(len(TEXTS))]
    assert simhash.group_near_duplicates(empty, "text", "doc_id").count() == 0


def test_masks_cover_every_pair_within_the_radius():
    masks, draw = simhash.covering_masks(4), random.Random(1)
    for _ in range(3000):
        change = sum(1 << bit for bit in draw.sample(range(64), 4))
        assert (masks & np.uint64(change) == 0).any()


def test_large_buckets_keep_all_links(monkeypatch):
    monkeypatch.setattr(simhash, "SMALL_BUCKET", 8)
    prints = np.unique(np.random.default_rng(2).integers(0, 1 << 12, 150, dtype=np.uint64))
    whole, parts = list(range(len(prints))), {int(p): int(p) for p in prints}
    for _ in whole:
        whole = [min(whole[j] for j in np.flatnonzero(np.bitwise_count(prints ^ p) <= 2)) for p in prints]
    links = simhash.spanning_links(prints, 2)
    for _ in prints:
        for a, b in links:
            for x, y in zip(a.tolist(), b.tolist(), strict=True):
                parts[x] = parts[y] = min(parts[x], parts[y])
    assert [parts[int(p)] for p in prints] == [int(prints[w]) for w in whole]


def test_large_buckets_keep_pairs_that_only_their_own_mask_joins(monkeypatch):
    monkeypatch.setattr(simhash, "SMALL_BUCKET", 64)
    masks, random_bits = simhash.covering_masks(4), np.random.default_rng(3)
    for mask in masks[:8]:
        free = [bit for bit in range(64) if not int(mask) >> bit & 1]
        changes = [np.uint64(sum(1 << int(bit) for bit in random_bits.choice(free, 4, replace=False))) for _ in range(50)]
        change = next(change for change in changes if (masks & change == 0).sum() == 1)
        prints = np.unique(random_bits.integers(0, 1 << 63, 300, dtype=np.uint64) & ~mask)
        pair = {int(prints[0]), int(prints[0] ^ change)}
        links = simhash.spanning_links(np.append(prints, prints[0] ^ change), 4)
        assert pair in [{x, y} for a, b in links for x, y in zip(a.tolist(), b.tolist(), strict=True)]


def test_components_of_a_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 140), 100)}


def test_leaks_are_found_also_reworded(spark):
    items = [words(50 + i, 40, "abcdefghijklmnop") for i in range(5)] + [None, "too short"]
    changed = " ".join("other" if i in (7, 19) else word for i, word in enumerate(items[2].split()))
    filler = [words(100 + i, 300, "abcdefghijklmnop") for i in range(60)]
    texts = [*filler, filler[0] + " " + items[1].upper() + ". " + filler[1], filler[2] + "\n" + changed, None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(table, "text", "doc_id", benchmark, "text", "item_id")
    assert sorted((r.doc, r.item) for r in found.collect()) == [(60, 1), (61, 2)]
    assert decontamination.find_leaks(table, "text", "doc_id", benchmark.where("false"), "text", "item_id").count() == 0


def test_an_item_in_a_third_of_the_documents_is_found(spark):
    items = [words(50 + i, 40, "abcdefghijklmnop") for i in range(5)]
    texts = [f"{words(1000 + i, 40, 'abcdefghijklmnop')} {items[3] if i % 3 == 0 else ''} {words(5000 + i, 40, 'abcdefghijklmnop')}" for i in range(900)]
    texts[1] += " " + items[0]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(table, "text", "doc_id", benchmark, "text", "item_id")
    assert sorted((r.doc, r.item) for r in found.collect()) == sorted([(1, 0), *((i, 3) for i in range(0, 900, 3))])


def test_bpe_gives_the_ids_of_the_merge_rule(spark, docs):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    known, codec = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}), byte_bpe.Codec(ranks)
    ids = docs.select("doc_id", "text", byte_bpe.encode(spark, codec, F.col("text")).alias("ids"))
    for row in ids.select("*", byte_bpe.decode(spark, codec, F.col("ids")).alias("back")).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == known.encode_ordinary(row.text or "")
        assert row.back == (row.text or "")
    half = ranks["é".encode()[:1]]
    assert "".join(codec.decode([half])) == "�"


def test_bpe_memory_follows_the_steps_in_use():
    def resident_mb():
        with open("/proc/self/statm") as numbers:
            return int(numbers.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20

    codec = byte_bpe.Codec(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    list(codec.encode(["one"]))
    before = resident_mb()
    # Made up for the test: pairs of letters from many scripts, so that most byte values occur.
    list(codec.encode(["".join(f" {chr(i)}{chr(i + 1)}" for i in range(0xA0, 0xD000, 97))]))
    assert resident_mb() - before < 60


def test_bpe_ids_do_not_depend_on_what_is_remembered(monkeypatch):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    texts = [text or "" for text in TEXTS] + ["".join(random.Random(5).choices("aeinst", k=700))]
    expected = list(byte_bpe.Codec(ranks).encode(texts))
    for name, value in {"STATES_KEPT": 300, "STEP_BYTES": 512, "GROUP_PIECES": 50, "LONG_TEXT": 1000}.items():
        monkeypatch.setattr(byte_bpe, name, value)
    assert list(byte_bpe.Codec(ranks).encode(texts)) == expected
    known = tiktoken.Encoding("test", pat_str=byte_bpe.split_pattern(), mergeable_ranks=ranks, special_tokens={})
    assert [np.frombuffer(ids, "<u4").tolist() for ids in expected] == known.encode_ordinary_batch(texts, num_threads=1)


def test_rule_counts(docs):
    found = quality.count_rules(pa.array(TEXTS))
    for i, text in enumerate(TEXTS):
        text = text or ""
        parts = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(parts[j : j + 5]) for j in range(len(parts) - 4)]
        repeated = {k for j, w in enumerate(windows) if windows.count(w) > 1 for k in range(j, j + 5)} if len(windows) < 500 else set()
        lines = [line for line in text.split("\n") if line.strip(line_dedup.SPACES)]
        want = (len(parts), sum(map(len, parts)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(found[c][i] for c in ("n_words", "word_chars", "n_dup_lines", "n_repeat_words")) == want


def test_forest_finds_what_lies_apart():
    rows = np.random.default_rng(1).normal(size=(2000, 3))
    odd = quality.grow_forest(rows).oddness(np.array([[0.0, 0, 0], [9, 9, -9]]))
    assert odd[0] < 0.5 < odd[1]


def test_bad_documents_that_pass_the_rules_are_caught(spark):
    # Made-up texts: good ones repeat lines and phrases to a varying degree, bad ones are full of table bars.
    def text(i):
        draw = random.Random(i)
        parts = words(i, draw.randint(40, 200)).split()
        if i % 10 == 0:
            return " ".join(part + " |" * draw.randint(0, 1) for part in parts)
        return " ".join(parts + parts[: draw.choice([0, 0, 0, 6, len(parts) // 10])]) + "\nsame line" * draw.choice([0, 0, 1, 5])

    table = spark.createDataFrame([(i, text(i), int(i % 10 > 0)) for i in range(3000)], "doc_id long, text string, good int")
    model = quality.learn(table.where("doc_id < 2000"), "text", "doc_id", table, "good")
    judged = table.where("doc_id >= 2000").select("good", quality.rule_counts(F.col("text")).alias("counts")).where(~quality.fails_rules(F.col("counts")))
    kept = {r.good: r.kept for r in judged.groupBy("good").agg(F.avg(quality.is_usual(spark, model, F.col("counts")).cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.9 and kept[0] < 0.1


def test_every_document_counts_in_the_forest(spark):
    table = spark.createDataFrame([(i, words(i, 40), int(i % 10 > 0)) for i in range(700)], "doc_id long, text string, good int")
    forest = quality.learn(table, "text", "doc_id", table, "good").forest
    found = quality.count_rules(pa.array([words(i, 40) for i in range(700)]))
    counts = forest.counts(quality.statistics(found))
    assert (counts.sum(axis=1) == 700).all()
    assert np.allclose(forest.depth, forest.filled(counts).depth) and forest.usual_depth == forest.filled(counts).usual_depth


def test_toxicity_holds_on_unseen_texts(spark):
    # Made-up texts; one invented word stands for abuse.
    rows = [(i, words(i, 30) + (" zzbad" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(2500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(table.where("doc_id < 2000").select("doc_id", "text"), "text", "doc_id", table.select("doc_id", "toxic").where("doc_id < 2000"), "toxic")
    found = table.where("doc_id >= 2000").select("toxic", toxicity.score(spark, model, F.col("text")).alias("score")).collect()
    assert np.mean([(r.score >= 0.3) == bool(r.toxic) for r in found]) > 0.95
    assert model.scores(*toxicity.word_features(pa.array([None, ""], pa.string()))).max() < 0.3


def test_toxic_words_of_a_rare_language_count(spark):
    # Made-up texts; invented words stand for abuse, one of them in a language that few texts are in.
    rare = lambda i: i % 400 < 4
    rows = [(i, words(i, 30, "stuvwxyz" if rare(i) else "abcdefgh") + (" qqbad" if rare(i) else " zzbad") * (i % 4 == 0), int(i % 4 == 0)) for i in range(8000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    seen = table.where("doc_id < 6000")
    model = toxicity.learn(seen.select("doc_id", "text"), "text", "doc_id", seen.select("doc_id", "toxic"), "toxic")
    found = [r for r in table.where("doc_id >= 6000").select("doc_id", "toxic", toxicity.score(spark, model, F.col("text")).alias("score")).collect() if r.toxic]
    for of_rare in (False, True):
        assert np.mean([r.score >= 0.3 for r in found if rare(r.doc_id) == of_rare]) > 0.9


@pytest.mark.parametrize("shards", [1, 8])
def test_shards_differ_by_one_row_and_have_no_gaps(spark, shards):
    placed = ring_sharding.place(spark.range(1003).withColumnRenamed("id", "doc_id"), "doc_id", shards).collect()
    slots = {}
    for row in placed:
        slots.setdefault(row.place.shard, []).append(row.place.slot)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert len(placed) == 1003 and len(slots) == shards and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_most_keys_stay_when_a_shard_is_added(spark):
    keys = spark.range(4000).withColumnRenamed("id", "doc_id")
    before, after = ({r.doc_id: r.place.shard for r in ring_sharding.place(keys, "doc_id", n).collect()} for n in (8, 9))
    assert sum(before[i] == after[i] for i in before) > 0.6 * len(before)


def test_personal_data_and_the_terms_that_tell(spark, docs, empty):
    # All addresses and numbers are made up for the test.
    rows = [(i, f"{words(i, 12)} Zorblatt wrote from who@mail.example.com {words(i + 50, 12)}") for i in range(6)]
    rows += [(10 + i, words(i + 200, 30)) for i in range(60)]
    rows += [(100, "a@b.c_d@e.f @ x@y 1.2.3.4.5 300.1.1.1 +1 (555) 010-9999, 4111 1111 1111 1111, 4111111111111112"), (101, None), (102, "1" * 5000)]
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "text", "doc_id").collect()}
    texts = dict(rows)
    taken = lambda i: [(personal_data.KINDS[s.kind], texts[i][s.start : s.end]) for s in found[i]]
    assert ("term", "Zorblatt") in taken(0) and ("email", "who@mail.example.com") in taken(0)
    assert taken(100) == [("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("phone", "+1 (555) 010-9999"), ("card", "4111 1111 1111 1111")]
    assert found[101] == [] and found[102] == []
    assert personal_data.find_personal_data(empty, "text", "doc_id").count() == 0


def test_telling_terms_are_marked_in_the_whole_document(spark):
    # The name and the address are made up for the test.
    rows = [(i, f"Zorblatt {words(i, 40)}\n{words(i + 20, 9)} who@mail.example.com {words(i + 50, 40)}\nzorblatt") for i in range(6)]
    rows += [(10 + i, words(i + 200, 30)) for i in range(60)]
    texts = dict(rows)
    for row in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "text", "doc_id").collect():
        marked = [texts[row.doc_id][s.start : s.end] for s in row.spans]
        assert [m for m in marked if m.lower() == "zorblatt" or "@" in m] == (["Zorblatt", "who@mail.example.com", "zorblatt"] if row.doc_id < 6 else [])


@pytest.mark.parametrize("part_pieces", [repeated_passages.PART_PIECES, 1])
def test_repeated_passages_match_a_plain_search(docs, empty, part_pieces):
    seen, want = set(), {}
    for i, text in enumerate(TEXTS):
        body = (text or "").encode()
        gone = bytearray(len(body))
        for at in range(len(body) - 99):
            window = body[at : at + 100]
            if window in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(window)
        want[i] = hashlib.sha256(bytes(b for b, g in zip(body, gone, strict=True) if not g)).hexdigest(), sum(gone)
    found = repeated_passages.remove_repeats(docs, "text", "doc_id", part_pieces).collect()
    assert {r.doc_id: (hashlib.sha256(r.kept).hexdigest(), sum(s.end - s.start for s in r.removed)) for r in found} == want
    assert repeated_passages.remove_repeats(empty, "text", "doc_id").count() == 0


@pytest.mark.parametrize("letters", ["a", "ab", "abcdefgh"])
def test_sorted_windows_match_a_plain_search(letters):
    draw = random.Random(5)
    source = "".join(draw.choices(letters, k=900))
    cut = [(n, at, source[at : at + draw.randint(100, 400)].encode()) for n in range(30) for at in [draw.randint(0, 500)]]
    halves = [repeated_passages.Shard(*(np.array(c) for c in list(zip(*half))[:2]), [row[2] for row in half]) for half in (cut[::2], cut[1::2])]
    doc, start = repeated_passages.repeats_in_shard(halves)
    seen, want = set(), set()
    for n, at, text in cut:
        for i in range(len(text) - 99):
            window = text[i : i + 100]
            if window in seen:
                want.add((n, at + i))
            seen.add(window)
    # A window may be found both in its own half and in the other.
    assert set(zip(doc.tolist(), start.tolist(), strict=True)) <= want
    covered = lambda found: {(n, i + k) for n, i in found for k in range(100)}
    assert covered(zip(doc.tolist(), start.tolist(), strict=True)) == covered(want)


def test_windows_of_texts_that_repeat_themselves_match_a_plain_search():
    draw = random.Random(1)
    for _ in range(300):
        texts = [b"".join(bytes(draw.choices(b"abc", k=draw.randint(1, 30))) * draw.randint(1, 30) for _ in range(5))[:1500] for _ in range(2)]
        texts = [text for text in texts if len(text) >= 100]
        seen, want = set(), set()
        for n, text in enumerate(texts):
            for at in range(len(text) - 99):
                if text[at : at + 100] in seen:
                    want.add((n, at))
                seen.add(text[at : at + 100])
        if texts:
            doc, start = repeated_passages.repeats_in_shard([repeated_passages.Shard(np.arange(len(texts)), np.zeros(len(texts), np.int64), texts)])
            assert set(zip(doc.tolist(), start.tolist(), strict=True)) == want
