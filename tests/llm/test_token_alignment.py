"""Alignments against whole texts encoded by both libraries, and cuts found by set intersection."""

import os
import random
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from clickstat.llm import token_alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_groups_end_at_all_shared_cuts():
    draw = random.Random(3)
    for _ in range(2000):
        size = draw.randint(1, 40)
        a, b = (sorted({*draw.sample(range(1, size + 1), draw.randint(1, size)), size}) for _ in range(2))
        shared = sorted(set(a) & set(b))
        assert token_alignment.group_ends(a, b) == [(a.index(end) + 1, b.index(end) + 1) for end in shared]


def plain(text, first, second):
    """Both encodings of the whole text, cut where their ends meet."""
    whole = " " + (text or "")
    a, b = first.encode(whole, add_special_tokens=False).ids, second.encode(text or "")
    of_a = {i: bytes(token_alignment._byte_letters()[letter] for letter in first.id_to_token(i)) for i in a}
    of_b = {i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b}
    if not text or b"".join(of_a[i] for i in a) != whole.encode() or b"".join(of_b[i] for i in b) != whole.encode():
        return [], []
    a_ends, b_ends = list(accumulate(len(of_a[i]) for i in a)), list(accumulate(len(of_b[i]) for i in b))
    groups, links, i, j = [], [], 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        i_to, j_to = a_ends.index(end) + 1, b_ends.index(end) + 1
        groups.append(",".join(map(str, a[i:i_to])) + "|" + ",".join(map(str, b[j:j_to])))
        links.append((a[i_to - 1], b[j_to - 1]))
        i, j = i_to, j_to
    return groups, links


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(8)
    odd = [" ", "  ", "\n", "\t", "\r\n", " ", "▁", "\x1c", "\x85", "　", "don't", "it's", "<s>", "<|endoftext|>", "<unk>", "é", "é", "ﬁ", "日本語", "🙂", "12345", "...", "foo_bar", "\0", "word", "Straße"]
    made = ["".join(draw.choices(odd, k=draw.randint(1, 12))) for _ in range(600)]
    return [None, "", " ", "  ", "a", "a ", " a", *odd, *made, "long word " * 2_000, "x" * 3000, *made[:5]]


def test_alignment_equals_that_of_whole_texts(spark, texts):
    docs = spark.createDataFrame([(i, text, 1, "x") for i, text in enumerate(texts)], "doc_id long, text string, n_a int, links string")
    found = token_alignment.with_link_counts(token_alignment.align(docs, "text", "doc_id", *FILES))
    got = {r.doc_id: r for r in found.collect()}
    first, second = tokenizers.Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    expected = [plain(text, first, second) for text in texts]
    counts = Counter(link for _, links in expected for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    assert len(got) == len(texts) and sum(bool(groups) for groups, _ in expected) > 300
    for i, (groups, links) in enumerate(expected):
        row = got[i]
        assert row.token_groups == ";".join(groups), repr(texts[i][:80])
        assert (row.n_groups, row.n_links) == (len(groups), len(links))
        assert row.count_sum == sum(counts[link] for link in links)
        assert row.n_best == sum(counts[link] == most[link[1]] for link in links)
        assert row.n_a == sum(len(group.split("|")[0].split(",")) for group in groups)


def test_empty_table_and_repeated_keys(spark):
    docs = spark.createDataFrame([("k", "one two"), ("k", "one two"), (None, "two")], "name string, text string")
    align = lambda rows: token_alignment.with_link_counts(token_alignment.align(rows, "text", "name", *FILES)).select("name", "n_links", "count_sum")
    assert sorted(map(tuple, align(docs).collect()), key=repr) == [("k", 2, 5), ("k", 2, 5), (None, 1, 3)]
    assert align(docs.where(F.lit(False))).count() == 0
