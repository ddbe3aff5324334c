"""The queries over a folder of tables, with made-up documents and personal data."""

import hashlib

import pytest

from clickstat.llm import queries

# Addresses, card and phone numbers invented for the test.
TEXTS = {
    1: "card 4111 1111 1111 1111 1 at 10.0.0.1",
    2: "write to a.b@mail.example or call +49 (30) 123-4567",
    3: "0" * 5000 + ".1.1.1 and 1.2.3.4.5",
    4: None,
    5: "",
    6: "4111111111111111 and me@here.example, you@there.example",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    return path


def test_personal_data_counts_each_kind(spark, folder):
    found = {r.doc_id: r for r in queries.document_personal_data(spark, folder).collect()}
    counts = {i: (r.n_email, r.n_ip, r.n_card, r.n_phone) for i, r in found.items()}
    assert counts == {1: (0, 1, 0, 0), 2: (1, 0, 0, 1), 3: (0, 2, 0, 0), 4: (0, 0, 0, 0), 5: (0, 0, 0, 0), 6: (2, 0, 1, 0)}
    assert found[6].spans == "card:0:16,email:21:36,email:38:55"
    assert found[6].base_sha256 == hashlib.sha256(found[6].spans.encode()).hexdigest()
    assert found[6].redacted_sha256 == hashlib.sha256(b"[card] and [email], [email]").hexdigest()
    assert found[4].redacted_sha256 is None


def test_repetition_digests(spark):
    docs = spark.createDataFrame([(1, "x " + "a b c " * 10), (2, None), (3, "a " * 30 + "b " * 40)], "doc_id long, text string")
    found = {r.doc_id: tuple(r) for r in queries.periodic_runs_of(docs).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1] == (1, 1, 1, 30, 3, 10_000, digest("1,30,3\n"), digest("x a b c"))
    assert found[2] == (2, 0, None, None, None, None, digest(""), digest(""))
    assert found[3] == (3, 2, 30, 40, 1, 40_000, digest("0,30,1\n30,40,1\n"), digest("a b"))
