"""Fingerprints beside those of the next document, against a plain loop over made-up texts."""

import hashlib

import pytest

from incidata.llm import fingerprints


@pytest.mark.parametrize("ids", [[7], [1, 2], [*range(50), 10**15, -(10**15), *range(10**9, 10**9 + 40)]])
def test_equals_a_plain_loop(spark, ids):
    texts = {i: None if n % 9 == 4 else f"Text {i} is here.\n" * (n * 7 % 40) for n, i in enumerate(ids)}
    table = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, part string").repartition(4)
    got = {r.doc_id: tuple(r)[1:] for r in fingerprints.compared_with_next(table).collect()}
    order = sorted(ids, reverse=True)
    assert len(got) == len(ids)
    for i, following in zip(order, order[1:] + order[:1]):
        own, other = texts[i] or "", texts[following] or ""
        edited = own[:len(own) - len(own) // 3] + other[:len(own) // 3]
        trees = [fingerprints.fingerprint(t) for t in (own, edited, other)]
        assert got[i] == (len(own), hashlib.sha256(edited.encode()).hexdigest(), trees[0], trees[1], fingerprints.likeness(*trees[:2]), fingerprints.likeness(trees[0], trees[2]))


def test_no_documents_and_null_ids(spark):
    assert fingerprints.compared_with_next(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (None, "c d"), (3, "e f")], "doc_id long, text string")
    assert sorted(r.n_chars for r in fingerprints.compared_with_next(rows).collect()) == [3, 3, 3]
