"""Token alignment against a plain merge of both tokenizers' offsets, on made-up texts."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from incidata.llm import alignment

TEXTS = [
    None, "", " ", "  ", "one", "The tokens overlap, don't they?", "  two  spaces   here  ", "\n\tlines\n\n \nand\ttabs ", "naïve Straße İstanbul नमस्ते 가각 👩‍👩‍👧 é",
    "<|endoftext|> and </s> are plain text<s>", "a ▁ sign changes", "x" * 3_000, "no break space   line", "\x00\x1c control \x1c", "def f(x):\n        return  x",
    *["repeated text of common words"] * 4, " ".join(f"word{i % 50}" for i in range(4_000)), "end ", "...  ?!",
]


@pytest.fixture(scope="module")
def files():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def known(files):
    with open(files[0], encoding="utf-8") as f, open(files[1], "rb") as g:
        return alignment.Tokenizers(f.read(), g.read())


def plain(text, known):
    """(A tokens, B tokens, links, groups in writing) by one merge over the whole text."""
    if not text:
        return 0, 0, [], []
    a, b = known.a.encode(" " + text, add_special_tokens=False).ids, known.b.encode(text)
    a_bytes, b_bytes = [known.a_bytes[i] for i in a], [known.b_bytes[i] for i in b]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return 0, 0, [], []
    a_ends, b_ends = np.cumsum([len(x) for x in a_bytes]), np.cumsum([len(x) for x in b_bytes])
    links, groups, start = [], [], (0, 0)
    for end in sorted({*a_ends, *b_ends}):
        i, j = np.searchsorted(a_ends, end), np.searchsorted(b_ends, end)
        links.append((a[i], b[j]))
        if a_ends[i] == b_ends[j]:
            groups.append("|".join(",".join(map(str, ids)) for ids in (a[start[0]:i + 1], b[start[1]:j + 1])))
            start = i + 1, j + 1
    return len(a), len(b), links, groups


def test_alignment_equals_a_plain_merge(spark, files, known):
    rows = [(i if i else None, text, "en") for i, text in enumerate(TEXTS)]
    got = alignment.align(spark.createDataFrame(rows, "doc_id long, text string, n_a string").repartition(3), *files).collect()
    expected = {i if i else None: plain(text, known) for i, text in enumerate(TEXTS)}
    assert sum(not e[0] for e in expected.values()) == 3
    counts = Counter(link for e in expected.values() for link in e[2])
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    assert len(got) == len(TEXTS)
    for row in got:
        n_a, n_b, links, groups = expected[row.doc_id]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        assert tuple(row) == (row.doc_id, n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest)


def test_no_documents(spark, files):
    assert alignment.align(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0


@pytest.mark.parametrize("steps", [1, 2, 7, 256])
def test_merge_pieces_of_any_size_meet_the_same_overlaps(steps):
    random = np.random.default_rng(steps)
    for _ in range(20):
        end = int(random.integers(1, 60))
        a, b = (np.unique(np.append(random.integers(1, end + 1, random.integers(0, 40)), end)) for _ in range(2))
        i, j = alignment.diagonal_cuts(a, b, steps)
        merged = np.sort(np.concatenate([a, b]))
        for x, y in zip(i, j):
            assert sorted([*a[:x], *b[:y]]) == merged[:x + y].tolist()
        got = list(zip(*(x.tolist() for x in alignment.overlaps(a, b, steps))))
        ends, shared = np.union1d(a, b), np.intersect1d(a, b)
        assert got == [(np.searchsorted(a, e), np.searchsorted(b, e), np.searchsorted(shared, e)) for e in ends]


def test_forgotten_parts_are_learnt_again(known, monkeypatch):
    fresh = [alignment.aligned_block([text], alignment.Parts(known)) for text in TEXTS]
    monkeypatch.setattr(alignment, "REMEMBERED", 5)
    monkeypatch.setattr(alignment, "KEPT", 3)
    parts = alignment.Parts(known)
    for text, expected in zip(TEXTS * 2, fresh * 2):
        got = alignment.aligned_block([text], parts)
        for name in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"):
            assert list(got[name]) == list(expected[name]), name
