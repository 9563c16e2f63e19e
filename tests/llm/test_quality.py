"""Quality scores: held-out accuracy on planted junk, and the calibration, on made-up texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from incidata.llm import quality

WORDS = "river stone carries light over green hills while people walk home after long quiet days near the old harbour".split()


def text(i: int) -> tuple[str, int]:
    """A made-up text and whether it is a good one: plain sentences, or junk of four kinds."""
    own = random.Random(i)
    words = own.choices(WORDS, k=own.randint(30, 200))
    good = " ".join(w + ("." if n % 9 == 8 else "") for n, w in enumerate(words))
    junk = [good.upper().replace(" ", "!! "), good.replace(" ", "### "), " | ".join(words), f"{words[0]} " * len(words)]
    return (good, 1) if i % 3 else (junk[i // 3 % 4], 0)


@pytest.fixture(scope="module")
def scored(spark):
    made = [text(i) for i in range(600)]
    rows = [(i, t) for i, (t, _) in enumerate(made)] + [(1000, None), (1001, ""), (1002, "word " * 50_000), (None, "no id")]
    labels = [(i, g) for i, (_, g) in enumerate(made) if i < 400] + [(1, None), (2, 7), (5000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS statistics", "'y' AS score").repartition(4)
    return made, quality.quality_scores(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()


def test_held_out_texts_are_told_apart(scored):
    made, rows = scored
    found = {r.doc_id: r.score for r in rows}
    assert len(rows) == 604 and all(0 <= s <= 1 for s in found.values())
    right = [(found[i] >= 0.5) == made[i][1] for i in range(400, 600)]
    assert np.mean(right) > 0.97


def test_without_labels_every_score_is_one_half(spark):
    docs, labels = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, quality int")
    assert [round(r.score, 6) for r in quality.quality_scores(docs, labels).collect()] == [0.5, 0.5]
    assert quality.quality_scores(docs.where("doc_id > 5"), labels).count() == 0


def test_statistics_do_not_depend_on_neighbours():
    texts = pa.array(["One two two dogs.\nOne two two dogs.", None, "", "ÄÖ 12 !!", "a" * 900], pa.string())
    together = quality.statistics(texts)
    assert np.allclose(together, np.concatenate([quality.statistics(texts.slice(i, 1)) for i in range(len(texts))]))
    first = dict(zip(quality.NAMES, together[0]))
    assert first["distinct lines"] == 0.5 and first["repeated word"] == 2 / 8 and first["commonest word"] == 4 / 8 and not together[1:3].any()


def test_isotonic_curve_is_the_closest_rising_one():
    own = np.random.default_rng(3)
    for _ in range(30):
        n = int(own.integers(1, 12))
        counts = own.integers(1, 5, n)
        good = own.binomial(counts, 0.5)
        at, shares = quality.isotonic(np.arange(n, dtype=float), good, counts)
        assert (np.diff(at) > 0).all() and (np.diff(shares) > 0).all()
        # The closest rising curve is, at each place, the largest over starts of the smallest mean up to some end.
        expected = [max(min(good[i:j].sum() / counts[i:j].sum() for j in range(k + 1, n + 1)) for i in range(k + 1)) for k in range(n)]
        assert np.allclose(np.unique(np.round(expected, 9)), np.round(shares, 9))
