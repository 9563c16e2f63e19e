"""Quality scores from statistics of whole texts.

Random Fourier features approximate a Gaussian kernel over the statistics;
ridge regression on them learns which texts people call good, and isotonic
regression turns its values into probabilities.  Every task adds up its own
share of the normal equations, so training reads all labelled texts wherever
they are and sends home a few sums.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidata.llm.tables import stored
from incidata.llm.words import WHITE_SPACE, slices, word_hashes

#: Kinds of bytes whose shares of a text are statistics; bytes of letters outside ASCII are letters.
KINDS = ("capital", "digit", "space", "line end", "sentence mark", "comma", "quote or bracket", "symbol", "letter")
NAMES = (*KINDS, "words", "word length", "distinct words", "commonest word", "repeated word", "symbol at word end", "distinct lines", "line length")
FEATURES = 300
#: Width of the kernel, in standard deviations of all statistics together.
WIDTH = 6.0
RIDGE = 1e-3
#: Cells that the range of ridge values is cut into for the calibration.
CELLS = 1_000
#: Share of the final score that follows the ridge value itself, so that equally likely texts keep their order.
ORDERING = 0.01


def _kinds() -> np.ndarray:
    kinds = np.full(256, KINDS.index("letter"))
    for kind, members in (("digit", "0123456789"), ("space", " \t\v\f\r"), ("line end", "\n"), ("sentence mark", ".?!"), ("comma", ",;:"), ("quote or bracket", "'\"()-")):
        kinds[[ord(c) for c in members]] = KINDS.index(kind)
    kinds[ord("A"):ord("Z") + 1] = KINDS.index("capital")
    rest = [b for b in range(128) if kinds[b] == KINDS.index("letter") and not chr(b).isalpha()]
    kinds[rest] = KINDS.index("symbol")
    return kinds


_KIND = _kinds()
_LINES = np.arange(256) == ord("\n")


def _variety(hashes: np.ndarray, owners: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(distinct hashes, most frequent one's count) of every owner."""
    order = np.lexsort((hashes, owners))
    h, o = hashes[order], owners[order]
    new = np.flatnonzero(np.concatenate(([True], (h[1:] != h[:-1]) | (o[1:] != o[:-1])))) if len(h) else np.empty(0, np.int64)
    most = np.zeros(n)
    np.maximum.at(most, o[new], np.diff(np.append(new, len(h))))
    return np.bincount(o[new], minlength=n), most


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text, in the order of `NAMES`; null and empty texts have zeros."""
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]] if offsets[-1] > offsets[0] else np.empty(0, np.uint8)
    sizes = np.diff(offsets)
    kinds = _KIND[data]
    owner = np.repeat(np.arange(n), sizes)
    shares = np.bincount(owner * len(KINDS) + kinds, minlength=n * len(KINDS)).reshape(n, -1) / np.maximum(sizes, 1)[:, None]
    hashes, owners = word_hashes(texts, WHITE_SPACE)
    words = np.bincount(owners, minlength=n)
    distinct, most = _variety(hashes, owners, n)
    repeated = np.bincount(owners[1:][(hashes[1:] == hashes[:-1]) & (owners[1:] == owners[:-1])], minlength=n)
    space = WHITE_SPACE[data]
    last = np.roll(space, -1)
    last[offsets[1:][sizes > 0] - offsets[0] - 1] = True
    last &= ~space
    marked = np.bincount(owner[last & ((kinds == KINDS.index("symbol")) | (data == ord("!")))], minlength=n)
    line_hashes, line_owners = word_hashes(texts, _LINES)
    lines = np.bincount(line_owners, minlength=n)
    some, some_lines = np.maximum(words, 1), np.maximum(lines, 1)
    return np.column_stack([
        shares, np.log1p(words), np.log1p(sizes / some), np.log1p(distinct) / np.log(2 + some), most / some, repeated / some, marked / some,
        _variety(line_hashes, line_owners, n)[0] / some_lines, np.log1p(sizes / some_lines)])


def with_statistics(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, statistics): one row per document, read from its whole text."""

    def measure(batches):
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                part = batch.slice(start, stop - start)
                found = statistics(part.column(1))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(list(found), pa.list_(pa.float64()))], names=[id, "statistics"])

    return docs.select(id, text).mapInArrow(measure, f"`{id}` {docs.schema[id].dataType.simpleString()}, statistics array<double>")


@dataclass
class Model:
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    #: Ridge values and the probability of a good text at each, both rising.
    values: np.ndarray
    probabilities: np.ndarray


def features(model: Model, found: np.ndarray) -> np.ndarray:
    """Cosines whose products average to the Gaussian kernel, and a constant."""
    cosines = np.cos((found - model.mean) / model.scale @ model.directions + model.phases) * np.sqrt(2 / FEATURES)
    return np.column_stack([cosines, np.ones(len(found))])


def ridge_values(model: Model, found: np.ndarray) -> np.ndarray:
    return np.clip(features(model, found) @ model.weights, -0.5, 1.5)


def scores(model: Model, found: np.ndarray) -> np.ndarray:
    value = ridge_values(model, found)
    return np.interp(value, model.values, model.probabilities) * (1 - ORDERING) + (value + 0.5) / 2 * ORDERING


def isotonic(values: np.ndarray, good: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares rising curve through the shares `good / counts` at rising `values`: neighbours that fall are pooled."""
    pools = []
    for value, g, n in zip(values, good, counts):
        pools.append([value * n, g, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    at, g, n = np.array(pools, float).reshape(-1, 3).T
    return at / n, g / n


def _matrices(batches, width: int):
    for batch in batches:
        found = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        yield found, batch.column(1).to_numpy(zero_copy_only=False).astype(float)


def summed(rows: DataFrame, partial) -> np.ndarray:
    """Sum of the matrices `partial(statistics, good)` over all batches of `rows` (statistics, good).

    Each task adds up its own; the sums meet row by row of the matrix, so no
    task or driver gathers the matrices of all tasks.
    """

    def own(batches):
        total = sum((partial(found, good) for found, good in _matrices(batches, len(NAMES))), start=0)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["line", "cells"])

    def together(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.stack(batch.column(1).to_numpy(zero_copy_only=False)).sum(axis=0) for batch in batches)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total], pa.list_(pa.float64()))], names=["line", "cells"])

    schema = "line int, cells array<double>"
    lines = rows.select("statistics", "good").mapInArrow(own, schema).groupBy("line").applyInArrow(together, schema).collect()
    return np.array([row["cells"] for row in sorted(lines)])


def train(rows: DataFrame, seed: int = 5) -> Model:
    """Fit on `rows` (statistics, good: 0 or 1), all of them.

    A fifth, chosen by a hash of the statistics so that equal texts stay
    together, calibrates the rest.  Without any rows, or with a single label,
    scores are one half or that label's.
    """
    rows = rows.where("good IN (0, 1)").withColumn("calibrates", F.pmod(F.xxhash64("statistics"), F.lit(5)) == 0)
    random = np.random.default_rng(seed)
    moments = summed(rows, lambda x, y: np.stack([x.sum(axis=0), (x**2).sum(axis=0), np.full(x.shape[1], float(len(x)))]))
    n = moments[2, 0] if len(moments) else 0
    mean = moments[0] / n if n else np.zeros(len(NAMES))
    scale = np.sqrt(np.maximum(moments[1] / n - mean**2, 0)) if n else np.ones(len(NAMES))
    model = Model(mean, np.where(scale > 1e-9, scale, 1.0), random.normal(0, 1 / WIDTH, (len(NAMES), FEATURES)), random.uniform(0, 2 * np.pi, FEATURES),
                  np.append(np.zeros(FEATURES), 0.5), np.array([0.0]), np.array([0.5]))
    if not n:
        return model

    def equations(x, y):
        z = features(model, x)
        return np.column_stack([z.T @ z, z.T @ y])

    sums = summed(rows.where("NOT calibrates"), equations)
    if len(sums):
        penalty = np.diag(np.append(np.full(FEATURES, RIDGE * sums[-1, -2]), 1e-9))
        model.weights = np.linalg.solve(sums[:, :-1] + penalty, sums[:, -1])

    def cells(x, y):
        cell = np.round((ridge_values(model, x) + 0.5) / 2 * CELLS).astype(int)
        return np.stack([np.bincount(cell, y, CELLS + 1), np.bincount(cell, minlength=CELLS + 1).astype(float)])

    held = summed(rows.where("calibrates"), cells)
    if len(held):
        used = held[1] > 0
        model.values, model.probabilities = isotonic(np.linspace(-0.5, 1.5, CELLS + 1)[used], held[0][used], held[1][used])
    return model


def labelled(rows: DataFrame, labels: DataFrame, id: str = "doc_id", quality: str = "quality") -> DataFrame:
    """(statistics, good) of the measured documents that have a label."""
    return rows.join(labels.select(id, F.col(quality).alias("good")), id).select("statistics", "good")


def with_scores(rows: DataFrame, model: Model, id: str = "doc_id") -> DataFrame:
    """(id, score): how likely each measured document is a good one."""

    def score(batches):
        for batch in batches:
            found = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(NAMES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores(model, found))], names=[id, "score"])

    return rows.select(id, "statistics").mapInArrow(score, f"`{id}` {rows.schema[id].dataType.simpleString()}, score double")


def quality_scores(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", quality: str = "quality") -> DataFrame:
    """(id, score) of every document; texts are read once.

    Null texts count as empty, repeated ids are separate documents, labels
    other than 0 and 1 and documents without a label teach nothing.
    """
    rows = stored(with_statistics(docs, id, text), "text-statistics")
    return with_scores(rows, train(labelled(rows, labels, id, quality)), id)
