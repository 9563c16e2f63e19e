"""Toxicity scores from a small convolutional text classifier.

Words become sums of hashed embeddings (two of the word, one of its first
letters, so that inflected forms share what is learnt).  Filters over one to
three words are max-pooled over the whole text, and a logistic layer turns the
pooled activations into a score.  Training reads every labelled text where it
lies: tasks count the words of both labels, then learn from a common start, a
group of texts at a time, and the models of all groups are averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidata.llm.tables import stored
from incidata.llm.words import NON_LETTERS, mix, slices, word_hashes

#: Most texts, and about the most bytes, that one model is learnt from before the models are averaged.
GROUP_TEXTS = 4_000
GROUP_BYTES = 64_000_000
BUCKETS = 1 << 17
DIMENSIONS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
#: Texts that a word's log-odds are drawn towards zero by.
PRIOR = 10.0
#: Letters (bytes) of a word's beginning that have an embedding of their own.
STEM = 5
#: Score from which a text is toxic in a language that had too few labels to calibrate.
THRESHOLD = 0.5
#: Thresholds that calibration chooses from.
STEPS = np.linspace(0.05, 0.95, 91)
#: Numbers of a matrix that travel in one row.
CELLS = 4_096


@dataclass
class Model:
    embeddings: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    offset: float
    thresholds: dict[str, float]


def word_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(rows, starts): the embedding rows of all words, each text followed by padding words; where texts start."""
    hashes, owners, stems = word_hashes(texts, NON_LETTERS, STEM)
    pad = max(WIDTHS)
    counts = np.bincount(owners, minlength=len(texts))
    starts = np.concatenate([[0], np.cumsum(counts + pad)])
    rows = np.zeros((starts[-1], 3), np.int64)
    places = np.arange(len(hashes)) + pad * owners
    last = np.uint64(BUCKETS - 1)
    rows[places, 0] = hashes % last + np.uint64(1)
    rows[places, 1] = mix(hashes) % last + np.uint64(1)
    rows[places, 2] = mix(stems + np.uint64(1)) % last + np.uint64(1)
    return rows, starts


def activations(model: Model, rows: np.ndarray) -> list[np.ndarray]:
    """Filter responses at every word, one array per width; row 0 of the embeddings is zero."""
    words = model.embeddings[rows[:, 0]] + model.embeddings[rows[:, 1]] + model.embeddings[rows[:, 2]]
    found = []
    for weights in model.filters:
        response = words @ weights[0]
        for ahead in range(1, len(weights)):
            response[:-ahead] += words[ahead:] @ weights[ahead]
        found.append(response)
    return found


def pooled(found: list[np.ndarray], starts: np.ndarray) -> np.ndarray:
    """Largest response of every filter in every text.

    The first padding word belongs to the text, so that an empty text has a
    response too, and windows never reach the next text's words.
    """
    bounds = np.stack([starts[:-1], starts[1:] - max(WIDTHS) + 1], axis=1).ravel()
    return np.concatenate([np.maximum.reduceat(f, bounds)[::2] for f in found], axis=1)


def scores(model: Model, texts: pa.Array) -> np.ndarray:
    rows, starts = word_rows(texts)
    top = np.maximum(pooled(activations(model, rows), starts) + model.bias, 0)
    return 1 / (1 + np.exp(-np.clip(top @ model.output + model.offset, -30, 30)))


def held_words(texts: list[str], toxic: np.ndarray) -> np.ndarray:
    """How many texts of either label hold each embedding row."""
    held = np.zeros((2, BUCKETS))
    for text, label in zip(texts, toxic):
        held[int(label), np.unique(word_rows(pa.array([text], pa.large_string()))[0])] += 1
    return held


def log_odds(held: np.ndarray, counts: np.ndarray, prior: float = PRIOR) -> np.ndarray:
    """How much likelier each embedding row is to occur in a toxic text than in another, as a logarithm.

    `counts` are the texts of either label.  The first dimension of the
    embeddings starts from it, since pooling over long texts would otherwise
    need many examples to find the words that tell.
    """
    shares = (counts / max(counts.sum(), 1))[:, None]
    rates = (held + prior * shares) / np.maximum(shares, 1e-9)
    return np.log(rates[1] / rates[0]) if shares.min() > 0 else np.zeros(BUCKETS)


def begun(odds: np.ndarray, seed: int = 7) -> Model:
    """The model that learning starts from."""
    random = np.random.default_rng(seed)
    model = Model(
        embeddings=random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32),
        filters=[random.normal(0, 0.3, (width, DIMENSIONS, FILTERS)).astype(np.float32) for width in WIDTHS],
        bias=np.zeros(FILTERS * len(WIDTHS), np.float32),
        output=np.abs(random.normal(0, 0.3, FILTERS * len(WIDTHS))).astype(np.float32),
        offset=-3.0,
        thresholds={},
    )
    model.embeddings[:, 0] = odds
    model.embeddings[0] = 0
    for kernel in model.filters:
        kernel[0, 0] = 1 / len(kernel)
    model.bias -= 1
    return model


def learnt(start: Model, texts: list[str], toxic: np.ndarray, epochs: int = 4, batch: int = 32, rate: float = 0.05, seed: int = 7) -> Model:
    """`start` after several passes over the texts."""
    model = _unpacked(_packed(start))
    squares = {"embeddings": np.full(BUCKETS, 1e-3, np.float32), "filters": [np.full_like(f, 1e-3) for f in model.filters],
               "bias": np.full_like(model.bias, 1e-3), "output": np.full_like(model.output, 1e-3), "offset": 1e-3}
    random = np.random.default_rng(seed)
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for first in range(0, len(order), batch):
            chosen = order[first:first + batch]
            _learn(model, squares, pa.array([texts[i] for i in chosen], pa.large_string()), toxic[chosen].astype(np.float32), rate)
    return model


def _packed(model: Model) -> np.ndarray:
    """All learnt numbers in a row."""
    return np.concatenate([model.embeddings.ravel(), *(f.ravel() for f in model.filters), model.bias, model.output, [model.offset]]).astype(float)


def _unpacked(numbers: np.ndarray) -> Model:
    shapes = [(BUCKETS, DIMENSIONS), *((width, DIMENSIONS, FILTERS) for width in WIDTHS), (FILTERS * len(WIDTHS),), (FILTERS * len(WIDTHS),)]
    parts = np.split(numbers, np.cumsum([np.prod(shape) for shape in shapes]))
    embeddings, *filters, bias, output = (part.reshape(shape).astype(np.float32) for part, shape in zip(parts, shapes))
    return Model(embeddings, filters, bias, output, float(parts[-1][0]), {})


def fit(texts: list[str], toxic: np.ndarray, languages: list[str], seed: int = 7) -> Model:
    """Train on four fifths of texts at hand and calibrate each language's threshold on the rest."""
    order = np.random.default_rng(seed).permutation(len(texts))
    held, used = order[: len(order) // 5], order[len(order) // 5:]
    known = [texts[i] for i in used]
    model = learnt(begun(log_odds(held_words(known, toxic[used]), np.bincount(toxic[used], minlength=2)), seed), known, toxic[used], seed=seed)
    if len(held):
        score = scores(model, pa.array([texts[i] for i in held], pa.large_string()))
        model.thresholds = calibrated(score, toxic[held], [languages[i] for i in held], np.ones(len(held)))
    return model


def _learn(model: Model, squares: dict, texts: pa.Array, toxic: np.ndarray, rate: float) -> None:
    """One step of Adagrad; only the windows that won the pooling get a gradient."""
    rows, starts = word_rows(texts)
    found = activations(model, rows)
    raw = pooled(found, starts) + model.bias
    top = np.maximum(raw, 0)
    error = (1 / (1 + np.exp(-np.clip(top @ model.output + model.offset, -30, 30))) - toxic) / len(toxic)
    back = error[:, None] * model.output * (raw > 0)

    def step(name, gradient):
        squares[name] = squares[name] + gradient**2
        return rate * gradient / np.sqrt(squares[name])

    output, bias, offset = step("output", top.T @ error), step("bias", back.sum(axis=0)), step("offset", error.sum())
    touched, gradients = [], []
    for kind, (response, weights) in enumerate(zip(found, model.filters)):
        part = back[:, kind * FILTERS:(kind + 1) * FILTERS]
        best = np.stack([starts[i] + response[starts[i]:starts[i + 1] - max(WIDTHS) + 1].argmax(axis=0) for i in range(len(texts))])
        change = np.zeros_like(weights)
        for ahead in range(len(weights)):
            at = np.minimum(best + ahead, len(rows) - 1)
            words = model.embeddings[rows[at]].sum(axis=2)
            change[ahead] = np.einsum("tf,tfd->df", part, words)
            spread = part[:, :, None] * weights[ahead].T[None]
            for k in range(3):
                touched.append(rows[at, k].ravel())
                gradients.append(spread.reshape(-1, DIMENSIONS))
        squares["filters"][kind] += change**2
        weights -= rate * change / np.sqrt(squares["filters"][kind])
    row, place = np.unique(np.concatenate(touched), return_inverse=True)
    total = np.zeros((len(row), DIMENSIONS), np.float32)
    np.add.at(total, place, np.concatenate(gradients))
    squares["embeddings"][row] += (total**2).mean(axis=1)
    model.embeddings[row] -= rate * total / np.sqrt(squares["embeddings"][row])[:, None]
    model.embeddings[0] = 0
    model.output -= output
    model.bias -= bias
    model.offset -= float(offset)


def calibrated(score: np.ndarray, toxic: np.ndarray, languages: list[str], weights: np.ndarray, least: int = 10) -> dict[str, float]:
    """Per language, the middle of the range of thresholds with the best F1; languages with fewer than `least` texts of either label are left out.

    `weights` says how many texts each entry stands for.
    """
    found = {}
    for language in set(languages):
        own = np.array([x == language for x in languages])
        s, t, w = score[own], toxic[own] > 0, weights[own]
        if min(w[t].sum(), w[~t].sum()) < least:
            continue
        f1 = np.array([2 * w[t & (s >= x)].sum() / (w[s >= x].sum() + w[t].sum()) for x in STEPS])
        best = STEPS[f1 >= f1.max() - 1e-9]
        found[language] = float(best[len(best) // 2])
    return found


def _summed(rows: DataFrame, partial) -> np.ndarray:
    """Sum of the vectors that `partial(groups)` finds in each task, added up part by part on the cluster.

    `groups` are the task's texts and labels, a bounded number at a time.
    """

    def own(batches):
        total = partial(batches)
        if total is not None:
            cells = np.resize(np.append(total, np.zeros(-len(total) % CELLS)), (-(-len(total) // CELLS), CELLS))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(cells)), pa.int32()), pa.array(list(cells), pa.list_(pa.float64()))], names=["line", "cells"])

    def together(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.stack(batch.column(1).to_numpy(zero_copy_only=False)).sum(axis=0) for batch in batches)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total], pa.list_(pa.float64()))], names=["line", "cells"])

    schema = "line int, cells array<double>"
    lines = rows.select("_text", "_toxic").mapInArrow(own, schema).groupBy("line").applyInArrow(together, schema).collect()
    return np.concatenate([row["cells"] for row in sorted(lines)]) if lines else np.zeros(0)


def _groups(batches, most: int) -> Iterator[tuple[list[str], np.ndarray]]:
    """The texts and labels of a task, up to `most` texts and about `GROUP_BYTES` at a time."""
    texts, toxic, size = [], [], 0
    for batch in batches:
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            texts.append(text)
            toxic.append(label)
            size += len(text)
            if len(texts) == most or size >= GROUP_BYTES:
                yield texts, np.array(toxic, int)
                texts, toxic, size = [], [], 0
    if texts:
        yield texts, np.array(toxic, int)


def train(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", toxic: str = "toxic", language: str = "lang", most: int = GROUP_TEXTS) -> Model:
    """Fit on all labelled texts; a fifth, chosen by a hash of the text, calibrates each language's threshold.

    A task learns from up to `most` texts at a time, always from the same start,
    and the average of these models, weighed by their texts, is the result.
    Rows without a label are left out; null texts count as empty.  Without any
    labelled text every score is one half.
    """
    labels = labels.select(F.col(id).alias("_id"), F.col(toxic).cast("int").alias("_toxic")).where("_toxic IN (0, 1)")
    texts = docs.select(F.col(id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"), F.coalesce(F.col(language), F.lit("")).alias("_language"))
    # Labels and texts meet by a shuffle whatever their size: labels may be too many to send whole to every task.
    known = texts.join(labels.hint("shuffle_hash"), "_id").select("_text", "_toxic", "_language", (F.pmod(F.xxhash64("_text"), F.lit(5)) == 0).alias("_held"))
    known = stored(known, "labelled-texts", compression="zstd")
    used = known.where("NOT _held")

    def words(batches):
        total = None
        for group, label in _groups(batches, most):
            own = np.append(held_words(group, label).ravel(), np.bincount(label, minlength=2))
            total = own if total is None else total + own
        return total

    counts = _summed(used, words)
    if not len(counts):
        model = begun(np.zeros(BUCKETS))
        model.output[:], model.offset = 0, 0.0
        return model
    start = begun(log_odds(counts[:2 * BUCKETS].reshape(2, -1), counts[2 * BUCKETS:2 * BUCKETS + 2]))

    def changes(batches):
        total, origin = None, _packed(start)
        for group, label in _groups(batches, most):
            own = (_packed(learnt(start, group, label)) - origin) * len(group)
            total = own if total is None else total + own
        return total

    origin = _packed(start)
    model = _unpacked(origin + _summed(used, changes)[:len(origin)] / counts[2 * BUCKETS:2 * BUCKETS + 2].sum())
    scored = with_scores(known.where("_held").select(F.struct("_language", "_toxic").alias("_id"), "_text"), model, "_id", "_text")
    # The highest threshold that a score reaches says all that calibration needs.
    reached = F.floor(F.round((F.col("score") - float(STEPS[0])) * 100, 9)).cast("int")
    cells = scored.groupBy("_id._language", "_id._toxic", reached.alias("_reached")).count().collect()
    model.thresholds = calibrated(np.array([STEPS[min(r["_reached"], len(STEPS) - 1)] if r["_reached"] >= 0 else 0.0 for r in cells]), np.array([r["_toxic"] for r in cells], int),
                                  [r["_language"] for r in cells], np.array([r["count"] for r in cells], float))
    return model


def with_scores(docs: DataFrame, model: Model, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, score): one row per document; the score reads the whole text and nothing else."""

    def score(batches):
        for batch in batches:
            for start, stop in slices(batch.column(1), 1_000_000):
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores(model, part.column(1)), pa.float64())], names=[id, "score"])

    return docs.select(id, text).mapInArrow(score, f"`{id}` {docs.schema[id].dataType.simpleString()}, score double")


def is_toxic(model: Model, score: Column, language: Column) -> Column:
    """Whether a score reaches its language's threshold."""
    threshold = F.lit(THRESHOLD)
    for name, value in model.thresholds.items():
        threshold = F.when(language == name, F.lit(value)).otherwise(threshold)
    return score >= threshold


def drop_toxic(docs: DataFrame, model: Model, id: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """The documents whose score stays under their language's threshold, with all their columns."""
    columns = docs.schema
    place = columns.fieldNames().index(text)

    def keep(batches):
        for batch in batches:
            for start, stop in slices(batch.column(place), 1_000_000):
                part = batch.slice(start, stop - start)
                limits = np.array([model.thresholds.get(x, THRESHOLD) for x in part.column(columns.fieldNames().index(language)).to_pylist()])
                yield part.filter(pa.array(scores(model, part.column(place)) < limits))

    return docs.mapInArrow(keep, columns)
