"""Find secrets in text and tell them from look-alikes with a random forest.

Long runs of letters and digits are candidates, and so is every value that is
assigned to a name or quoted.  Their length, the transitions between their
characters, how much of them dictionary words cover, the path they stand in and
the words before them decide whether they are secrets; the forest learns this
from findings that people have labelled.
"""

import json
import os
import re
import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidata.llm.tables import stored

#: At least 12 characters of those that keys and digests consist of.
RUN = re.compile(r"(?<![A-Za-z0-9_+/\-])[A-Za-z0-9_+/\-]{12,}+={0,2}")
#: What is assigned to a name: all that stands in quotes, or all up to white space or the next assignment.
NAME = r"""["']?[\w.\-]++["']?[ \t]*+[=:]"""
ASSIGNED = re.compile(
    rf"""[=:]++>?[ \t]*+(?![\[({{]++{NAME})[\[({{]*+"""
    rf"""(?:(["'`])(?=((?:\\.|(?!\1)[^\\\n])++)\1)|["'`]?+((?:(?![,;&?]{NAME})\S)++))""")
#: What stands in quotes elsewhere.
QUOTED = re.compile(r"""(?<![\w\\])(["'`])(?=((?:\\.|(?!\1)[^\\\n])++)\1)(?=\S)""")
#: Quotes, separators and brackets that end an unquoted value without being part of it.
ENDS = "\"'`,;)]}"
BEFORE = re.compile(r"[^\W\d_]+")
#: Characters before a candidate that are searched for its path and neighbouring words.
CONTEXT = 48
#: Groups of neighbouring words, by hash; the last word before a candidate and the one before that have their own.
WORD_GROUPS = 64
#: Most labelled findings of each label that training reads, of words of letters and of all others.
MOST_LABELLED = 20_000

KINDS = np.array([0 if chr(b).isdigit() else 1 if chr(b).islower() else 2 if chr(b).isupper() else 3 for b in range(128)])

FINDING = "start long, secret_text string, before string"


def dictionary(vocabulary_file: str) -> tuple[frozenset[str], np.ndarray]:
    """Whole words of a public vocabulary (four letters or more), and log-probabilities of their character pairs."""
    with open(vocabulary_file, encoding="utf-8") as f:
        entries = json.load(f)["model"]["vocab"]
    words = frozenset(e[:-4] for e in entries if e.endswith("</w>") and len(e) > 7 and e[:-4].isascii() and e[:-4].isalpha())
    pairs = np.ones((128, 128))
    for word in words:
        codes = np.frombuffer(word.encode(), np.uint8)
        np.add.at(pairs, (codes[:-1], codes[1:]), 1)
    return words, np.log(pairs / pairs.sum(axis=1, keepdims=True))


def covered(text: str, words: frozenset[str]) -> float:
    """Share of the text that dictionary words cover, longest first from the left."""
    at = total = 0
    while at < len(text):
        for length in range(min(12, len(text) - at), 3, -1):
            if text[at:at + length] in words:
                total += length
                at += length
                break
        else:
            at += 1
    return total / max(len(text), 1)


def features(candidate: str, before: str, words: frozenset[str], pairs: np.ndarray) -> list[float]:
    """The forest's view of a finding: the candidate and up to 48 characters before it."""
    lower = candidate.lower()
    codes = np.frombuffer(lower.encode("ascii", "replace"), np.uint8)
    kinds = KINDS[np.frombuffer(candidate.encode("ascii", "replace"), np.uint8)]
    counts = np.bincount(codes)
    shares = counts[counts > 0] / len(codes)
    steps = max(len(codes) - 1, 1)
    neighbours = [0.0] * (2 * WORD_GROUPS)
    for place, word in enumerate(BEFORE.findall(before)[:-3:-1]):
        neighbours[place * WORD_GROUPS + zlib.crc32(word.lower().encode()) % WORD_GROUPS] = 1.0
    glue = before.rstrip()[-1:]
    return [
        float(len(candidate)),
        float((kinds[1:] != kinds[:-1]).sum() / steps),
        float(pairs[codes[:-1], codes[1:]].sum() / steps),
        float(-(shares * np.log2(shares)).sum()),
        float((kinds == 0).mean()),
        float(all(c in "0123456789abcdef" for c in lower)),
        covered(lower, words),
        float(candidate.count("/")),
        float(glue in ("/", "\\", ".")),
        float(glue in ("=", ":", '"', "'")),
        *neighbours,
    ]


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate, in order; one may lie inside another."""
    found = {match.span() for match in RUN.finditer(text)}
    found.update(match.span(2) for match in QUOTED.finditer(text))
    for match in ASSIGNED.finditer(text):
        if match[2]:
            found.add(match.span(2))
        elif value := match[3].rstrip(ENDS):
            found.add((match.start(3), match.start(3) + len(value)))
    return sorted(found)


def findings(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per candidate: id, start (in characters), secret_text, before.

    Whole texts are read; null and empty ones have no candidates.
    """

    def find(batches):
        for batch in batches:
            rows, starts, values, contexts = [], [], [], []
            for i, whole in enumerate(batch.column(1)):
                whole = whole.as_py() or ""
                for start, end in candidates(whole):
                    rows.append(i)
                    starts.append(start)
                    values.append(whole[start:end])
                    contexts.append(whole[max(0, start - CONTEXT):start])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()), pa.array(values, pa.string()), pa.array(contexts, pa.string())],
                names=[id, "start", "secret_text", "before"])

    return docs.select(id, text).mapInArrow(find, f"`{id}` {docs.schema[id].dataType.simpleString()}, {FINDING}")


def with_features(found: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """Add the vector column `features` to findings; null texts count as empty."""
    words, pairs = dictionary(vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    candidate, before = found.columns.index("secret_text"), found.columns.index("before")

    def add(batches):
        for batch in batches:
            rows = [features(c or "-", b or "", words, pairs) for c, b in zip(batch.column(candidate).to_pylist(), batch.column(before).to_pylist())]
            yield batch.append_column("_features", pa.array(rows, pa.list_(pa.float64())))

    schema = T.StructType([*found.schema.fields, T.StructField("_features", T.ArrayType(T.DoubleType()))])
    return found.mapInArrow(add, schema).withColumn("features", array_to_vector("_features")).drop("_features")


def train(labelled: DataFrame, trees: int = 40, depth: int = 12, seed: int = 5, most: int = MOST_LABELLED, vocabulary_file: str | None = None) -> RandomForestClassificationModel:
    """Fit a forest on labelled findings (secret_text, before, label 0 or 1), at most `most` of each label and kind.

    Words of letters are one kind and all other findings the other, so that the
    many words leave room for look-alikes such as checksums.  Findings
    are chosen by hash and ordered, so the same findings give the same forest on
    any cluster.  Findings of both labels are needed.
    """
    labelled = stored(labelled.select("secret_text", "before", F.col("label").cast("double").alias("label")), "labelled-findings")
    by_hash = [F.xxhash64("secret_text", "before"), "secret_text", "before"]
    word = F.col("secret_text").rlike("^[A-Za-z]+$")
    chosen = [labelled.where((F.col("label") == label) & kind).orderBy(*by_hash).limit(most) for label in (0, 1) for kind in (word, ~word)]
    rows = stored(with_features(reduce(DataFrame.union, chosen), vocabulary_file).coalesce(1).sortWithinPartitions(*by_hash, "label"), "training-findings")
    if rows.select("label").distinct().count() < 2:
        raise ValueError("labelled findings must hold secrets and look-alikes")
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=seed).fit(rows)


def judged(found: DataFrame, model: RandomForestClassificationModel, threshold: float = 0.5, vocabulary_file: str | None = None) -> DataFrame:
    """The findings with `probability` and `secret` (that probability reaches `threshold`)."""
    rows = model.transform(with_features(found, vocabulary_file)).withColumn("probability", vector_to_array("probability")[1])
    return rows.select(*found.columns, "probability", (F.col("probability") >= threshold).alias("secret"))
