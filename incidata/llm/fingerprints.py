"""Merkle-tree fingerprints that tell where two versions of a text differ.

A text is a list of sections, a section a run of paragraphs, a paragraph a
run of short passages.  Every node's digest covers its children's digests, so
equal roots mean equal texts, and of unequal trees only the branches that
differ need a look.

A fingerprint is text: the root, then the sections, each `/digest` followed by
its paragraphs, each `.` and four characters for every passage.
"""

import re
from base64 import b64encode
from collections import Counter
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from incidata.llm.tables import stored

#: A passage ends at the first white space after 24 characters, after 64 without any.
PASSAGE = re.compile(r"(?s).{24,64}?(?<=\s)|.{1,64}")
PARAGRAPH = re.compile(r"[^\n]*\n|[^\n]+")
#: One paragraph in so many, chosen by its digest, ends a section.
SECTION = 8


def _digest(data: bytes) -> bytes:
    return blake2b(data, digest_size=18).digest()


def fingerprint(text: str | None) -> str:
    """The text's tree; null counts as empty."""
    sections, nodes, shown = [], [], []
    for paragraph in PARAGRAPH.findall(text or ""):
        passages = [_digest(p.encode("utf-8", "surrogatepass")) for p in PASSAGE.findall(paragraph)]
        nodes.append(_digest(b"".join(passages)))
        shown.append("." + b64encode(b"".join([p[:3] for p in passages]), b"-_").decode())
        if nodes[-1][0] % SECTION == 0:
            sections.append((_digest(b"".join(nodes)), shown))
            nodes, shown = [], []
    if nodes:
        sections.append((_digest(b"".join(nodes)), shown))
    root = b64encode(_digest(b"".join(digest for digest, _ in sections)), b"-_").decode()
    return root + "".join(f"/{b64encode(digest[:6], b'-_').decode()}{''.join(paragraphs)}" for digest, paragraphs in sections)


def _unequal(a: str, b: str) -> tuple[int, Counter, Counter]:
    """Passages in sections that both trees hold, and the paragraphs of each tree's other sections."""
    first, second = a.split("/")[1:], b.split("/")[1:]
    common = Counter(first) & Counter(second)
    same = sum((len(s) - 8 - s.count(".")) // 4 * n for s, n in common.items())
    rest = [Counter(p for s, n in (Counter(x) - common).items() for p in s.split(".")[1:] * n) for x in (first, second)]
    return same, *rest


def likeness(a: str | None, b: str | None) -> float | None:
    """Share of passages that two fingerprints have in common, from 0 to 1; equal roots give 1 at once."""
    if a is None or b is None:
        return None
    if a == b:
        return 1.0
    same, first, second = _unequal(a, b)
    cut = lambda paragraphs: Counter(p[i:i + 4] for p, n in paragraphs.items() for _ in range(n) for i in range(0, len(p), 4))
    first, second = cut(first), cut(second)
    total = 2 * same + first.total() + second.total()
    return (2 * same + 2 * (first & second).total()) / total if total else 1.0


def edited_paragraphs(a: str, b: str) -> list[int]:
    """Places of the paragraphs of `a` that `b` does not hold, found by going down differing branches only."""
    kept = Counter(s for s in b.split("/")[1:])
    known = Counter(p for s in kept for p in s.split(".")[1:])
    found, at = [], 0
    for section in a.split("/")[1:]:
        paragraphs = section.split(".")[1:]
        if section not in kept:
            found += [at + i for i, p in enumerate(paragraphs) if p not in known]
        at += len(paragraphs)
    return found


def with_fingerprints(df: DataFrame, **columns: str) -> DataFrame:
    """Add a fingerprint for each text column: with_fingerprints(docs, fingerprint="text")."""

    def add(batches):
        for batch in batches:
            for name, text in columns.items():
                batch = batch.append_column(name, pa.array([fingerprint(t.as_py()) for t in batch.column(text)], pa.string()))
            yield batch

    return df.mapInArrow(add, T.StructType([*df.schema.fields, *(T.StructField(name, T.StringType()) for name in columns)]))


def with_likeness(df: DataFrame, **columns: tuple[str, str]) -> DataFrame:
    """Add the likeness of two fingerprint columns: with_likeness(df, near=("a", "b"))."""

    def add(batches):
        for batch in batches:
            for name, (a, b) in columns.items():
                pairs = zip(batch.column(a).to_pylist(), batch.column(b).to_pylist())
                batch = batch.append_column(name, pa.array([likeness(x, y) for x, y in pairs], pa.float64()))
            yield batch

    return df.mapInArrow(add, T.StructType([*df.schema.fields, *(T.StructField(name, T.DoubleType()) for name in columns)]))


def changed_texts(before: DataFrame, after: DataFrame, id: str = "doc_id") -> DataFrame:
    """Rows of two fingerprinted versions (id, fingerprint) whose roots differ, both fingerprints side by side.

    Documents that only one version holds have a null fingerprint in the other.
    """
    old, new = before.select(id, F.col("fingerprint").alias("before")), after.select(id, F.col("fingerprint").alias("after"))
    return old.join(new, id, "full").where(~F.col("before").eqNullSafe(F.col("after")))


def _edited(text: str, following: str) -> str:
    """The text with its last third replaced by as much of the beginning of the following one."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


#: Both fingerprints stand in one value, line by line: most of the second repeats the first and compresses away.
COMPARED = "n_chars long, edited_sha256 string, fingerprints string, near_edited double, near_next double"


def _compared(text: str, own: str, following: str, following_own: str) -> tuple:
    edited = _edited(text, following)
    changed = fingerprint(edited)
    return len(text), sha256(edited.encode()).hexdigest(), f"{own}\n{changed}", likeness(own, changed), likeness(own, following_own)


def compared_with_next(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's fingerprint beside that of an edited version and that of the next document.

    Documents follow each other by falling id, and the smallest id is followed
    by the largest; the edit replaces a text's last third by the next one's
    beginning.  Null texts count as empty, null ids come last, and rows of one
    id follow in no fixed order.  Documents are sorted over all tasks; only the
    first and last of each task meet once more.
    """
    kind = docs.schema[id].dataType.simpleString()
    falling = F.desc_nulls_last("_id")
    rows = docs.select(F.col(id).alias("_id"), F.coalesce(text, F.lit("")).alias("_text")).repartitionByRange(falling).sortWithinPartitions(falling)
    schema = T._parse_datatype_string(f"`{id}` {kind}, {COMPARED}, part int, head string, tail string")

    def follow(batches):
        part, before = TaskContext.get().partitionId(), None
        for batch in batches:
            found = []
            for key, whole in zip(batch.column(0).to_pylist(), batch.column(1)):
                whole = whole.as_py()
                own = fingerprint(whole)
                if before is None:
                    # What the part before needs of this document.
                    found.append((None, *[None] * 5, part, whole, None))
                else:
                    found.append((before[0], *_compared(*before[1:], whole, own), part, None, None))
                before = key, whole, own
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found), to_arrow_schema(schema).types)), names=schema.names)
        if before:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip((before[0], *[None] * 5, part, None, before[1])), to_arrow_schema(schema).types)), names=schema.names)

    found = stored(rows.mapInArrow(follow, schema), "followed-documents", compression="zstd")
    heads = found.where("head IS NOT NULL").select(F.col("part").alias("next_part"), "head")
    # One small row per task of the sort.
    order = Window.orderBy("next_part")
    parts = heads.select(F.col("next_part").alias("part"), F.coalesce(F.lead("next_part").over(order), F.min("next_part").over(Window.partitionBy())).alias("next_part"))
    ends = found.where("tail IS NOT NULL").select(id, "part", "tail").join(parts, "part").join(heads, "next_part").select(id, "tail", "head")
    last = T.StructType(schema.fields[:6])

    def close(batches):
        for batch in batches:
            closed = [(key, *_compared(tail, fingerprint(tail), head, fingerprint(head))) for key, tail, head in zip(*(c.to_pylist() for c in batch.columns))]
            if closed:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*closed), to_arrow_schema(last).types)), names=last.names)

    both = F.split("fingerprints", "\n")
    return found.where("n_chars IS NOT NULL").select(*last.names).union(ends.mapInArrow(close, last)).select(
        id, "n_chars", "edited_sha256", both[0].alias("fingerprint"), both[1].alias("edited_fingerprint"), "near_edited", "near_next")
