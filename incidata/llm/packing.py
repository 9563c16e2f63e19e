"""Pack tokenised documents into sequences of one fixed length.

Documents of up to one window stay whole; longer ones are cut into full
windows and a rest.  Within a block of pieces, shallow combinations of length
classes that fill the window are listed, non-negative least squares finds how
often to use each so that the block's length histogram is used up, and what
the rounded solution leaves is packed greedily.
"""

import os
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from string import ascii_letters
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from incidata.llm.tables import stored
from incidata.llm.words import slices

WINDOW = 4_096
#: Pieces packed together; blocks are independent of each other.
BLOCK = 4_096
#: Length classes in a window.
CLASSES = 256
#: Words whose token ids a task remembers at a time.
REMEMBERED = 600_000
#: Words whose full encodings are in memory together.
ENCODED_AT_ONCE = 5_000
MARKS = tuple(".,;:!?")

PIECE = "start long, length long, ids_crc32 long, doc_tokens long"


def _as_seen(text: str, tokenizer: Tokenizer) -> str:
    """The text as the tokenizer's model sees it, its parts separated by spaces."""
    return " ".join(part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text)))


def folds_letters(tokenizer: Tokenizer) -> bool:
    """Whether the tokenizer keeps a run of letters together and only lower-cases those of ASCII."""
    return None not in (tokenizer.normalizer, tokenizer.pre_tokenizer) and _as_seen(ascii_letters, tokenizer) == ascii_letters.lower()


def learn_words(new: set[str], known: dict[str, bytes], tokenizer: Tokenizer) -> None:
    """Add the token ids of new words to `known`, as little-endian 32-bit integers.

    A sentence mark after a letter is a token of its own, so that the word
    before it is tokenised once, with or without the mark.  Words of letters go
    straight to the model where the steps before it treat each letter alone.
    """
    marked = [word for word in new if word[-1:] in MARKS and word[-2:-1].isalpha()]
    plain = (new.difference(marked) | {word[:-1] for word in marked} | set(MARKS)).difference(known)
    if folds_letters(tokenizer):
        model = tokenizer.model
        letters = [word for word in plain if word.isalpha() and is_normalized("NFC", word)]
        seen = {ord(letter): _as_seen(letter, tokenizer) for letter in set("".join(letters))}
        # Some letters gain a mark in lower case, which ends the word's part.
        ending = {chr(code) for code, text in seen.items() if " " in text}
        letters = [word for word in letters if ending.isdisjoint(word)] if ending else letters
        for word in letters:
            known[word] = array("I", [token.id for token in model.tokenize(word.translate(seen))]).tobytes()
        plain = plain.difference(letters)
    rest = list(plain)
    for at in range(0, len(rest), ENCODED_AT_ONCE):
        part = rest[at:at + ENCODED_AT_ONCE]
        for word, coded in zip(part, tokenizer.encode_batch_fast(part, add_special_tokens=False)):
            known[word] = array("I", coded.ids).tobytes()
    for word in marked:
        known[word] = known[word[:-1]] + known[word[-1]]


def task_pieces(batches: Iterator[pa.RecordBatch], definition: str, window: int, end: bytes, id: str) -> Iterator[pa.RecordBatch]:
    """The pieces of a task's documents (id, text), as `tokenised_pieces` returns them."""
    # A task has one core; threads of the tokenizer's own would each keep memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer, known = Tokenizer.from_str(definition), {}
    for batch in batches:
        for first, stop in slices(batch.column(1)):
            part = batch.slice(first, stop - first)
            texts = [(text or "").replace("\n", " ").split(" ") for text in part.column(1).to_pylist()]
            if len(known) > REMEMBERED:
                known.clear()
            learn_words(set().union(*texts).difference(known), known, tokenizer)
            rows, starts, lengths, sums, totals = [], [], [], [], []
            for i, words in enumerate(texts):
                ids = b"".join(map(known.__getitem__, words)) + end
                for at in range(0, len(ids), 4 * window):
                    piece = ids[at:at + 4 * window]
                    rows.append(i)
                    starts.append(at // 4)
                    lengths.append(len(piece) // 4)
                    sums.append(zlib.crc32(piece))
                    totals.append(len(ids) // 4)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(rows, pa.int64())), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals))],
                names=[id, "start", "length", "ids_crc32", "doc_tokens"])
    # The process stays for later tasks, which need the memory elsewhere.
    pa.default_memory_pool().release_unused()


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = 2, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: id, start, length, ids_crc32, doc_tokens.

    The tokenizer must drop white space, so that a text's ids are those of its
    words in order; each distinct word is then tokenised once for many texts.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches):
        return task_pieces(batches, definition, window, end, id)

    return docs.select(id, text).mapInArrow(pieces, f"`{id}` {docs.schema[id].dataType.simpleString()}, {PIECE}")


def combinations(present: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """All multisets of one to three present length classes that add up to a full window, one per row, 0 where unused."""
    has = np.zeros(classes + 1, dtype=bool)
    has[present] = True
    a, b = np.meshgrid(np.arange(classes + 1), np.arange(classes + 1), indexing="ij")
    c = classes - a - b
    used = (a <= b) & (b <= c)
    for part in (a, b, c):
        used &= has[np.clip(part, 0, classes)] | (part == 0)
    return np.stack([a[used], b[used], c[used]], axis=1)


def nonnegative_least_squares(matrix: np.ndarray, aim: np.ndarray, steps: int = 150) -> np.ndarray:
    """x >= 0 that nearly minimises |matrix x - aim|, by accelerated projected gradients."""
    rate = 1.0 / max(float(np.linalg.eigvalsh(matrix @ matrix.T)[-1]), 1e-9)
    x = ahead = np.zeros(matrix.shape[1], dtype=matrix.dtype)
    t = 1.0
    for _ in range(steps):
        new = np.maximum(ahead - rate * (matrix.T @ (matrix @ ahead - aim)), 0)
        t, before = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        ahead = new + np.float32((before - 1) / t) * (new - x)
        x = new
    return x


def pack_lengths(lengths: np.ndarray, window: int = WINDOW, classes: int = CLASSES) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of every piece; no sequence is longer than the window."""
    kind = -(-lengths * classes // window)
    sequence, offset = np.full(len(lengths), -1), np.zeros(len(lengths), dtype=np.int64)
    order = np.argsort(kind, kind="stable")
    counts = np.bincount(kind, minlength=classes + 1)
    waiting = [list(part) for part in np.split(order, np.cumsum(counts)[:-1])]
    filled: list[int] = []

    def put(piece: int, into: int) -> None:
        sequence[piece], offset[piece] = into, filled[into]
        filled[into] += int(lengths[piece])

    combos = combinations(np.flatnonzero(counts), classes)
    if len(combos):
        matrix = np.zeros((classes + 1, len(combos)), dtype=np.float32)
        for part in combos.T:
            np.add.at(matrix, (part, np.arange(len(combos))), 1)
        matrix[0] = 0
        times = np.rint(nonnegative_least_squares(matrix, counts.astype(np.float32))).astype(int)
        for i in np.argsort(-times, kind="stable"):
            if not times[i]:
                break
            parts = [int(p) for p in combos[i] if p]
            for _ in range(times[i]):
                if any(len(waiting[p]) < parts.count(p) for p in parts):
                    break
                filled.append(0)
                for p in parts:
                    put(waiting[p].pop(), len(filled) - 1)
    room = sorted((window - used, i) for i, used in enumerate(filled) if used < window)
    for piece in sorted((p for part in waiting for p in part), key=lambda p: -lengths[p]):
        at = bisect_left(room, (int(lengths[piece]), -1))
        if at == len(room):
            filled.append(0)
            into = len(filled) - 1
        else:
            into = room.pop(at)[1]
        put(piece, into)
        if filled[into] < window:
            insort(room, (window - filled[into], into))
    return sequence, offset


def pack(docs: DataFrame, tokenizer_file: str | None = None, window: int = WINDOW, end_id: int = 2, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    `tokenizer_file` is `word_bpe_49k.json` in the folder TOKENIZER_DIR unless
    given.  Null and empty texts give one piece that holds the end id alone.
    Repeated rows are packed as often as they occur; an empty table gives an
    empty result.  Other columns of `docs` are ignored.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = docs.select(F.col(id).alias("_id"), F.col(text).alias("_text"))
    pieces = stored(tokenised_pieces(docs, tokenizer_file, window, end_id, "_id", "_text"), "pieces")
    blocks = max(1, -(-pieces.count() // BLOCK))
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def packed(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop(columns="_block").sort_values(["_id", "start"], ignore_index=True)
        sequence, offset = pack_lengths(block["length"].to_numpy(), window)
        return block.assign(sequence_id=(int(key[0]) << 24) + sequence, offset=offset)

    # By row, not by document, so that copies of a document lie apart.
    block = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks))
    return pieces.withColumn("_block", block).groupBy("_block").applyInPandas(packed, schema).withColumnRenamed("_id", id)
