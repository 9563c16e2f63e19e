"""Which tokens of two tokenizers cover the same bytes of a text.

Texts are cut before single spaces that neither tokenizer's tokens cross, and
every distinct part is tokenised and aligned once.  Alignment merges the byte
offsets at which A's and B's tokens end.  Binary searches along the diagonals
of the merge cut it into pieces of equal work, which advance side by side;
each piece emits the overlaps it meets, and running counts of shared ends
stitch the pieces' overlaps into groups.
"""

import hashlib
import re
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from incidata.llm.tables import stored
from incidata.llm.words import slices

#: Merge steps of one piece.
PIECE = 256
#: Parts of texts that a task remembers from one block to the next, and how many of the most used stay when there are more.
REMEMBERED, KEPT = 200_000, 100_000
#: Parts whose tokens are in memory together.
AT_ONCE = 5_000
#: Parts that are tokenised as one text.
IN_ONE_TEXT = 500
#: Bytes of text in a block.
BLOCK_BYTES = 2_000_000
#: A space that starts a part: the character before is no space, the one after no white space.
PART = re.compile(r"(?<=[^ ])(?= \S)")
#: Where a cut before every space would be wrong.
IRREGULAR = re.compile(r" \s| \Z")
SPACE = "▁"


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies: itself where it is printable, else one from 256 on."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizers:
    """A byte-level vocabulary (A) and a sentence-piece model (B), with the bytes of every token."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.a, self.b = Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=pieces)
        self.a.encode_special_tokens = True
        letters = byte_letters()
        self.a_bytes = [b""] * (max(self.a.get_vocab().values()) + 1)
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(map(self.b.id_to_piece, range(self.b.vocab_size())))]
        self.sizes = [np.fromiter(map(len, names), np.int64, len(names)) for names in (self.a_bytes, self.b_bytes)]
        #: Whether no token of B runs on into a following word.
        self.parts_apart = not any(SPACE in self.b.id_to_piece(i).lstrip(SPACE) for i in range(self.b.vocab_size()))
        #: Ids in writing: A's within and at the end of a group, then B's.
        self.written = [f"{i}{mark}" for names, marks in ((self.a_bytes, ",|"), (self.b_bytes, ",;")) for mark in marks for i in range(len(names))]

    def parts(self, text: str) -> list[str]:
        """Space and text, cut where both tokenizers always end a token; the space that starts each part is left out."""
        if not self.parts_apart:
            return [text]
        if IRREGULAR.search(text) or text[:1].isspace():
            return [part[1:] for part in PART.split(" " + text)]
        return text.split(" ")


def _places(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of runs that begin at `starts`."""
    stops = np.cumsum(lengths)
    return np.arange(stops[-1] if len(stops) else 0) + np.repeat(starts - stops + lengths, lengths)


def diagonal_cuts(a: np.ndarray, b: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a merge of two rising arrays stands after 0, `steps`, 2 * `steps`, ... elements; of equal ones A's comes first."""
    done = np.arange(0, len(a) + len(b), steps)
    low, high = np.maximum(done - len(b), 0), np.minimum(done, len(a))
    while (open := low < high).any():
        middle = (low + high) // 2
        first = np.zeros(len(done), bool)
        first[open] = a[middle[open]] <= b[done[open] - 1 - middle[open]]
        low, high = np.where(open & first, middle + 1, low), np.where(open & ~first, middle, high)
    return low, done - low


def overlaps(a: np.ndarray, b: np.ndarray, steps: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(A token, B token, group) of all pairs of tokens that share bytes, in order.

    `a` and `b` hold the rising end offsets of two sequences of tokens over the
    same bytes.  Offsets where both end separate the groups, counted from 0.
    """
    i, j = diagonal_cuts(a, b, steps)
    a_from, b_from = np.concatenate(([0], a)), np.concatenate(([0], b))
    a_end, b_end = np.append(a, a[-1:] + 1), np.append(b, b[-1:] + 1)
    path = np.zeros((4, steps, len(i)), np.int64)
    for step in range(steps):
        ends, other = a_end[i], b_end[j]
        path[:, step] = i, j, np.maximum(a_from[i], b_from[j]) < np.minimum(ends, other), ends == other
        first = ends <= other
        i, j = np.minimum(i + first, len(a)), np.minimum(j + ~first, len(b))
    a_token, b_token, shared, closes = path.transpose(0, 2, 1).reshape(4, -1)[:, :len(a) + len(b)]
    met = shared.astype(bool)
    a_token, b_token, closes = a_token[met], b_token[met], closes[met]
    return a_token, b_token, np.cumsum(closes) - closes


class Parts:
    """What a task knows of the distinct parts it has met.

    `links` holds each part's pairs as A id * 2^32 + B id, `written` its
    groups, `counts` its A tokens, B tokens, groups and links.  A part whose
    tokens do not give back its bytes has no tokens.
    """

    def __init__(self, known: Tokenizers):
        self.known = known
        self.place: dict[str, int] = {}
        self.written: list[str] = []
        self.links, self.starts, self.counts, self.uses = np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, 4), np.int64), np.empty(0, np.int64)

    def forget(self, most: int) -> None:
        """Keep the `most` parts that occur in the most blocks."""
        kept = np.argsort(-self.uses, kind="stable")[:most]
        names = list(self.place)
        self.place = {names[i]: n for n, i in enumerate(kept.tolist())}
        self.written = [self.written[i] for i in kept.tolist()]
        self.counts, self.uses = self.counts[kept], self.uses[kept]
        self.links = self.links[_places(self.starts[kept], self.counts[:, 3])]
        self.starts = np.cumsum(self.counts[:, 3]) - self.counts[:, 3]

    def learn(self, parts: list[str]) -> None:
        """Tokenise and align new parts."""
        # White space in a part could change how its neighbours are cut.
        plain = [part for part in parts if part.split() == [part]]
        others = [part for part in parts if part.split() != [part]]
        counts, links, starts, n_links = [self.counts], [self.links], [self.starts], len(self.links)
        for own, joined in ((plain, True), (others, False)):
            for at in range(0, len(own), AT_ONCE):
                now = own[at:at + AT_ONCE]
                found = [self._tokens(now[i:i + IN_ONE_TEXT], joined) for i in range(0, len(now), IN_ONE_TEXT)]
                a, b, n_a, n_b = map(np.concatenate, zip(*found))
                good = n_a > 0
                counted, own_starts, written = np.zeros((len(now), 4), np.int64), np.zeros(len(now), np.int64), [""] * len(now)
                if good.any():
                    counted[good], pairs, texts = self._aligned(a, b, n_a[good], n_b[good])
                    own_starts = np.cumsum(counted[:, 3]) - counted[:, 3] + n_links
                    for i, text in zip(np.flatnonzero(good).tolist(), texts):
                        written[i] = text
                    links.append(pairs)
                    n_links += len(pairs)
                self.place.update(zip(now, range(len(self.place), len(self.place) + len(now))))
                self.written += written
                counts.append(counted)
                starts.append(own_starts)
        self.counts, self.links, self.starts = map(np.concatenate, (counts, links, starts))
        self.uses = np.append(self.uses, np.zeros(len(parts), np.int64))

    def _tokens(self, parts: list[str], joined: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """A's and B's tokens of all parts and how many each part has; 0 where they do not give back its bytes.

        `joined` parts are tokenised as one text, and one by one only if that
        text does not come back whole.
        """
        known, expected = self.known, [(" " + part).encode() for part in parts]
        names = known.a_bytes, known.b_bytes
        if joined:
            text, whole, ends = " ".join(parts), b"".join(expected), np.cumsum(np.fromiter(map(len, expected), np.int64, len(parts)))
            coded = known.a.encode(" " + text, add_special_tokens=False).ids, known.b.encode(text)
            if all(b"".join(map(own.__getitem__, ids)) == whole for own, ids in zip(names, coded)):
                a, b = (np.array(ids, np.int64) for ids in coded)
                stops = [np.cumsum(sizes[ids]) for sizes, ids in zip(known.sizes, (a, b))]
                last = [np.searchsorted(own, ends) for own in stops]
                if all((own[at] == ends).all() for own, at in zip(stops, last)):
                    return a, b, *(np.diff(at, prepend=-1) for at in last)
        coded = [x.ids for x in known.a.encode_batch_fast([" " + part for part in parts], add_special_tokens=False)], known.b.encode(parts, num_threads=1)
        good = np.ones(len(parts), bool)
        for own, tokens in zip(names, coded):
            good &= np.fromiter((b"".join(map(own.__getitem__, ids)) == text for ids, text in zip(tokens, expected)), bool, len(parts))
        ids = [np.fromiter(chain.from_iterable(compress(tokens, good)), np.int64) for tokens in coded]
        return *ids, *(np.fromiter(map(len, tokens), np.int64, len(parts)) * good for tokens in coded)

    def _aligned(self, a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """(counts, links, groups in writing) of parts with `n_a` and `n_b` of the tokens `a` and `b`."""
        sizes = self.known.sizes
        a_token, b_token, group = overlaps(np.cumsum(sizes[0][a]), np.cumsum(sizes[1][b]))
        a_group, b_group = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_group[a_token], b_group[b_token] = group, group
        # In writing, a group's A ids come before its B ids.
        a_last, b_last = np.append(a_group[1:] != a_group[:-1], True), np.append(b_group[1:] != b_group[:-1], True)
        own = np.empty(len(a) + len(b), np.int64)
        own[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = a + len(sizes[0]) * a_last
        own[np.arange(len(b)) + np.searchsorted(a_group, b_group, side="right")] = b + len(sizes[1]) * b_last + 2 * len(sizes[0])
        words = list(map(self.known.written.__getitem__, own.tolist()))
        a_stop, stops = np.cumsum(n_a), np.cumsum(n_a + n_b).tolist()
        n_links = np.diff(np.searchsorted(a_token, a_stop), prepend=0)
        n_groups = np.diff(a_group[a_stop - 1] + 1, prepend=0)
        texts = ["".join(words[start:stop]) for start, stop in zip([0, *stops], stops)]
        return np.column_stack([n_a, n_b, n_groups, n_links]), (a[a_token] << 32) | b[b_token], texts


BLOCK = ("block long, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups_sha256 array<string>, "
         "text_parts array<int>, text_stops array<long>, part_links array<int>, part_stops array<int>, pairs array<long>, times array<long>")


def aligned_block(texts: list[str | None], parts: Parts) -> dict[str, np.ndarray | list]:
    """Align all texts of a block; `parts` remembers what is known of parts already.

    The block lists its distinct pairs of ids once, its distinct parts as
    places in that list, and its texts as places in the list of parts.
    """
    cut = [parts.known.parts(text) if text else [] for text in texts]
    if len(parts.place) > REMEMBERED:
        parts.forget(KEPT)
    new = list(set().union(*cut).difference(parts.place))
    parts.learn(new)
    places = [list(map(parts.place.__getitem__, own)) for own in cut]
    whole = [len(own) > 0 and bool(parts.counts[own, 0].all()) for own in places]
    places = [own if good else [] for own, good in zip(places, whole)]
    digests = [hashlib.sha256("".join(map(parts.written.__getitem__, own))[:-1].encode()).hexdigest() if own else "" for own in places]
    stops = np.cumsum([len(own) for own in places], dtype=np.int64)
    used, text_parts = np.unique(np.fromiter(chain.from_iterable(places), np.int64, int(stops[-1]) if len(stops) else 0), return_inverse=True)
    parts.uses[used] += 1
    counts = parts.counts[used]
    pairs, part_links = np.unique(parts.links[_places(parts.starts[used], counts[:, 3])], return_inverse=True)
    times = np.bincount(part_links, np.repeat(np.bincount(text_parts, minlength=len(used)), counts[:, 3]), len(pairs)).astype(np.int64)
    return {name: _sums(counts[text_parts, i], stops) for i, name in enumerate(("n_a", "n_b", "n_groups", "n_links"))} | {
        "groups_sha256": digests, "text_parts": text_parts.astype(np.int32), "text_stops": stops, "part_links": part_links.astype(np.int32),
        "part_stops": np.cumsum(counts[:, 3], dtype=np.int32), "pairs": pairs, "times": times}


def _sums(values: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Sum of each run of values, runs ending at `stops`."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[stops], prepend=0)


def align(docs: DataFrame, byte_level_file: str, pieces_file: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Align the tokens of both tokenizers in every text and weigh the links by the whole corpus.

    Returns (id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256), one row per document.  A pair's count is how often its two
    ids are linked in all documents; `n_best` counts the links whose pair is
    the commonest of its B id.  Texts that are null, empty or that a tokenizer
    does not give back byte by byte have no tokens.
    """
    with open(byte_level_file, encoding="utf-8") as f, open(pieces_file, "rb") as g:
        byte_level, pieces = f.read(), g.read()
    id_type = docs.schema[id].dataType.simpleString()

    def blocks(batches):
        parts, number = Parts(Tokenizers(byte_level, pieces)), TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, stop in slices(batch.column(1), BLOCK_BYTES):
                part = batch.slice(start, stop - start)
                found = aligned_block(part.column(1).to_pylist(), parts)
                ids = pa.ListArray.from_arrays(pa.array([0, len(part.column(0))], pa.int32()), part.column(0))
                arrays = [pa.array([x]) for x in found.values()]
                yield pa.RecordBatch.from_arrays([ids, pa.array([number]), *arrays], names=["ids", "block", *found])
                number += 1

    # Readers hold a row group at a time, and a block is a large row.
    blocks = stored(docs.select(id, text).mapInArrow(blocks, f"ids array<{id_type}>, {BLOCK}"), "token-blocks", **{"parquet.block.row.count.limit": "2"})
    listed = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "both")).select("block", "place", "both.pairs", "both.times")
    counts = listed.groupBy("pairs").agg(F.sum("times").alias("count"))
    # Bounded by A's vocabulary per B id.
    highest = F.max("count").over(Window.partitionBy(F.col("pairs").bitwiseAND(0xFFFFFFFF)))
    counts = stored(counts.withColumn("best", F.col("count") == highest), "pair-counts")
    weights = listed.join(counts, "pairs").select(F.col("block").alias("weighed_block"), "place", "count", "best")
    names = [id, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

    def weighed(block: pa.Table, weights: pa.Table) -> pa.Table:
        own = {name: block.column(name).combine_chunks().flatten() for name in block.column_names if name != "block"}
        text_parts, text_stops, part_links, part_stops = (own[name].to_numpy() for name in ("text_parts", "text_stops", "part_links", "part_stops"))
        order = np.argsort(weights.column("place").to_numpy())
        sums = []
        for column in ("best", "count"):
            values = weights.column(column).to_numpy()[order].astype(np.int64)
            sums.append(pa.array(_sums(_sums(values[part_links], part_stops)[text_parts], text_stops)))
        return pa.table([own["ids"], *(own[name] for name in names[1:5]), *sums, own["groups_sha256"]], names=names)

    # One block at a time is in memory.
    schema = f"`{id}` {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return blocks.drop("pairs", "times").groupBy("block").cogroup(weights.groupBy("weighed_block")).applyInArrow(weighed, schema)
