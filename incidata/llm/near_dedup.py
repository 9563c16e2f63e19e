"""Near duplicates: SuperMinHash signatures, banding, verification, union-find.

Every text becomes a set of hashed word shingles.  SuperMinHash gives each
element one place of a random permutation after another; since later places
draw higher ranks, a signature is final once all its slots are taken, after a
step or two for most texts.  Bands of slots propose clusters, whose links are
then confirmed on the full shingle sets.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidata.llm.components import components
from incidata.llm.tables import stored
from incidata.llm.words import mix, slices, word_hashes

#: Slots of a band.
BAND_ROWS = 8
#: Chance that no band joins two texts whose similarity is just the threshold.
MISSED = 1e-6
#: Permutations are kept whole once they have this many places in all; until
#: then the few draws so far tell what stands where.
WHOLE_PLACES = 8_000_000
#: Text bytes that are shingled at a time.
SLICE_BYTES = 1_000_000
#: Shingles, and sets of them, that one task compares with each other.
BLOCK_SHINGLES = 1_000_000
BLOCK_SETS = 4_000

#: Distinct odd-looking increments that keep hashes of different purposes apart.
_STEPS = np.arange(1 << 12, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def bands_for(threshold: float, rows: int = BAND_ROWS, missed: float = MISSED) -> int:
    return math.ceil(math.log(missed) / math.log(1 - threshold**rows))


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of `words` words; a shorter text is one run."""
    hashes, owners = word_hashes(texts)
    counts = np.bincount(owners, minlength=len(texts))
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    runs = np.zeros(len(hashes), np.uint64)
    for i in range(words):
        runs = mix(runs + _STEPS[1]) + padded[i:i + len(hashes)]
    sets = []
    for end, count in zip(np.cumsum(counts), counts):
        start = end - count
        if count >= words:
            sets.append(np.unique(runs[start:end - words + 1]))
        elif count:
            short = np.array([count], np.uint64)
            for word in hashes[start:end]:
                short = mix(short + _STEPS[1]) + word
            sets.append(short)
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def superminhash(elements: np.ndarray, owners: np.ndarray, texts: int, slots: int) -> np.ndarray:
    """Signatures (texts x slots) of sets given as flat element hashes with their owners."""
    signature = np.full(texts * slots, _EMPTY)
    drawn: list[np.ndarray] = []
    places = None
    for step in range(slots):
        if not len(elements):
            break
        random = mix(elements + _STEPS[step + 1])
        pick = step + ((random & np.uint64(0xFFFFFFFF)) * np.uint64(slots - step) >> np.uint64(32)).astype(np.int16)
        if places is None and step and len(elements) * slots <= WHOLE_PLACES:
            places = np.tile(np.arange(slots, dtype=np.int16), (len(elements), 1))
            rows = np.arange(len(elements))
            for i, earlier in enumerate(drawn):
                places[rows, earlier], places[rows, i] = places[rows, i], places[rows, earlier].copy()
        if places is None:
            slot = pick
            for i in range(step - 1, -1, -1):
                slot = np.where(drawn[i] == slot, np.int16(i), slot)
            drawn.append(pick)
        else:
            rows = np.arange(len(elements))
            slot = places[rows, pick]
            places[rows, pick] = places[:, step]
        np.minimum.at(signature, owners * slots + slot, np.uint64(step << 32) | (random >> np.uint64(32)))
        active = (signature.reshape(texts, slots) == _EMPTY).any(axis=1)[owners]
        if not active.all():
            elements, owners = elements[active], owners[active]
            drawn = [d[active] for d in drawn]
            places = places if places is None else places[active]
    return signature.reshape(texts, slots)


def band_keys(signature: np.ndarray, rows: int = BAND_ROWS) -> np.ndarray:
    """One 64-bit key per band of `rows` slots."""
    texts, slots = signature.shape
    bands = signature.reshape(texts, slots // rows, rows)
    keys = np.broadcast_to(np.arange(slots // rows, dtype=np.uint64), bands.shape[:2]).copy()
    for i in range(rows):
        keys = mix(keys + _STEPS[1]) + bands[:, :, i]
    return mix(keys)


def sketches(docs: DataFrame, words: int, bands: int) -> DataFrame:
    """(_id, n_shingles, set_key, bands) of docs (_id, _text); equal sets have equal keys."""

    def sketch(batches):
        for batch in batches:
            texts = batch.column(1)
            for start, stop in slices(texts, SLICE_BYTES):
                sets = shingle_sets(texts.slice(start, stop - start), words)
                sizes = np.array([len(s) for s in sets])
                flat, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
                keys = band_keys(superminhash(flat, owners, len(sets), bands * BAND_ROWS)).view(np.int64)
                sums = np.zeros((2, len(flat) + 1), np.uint64)
                for i in range(2):
                    np.cumsum(mix(flat ^ _STEPS[i + 1]), out=sums[i, 1:])
                ends = np.cumsum(sizes)
                totals = np.ascontiguousarray((sums[:, ends] - sums[:, ends - sizes]).T)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, stop - start),
                        pa.array(sizes, pa.int64()),
                        pa.array([t.tobytes() for t in totals], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * bands, pa.int32()), pa.array(keys.ravel())),
                    ],
                    names=["_id", "n_shingles", "set_key", "bands"])

    return docs.mapInArrow(sketch, f"_id {docs.schema['_id'].dataType.simpleString()}, n_shingles long, set_key binary, bands array<long>")


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all pairs of sets, summed over blocks of the elements that several hold."""
    n = len(sets)
    if n == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    owners = np.repeat(np.arange(n), [len(s) for s in sets])
    _, element, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(uses > 1) - 1
    several = uses[element] > 1
    owners, columns = owners[several], column[element[several]]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    width = max(256, 16_000_000 // n)
    counts = np.zeros((n, n), np.float32)
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        part = slice(*np.searchsorted(columns, [first, first + width]))
        held = np.zeros((n, min(width, int(columns[-1]) + 1 - first)), np.float32)
        held[owners[part], columns[part] - first] = 1
        counts += held @ held.T
    return counts


def linked_to(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set that links lead to, by union-find over all pairs similar enough."""
    sizes = np.array([len(s) for s in sets])
    shared = shared_counts(sets)
    near = np.empty(shared.shape, bool)
    for i, both in enumerate(shared):
        both = both.astype(np.int64)
        near[i] = 100 * both >= percent * (sizes[i] + sizes - both)
    root = np.full(len(sets), -1)
    for i in range(len(sets)):
        if root[i] < 0:
            reached = frontier = near[i] & (root < 0)
            reached[i] = True
            while frontier.any():
                frontier = near[frontier].any(axis=0) & ~reached
                reached = reached | frontier
            root[reached] = i
    return root


def links_within(docs: DataFrame, dealt: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between documents of one cluster in one part, confirmed on their full shingle sets.

    `dealt` holds _id, cluster and _part; a document may be in several parts.
    """

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, cluster in part.groupby("cluster", sort=False):
            ids, texts = cluster["_id"].to_numpy(), pa.array(cluster["_text"], pa.large_string())
            sets = [s for start, stop in slices(texts) for s in shingle_sets(texts.slice(start, stop - start), words)]
            root = linked_to(sets, percent)
            linked = root != np.arange(len(root))
            links.append(pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]}))
        return pd.concat(links)

    kind = docs.schema["_id"].dataType.simpleString()
    return docs.join(dealt, "_id").groupBy("_part").applyInPandas(compare, f"a {kind}, b {kind}")


def blocks_for(shingles: Column, sets: Column, share: float = 1.0) -> Column:
    """Blocks of which each holds that share of what a task compares."""
    return F.ceil(F.greatest(shingles / (BLOCK_SHINGLES * share), sets / (BLOCK_SETS * share))).cast("int")


def confirmed_components(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, component) of the links between members of a cluster, as `components` returns them.

    `members` holds _id, cluster (its smallest id) and n_shingles.  Small
    clusters share tasks.  A large one is dealt into blocks that all hold its
    first document as well, so a family of near copies comes together through
    that document in one pass, however large it is.  Where a cluster stays in
    several components, all but the largest are then compared with everything.
    """
    shingles, sets = F.sum("n_shingles").alias("_shingles"), F.count("*").alias("_sets")
    totals = members.groupBy("cluster").agg(shingles, sets).withColumn("_blocks", blocks_for(F.col("_shingles"), F.col("_sets")))
    totals = stored(totals.drop("_sets"), "cluster-sizes")
    tasks = F.lit((totals.agg(F.sum("_shingles")).first()[0] or 0) // BLOCK_SHINGLES + 1)
    name, hashed = F.col("cluster").cast("string"), F.xxhash64("_id")
    part = lambda task, block: F.struct(task.alias("task"), block.alias("block"))
    parts = (
        F.when(F.col("_blocks") == 1, F.array(part(F.pmod(F.xxhash64("cluster"), tasks).cast("string"), F.lit(-1))))
        .when(F.col("_id") == F.col("cluster"), F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda block: part(name, block)))
        .otherwise(F.array(part(name, F.pmod(hashed, F.col("_blocks")).cast("int"))))
    )
    dealt = members.join(totals, "cluster").select("_id", "cluster", F.explode(parts).alias("_part"))
    links = stored(links_within(docs, dealt, words, percent), "links-in-blocks")
    found = components(links)

    large = members.join(totals.where("_blocks > 1"), "cluster").join(found.withColumnRenamed("node", "_id"), "_id", "left")
    large = stored(large.select("_id", "cluster", "n_shingles", F.coalesce("component", "_id").alias("component")), "large-clusters")
    main = F.max(F.struct("_sets", "_shingles", "component")).alias("_main")
    apart = large.groupBy("cluster", "component").agg(shingles, sets).groupBy("cluster").agg(
        main, F.sum("_shingles").alias("_shingles"), F.sum("_sets").alias("_sets")).where("_sets > _main._sets")
    apart = stored(
        apart.select(
            "cluster", F.col("_main.component").alias("_largest"),
            blocks_for(F.col("_main._shingles"), F.col("_main._sets"), 0.5).alias("_inner"),
            blocks_for(F.col("_shingles") - F.col("_main._shingles"), F.col("_sets") - F.col("_main._sets"), 0.5).alias("_outer")),
        "clusters-apart",
    )
    if apart.isEmpty():
        return found
    # Blocks from 0 hold the smaller components, those from _outer the largest one.
    inside = F.col("component") == F.col("_largest")
    own = F.when(inside, F.col("_outer") + F.pmod(hashed, F.col("_inner"))).otherwise(F.pmod(hashed, F.col("_outer"))).cast("int")
    last = F.when(inside, F.col("_outer") - 1).otherwise(F.col("_outer") + F.col("_inner") - 1)
    pairs = F.transform(
        F.filter(F.sequence(F.lit(0), last), lambda other: other != F.col("_own")),
        lambda other: F.struct(name.alias("task"), F.least("_own", other).alias("low"), F.greatest("_own", other).alias("high")))
    dealt = large.join(apart, "cluster").withColumn("_own", own).select("_id", "cluster", F.explode(pairs).alias("_part"))
    return components(links.union(links_within(docs, dealt, words, percent)))


def near_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: id, n_shingles, component_id, kept.

    Texts are lower-cased (A-Z) and split at ASCII white space.  Documents are
    linked when their sets of `words`-word shingles have a Jaccard similarity
    of `percent` or more; `component_id` is the smallest id that links lead to,
    and that document is kept.  A text of fewer words is one shingle; one
    without words, or null, is linked with nothing.  Ids must be unique and
    not null.  An empty table gives an empty result.
    """
    docs = docs.select(F.col(id).alias("_id"), F.col(text).alias("_text"))
    rows = stored(sketches(docs, words, bands_for(percent / 100)), "sketches")
    sets = stored(
        rows.where("n_shingles > 0").groupBy("set_key").agg(
            F.min("_id").alias("_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")),
        "shingle-sets",
    )
    banded = sets.select("_id", F.explode("bands").alias("band"))
    heads = stored(banded.groupBy("band").agg(F.min("_id").alias("head"), F.count("*").alias("_sets")).where("_sets > 1").drop("_sets"), "band-heads")
    clusters = components(banded.join(heads, "band").select(F.col("_id").alias("a"), F.col("head").alias("b")))
    members = clusters.select("node", "component").union(clusters.select("component", "component").distinct()).toDF("_id", "cluster")
    members = stored(members.join(sets.select("_id", "n_shingles"), "_id"), "cluster-members")
    found = confirmed_components(docs, members, words, percent).withColumnRenamed("node", "_id")
    labels = stored(
        sets.join(found, "_id", "left").where("copies > 1 OR component IS NOT NULL").select("set_key", F.coalesce("component", "_id").alias("component")),
        "set-components",
    )
    component = F.coalesce("component", "_id")
    return rows.join(labels, "set_key", "left").select(
        F.col("_id").alias(id), "n_shingles", component.alias("component_id"), (component == F.col("_id")).alias("kept"))


def drop_near_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one of each group of near copies, all their columns with them.

    The smallest id stays.  Ids may be null or stand for several texts: such a
    row is told by a hash of id and text instead, and of equal rows one stays.
    """
    columns = docs.columns
    key_type = "long" if isinstance(docs.schema[id].dataType, T.IntegralType) else "string"
    shared = stored(docs.groupBy(F.col(id).alias("_shared")).agg(F.count("*").alias("_rows")).where("_rows > 1 OR _shared IS NULL"), "shared-ids")
    if shared.isEmpty():
        keyed = docs.withColumn("_key", F.col(id).cast(key_type))
    else:
        id_and_text = F.xxhash64(F.struct(F.col(id), F.sha2(F.coalesce(text, F.lit("")), 256)))
        key = F.when(F.col("_rows").isNull(), F.col(id).cast(key_type)).otherwise(id_and_text.cast(key_type))
        keyed = docs.join(shared, F.col(id).eqNullSafe(F.col("_shared")), "left").withColumn("_key", key)
        keyed = keyed.where("_rows IS NULL").union(keyed.where("_rows IS NOT NULL").dropDuplicates(["_key"]))
    dropped = near_groups(keyed, "_key", text, words, percent).where(~F.col("kept")).select("_key")
    return keyed.join(dropped, "_key", "left_anti").select(*[F.col(f"`{c}`") for c in columns])
