"""Shards of near-equal size that keep equal texts together.

Texts are hashed into an ordered ring of atomic groups.  The largest groups
head one shard each, and the others fill the shards in order.  The lowest
level to which all shards must be filled is found by binary search, each
candidate checked by filling them greedily; the ring is cut there.  A group
above that level has a shard to itself and leaves the others equal.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidata.llm.tables import stored

#: Atomic groups on the ring.  Their sizes are all that reaches the driver.
GROUPS = 16_384
#: Parts in which the rows of one shard are numbered.
CELLS = 1_024
#: Bytes of a document besides its text.
OVERHEAD = 8


def greedy_cuts(sizes: np.ndarray, rooms: np.ndarray) -> np.ndarray | None:
    """First group of each shard when every shard takes all it has room for, or None if groups are left."""
    ends = np.cumsum(sizes)
    starts, at = [], 0
    for room in rooms:
        starts.append(at)
        done = ends[at - 1] if at else 0
        at = int(np.searchsorted(ends, done + room, side="right"))
        if at == len(sizes):
            return np.array(starts + [at] * (len(rooms) - len(starts)))
    return None


def minimax_cuts(sizes: np.ndarray, shards: int, held: np.ndarray | None = None) -> np.ndarray:
    """First group of each of `shards` contiguous shards, filled to a level as low as possible.

    `held` is what each shard holds already; one that holds more than the level takes no group.
    """
    held = np.zeros(shards, dtype=np.int64) if held is None else held
    if not len(sizes):
        return np.zeros(shards, dtype=int)
    low, high = 0, int(sizes.sum() + held.max())
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(sizes, np.maximum(middle - held, 0)) is None:
            low = middle + 1
        else:
            high = middle
    return greedy_cuts(sizes, np.maximum(low - held, 0))


def headed_cuts(sizes: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """(heads, starts): the largest groups, one for each shard, and the first of the other groups of each shard."""
    heads = np.argsort(-sizes, kind="stable")[:shards]
    held, others = np.zeros(shards, dtype=np.int64), sizes.copy()
    held[:len(heads)] = sizes[heads]
    others[heads] = 0
    return heads, minimax_cuts(others, shards, held)


def shard_documents(docs: DataFrame, shards: int, id: str = "doc_id", text: str = "text", groups: int = GROUPS) -> DataFrame:
    """One row per document: id, size, text_crc32, shard, slot.

    `size` is the text's UTF-8 length plus 8; a null text counts as empty.
    Equal texts share a shard, so a text that fills more than a shard's share
    makes that shard larger; the others stay near equal.  `slot` numbers the rows of a shard from 0
    without gaps.  Repeated rows get slots of their own; an empty table gives
    an empty result.
    """
    text = F.coalesce(F.col(text), F.lit(""))
    rows = stored(
        docs.select(
            F.col(id).alias("_id"),
            (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(groups)).cast("int").alias("_group"),
        ),
        "shard-sizes",
    )
    sizes = np.zeros(groups, dtype=np.int64)
    for group, size in rows.groupBy("_group").agg(F.sum("size")).collect():
        sizes[group] = size
    heads, starts = (F.array(*[F.lit(int(group)) for group in found]) for found in headed_cuts(sizes, shards))
    headed = F.array_position(heads, F.col("_group")).cast("int")
    shard = F.when(headed > 0, headed).otherwise(F.size(F.filter(starts, lambda start: start <= F.col("_group")))) - 1
    dealt = rows.withColumn("shard", shard).withColumn("_cell", F.pmod(F.xxhash64("_id", F.lit(1)), F.lit(CELLS)))
    earlier = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("shard", "_cell").agg(F.count("*").alias("_rows")).select(
        "shard", "_cell", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("shard", "_cell").orderBy("_id", "text_crc32", "size")
    return dealt.withColumn("_number", F.row_number().over(within)).join(offsets, ["shard", "_cell"]).select(
        F.col("_id").alias(id), "size", "text_crc32", "shard", (F.col("_offset") + F.col("_number") - 1).alias("slot"))
