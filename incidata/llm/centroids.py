"""Centroid clustering of embeddings in whole numbers, with Orchard's search for the nearest centroid.

Every centroid keeps a list of the others, nearest first.  A vector starts at
some centroid and goes through that one's list; where it finds a closer
centroid, it goes on with that one's list.  Once the next centroid of the list
lies further than twice the vector's distance, none of the rest can be closer.
Sums of whole numbers do not depend on their order, so reruns agree exactly.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidata.llm.tables import stored

#: Whole steps that a component's unit is cut into.
STEPS = 256
#: Components beyond this many steps count as this many, so that every distance of up to 128 components fits 64 bits.
FURTHEST = 1 << 27
#: Vectors that search side by side.
TOGETHER = 20_000


@dataclass
class Neighbours:
    """Centroids with, per centroid, all centroids by distance and those squared distances."""

    centroids: np.ndarray
    order: np.ndarray
    squared: np.ndarray


def neighbours(centroids: np.ndarray) -> Neighbours:
    squared = ((centroids[:, None] - centroids[None]) ** 2).sum(axis=2)
    order = np.argsort(squared, axis=1, kind="stable")
    return Neighbours(centroids, order, np.take_along_axis(squared, order, axis=1))


def nearest(vectors: np.ndarray, known: Neighbours) -> tuple[np.ndarray, np.ndarray]:
    """(centroid, squared distance) of every vector; of equally near centroids the smallest number wins.

    All vectors take a step at a time: each looks at one entry of its list.
    """
    n, k = len(vectors), len(known.centroids)
    best = np.zeros(n, np.int64)
    distance = ((vectors - known.centroids[0]) ** 2).sum(axis=1)
    place = np.zeros(n, np.int64)
    visited = np.zeros((n, k), bool)
    visited[:, 0] = True
    active = np.arange(n)
    while len(active):
        active = active[place[active] < k]
        # Strictly beyond twice the distance: an equally near centroid may lie at just that distance.
        active = active[known.squared[best[active], place[active]] <= 4 * distance[active]]
        other = known.order[best[active], place[active]]
        place[active] += 1
        fresh = ~visited[active, other]
        row, other = active[fresh], other[fresh]
        visited[row, other] = True
        found = ((vectors[row] - known.centroids[other]) ** 2).sum(axis=1)
        closer = (found < distance[row]) | ((found == distance[row]) & (other < best[row]))
        row, other = row[closer], other[closer]
        best[row], distance[row], place[row] = other, found[closer], 0
    return best, distance


def _arrays(batches, at: int):
    """(ids, vectors) of every slice of the batches; the vectors as a matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, TOGETHER):
            part = batch.slice(start, TOGETHER)
            vectors = part.column(at)
            yield part.column(0), vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(vectors), -1)


def in_steps(vectors: DataFrame, components: int, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(id, steps): the vectors with just `components` finite components, as whole steps; all others are left out."""
    x = F.col(vector)
    whole = F.transform(x, lambda v: F.greatest(F.lit(-FURTHEST), F.least(F.lit(FURTHEST), F.floor(v.cast("double") * STEPS))).cast("int"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return vectors.where(F.coalesce((F.size(x) == components) & finite, F.lit(False))).select(F.col(id).alias("id"), whole.alias("steps"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The vectors of the `k` smallest hashes of seed and id, in that order: a draw that does not depend on partitions."""
    chosen = vectors.select(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).alias("hash"), "steps")
    return np.array([row["steps"] for row in chosen.orderBy(F.asc_nulls_last("hash"), "steps").limit(k).collect()], np.int64)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid moved to the floored mean of the vectors nearest to it; one without vectors stays.

    Each task adds up its own vectors, so at most one row per centroid leaves it.
    """
    known = neighbours(centroids)

    def totals(batches):
        count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for _, part in _arrays(batches, 0):
            cluster, _ = nearest(part, known)
            order = np.argsort(cluster, kind="stable")
            present, starts = np.unique(cluster[order], return_index=True)
            if len(present):
                total[present] += np.add.reduceat(part[order], starts, axis=0)
                count[present] += np.diff(np.append(starts, len(order)))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))], names=["cluster", "n", "total"])

    parts = vectors.select("steps").mapInArrow(totals, "cluster long, n long, total array<long>")
    sums = parts.select("cluster", "n", F.posexplode("total").alias("component", "total")).groupBy("cluster", "component").agg(
        F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    centroids = centroids.copy()
    for row in sums.collect():
        centroids[row["cluster"], row["component"]] = int(row["total"]) // row["n"]
    return centroids


def fit(vectors: DataFrame, k: int, rounds: int, seed: int) -> np.ndarray:
    """Centroids of `vectors` (id, steps) after `rounds` rounds of assignment and moving."""
    centroids = first_centroids(vectors, k, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(vectors, centroids)
    return centroids


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(id, cluster, distance): the nearest centroid of every vector and the squared distance in steps."""
    known = neighbours(centroids) if len(centroids) else None

    def assign(batches):
        for ids, part in _arrays(batches, 1):
            cluster, distance = nearest(part, known)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], names=["id", "cluster", "distance"])

    return vectors.select("id", "steps").mapInArrow(assign, f"id {vectors.schema['id'].dataType.simpleString()}, cluster int, distance long")


def clusters(vectors: DataFrame, k: int = 40, components: int = 64, rounds: int = 5, seed: int = 2, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Cluster `vectors` around `k` centroids.

    Returns (id, cluster, distance, cluster_inertia, inertia, centroid), one
    row per usable vector: in steps, its squared distance, the sums of those
    over its cluster and over all (null beyond 64 bits), and its centroid.
    Vectors that are null, of another length or with a component that is null
    or not finite are left out.  Repeated ids are separate vectors.  With fewer
    than `k` vectors each is a centroid; without any the result is empty.
    """
    steps = stored(in_steps(vectors, components, id, vector), "vector-steps")
    centroids = fit(steps, k, rounds, seed)
    found = stored(assigned(steps, centroids), "vector-clusters")
    sums = found.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    places = F.array(*[F.array(*map(F.lit, map(int, row))) for row in centroids]) if len(centroids) else F.lit(None).cast("array<array<int>>")
    # One row per centroid is broadcast.
    sums = sums.select("cluster", "cluster_inertia", F.get(places, F.col("cluster")).cast("array<long>").alias("centroid"))
    return found.join(F.broadcast(sums), "cluster").select(
        F.col("id").alias(id), "cluster", "distance", "cluster_inertia",
        found.agg(F.try_sum("distance")).scalar().alias("inertia"), "centroid")
