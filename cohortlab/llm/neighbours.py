"""Nearest vectors by counting collisions of single projections.

Every vector is projected on fixed random directions, and each projection is
one sorted array. Around a query a window opens in every array; a vector that
lies in enough windows has collided often enough to be checked by its true
distance. All windows widen (virtual rehashing) until any vector nearer than
the k-th found so far would be expected to have collided. There is no bucket
to overflow, and no candidate is ever left out.

Vectors are dealt into blocks, each with its own arrays. A block's vectors
reach one task once; the queries stream past them, and each block returns its
nearest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.tables import Batches, map_batches

PROJECTIONS = 64
#: Windows that a vector must lie in to be checked.
COLLISIONS = 51
#: Half the final windows' width, in standard deviations of the projected
#: difference to the k-th nearest: a vector at that distance lies in a window
#: with a probability of 0.85, so in 54 of 64 on average.
REACH = 1.45
BLOCK_VECTORS = 50_000


def _directions(size: int) -> np.ndarray:
    """Random directions, orthogonal as far as the dimensions go."""
    draw = np.random.default_rng(11)
    turns = [np.linalg.qr(draw.standard_normal((size, size)))[0] for _ in range(-(-PROJECTIONS // size))]
    return np.concatenate(turns, axis=1)[:, :PROJECTIONS]


class SortedProjections:
    """The sorted arrays of one block of vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.directions = vectors, _directions(vectors.shape[1])
        places = vectors @ self.directions
        self.order = np.argsort(places, axis=0).T.copy()
        self.places = np.take_along_axis(places.T, self.order, axis=1)
        self.width = max(float(places.std(axis=0).mean()) / 4, 1e-300)

    def near(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Vectors that collide often enough with the query, and their
        distances; at least k of them, if there are as many."""
        n = len(self.vectors)
        counts, distance = np.zeros(n, dtype=np.int16), np.full(n, np.inf)
        centre = query @ self.directions
        low = np.array([np.searchsorted(p, c) for p, c in zip(self.places, centre)])
        high, width, needed = low.copy(), self.width, np.inf
        while True:
            for i, places in enumerate(self.places):
                a = np.searchsorted(places, centre[i] - width)
                b = np.searchsorted(places, centre[i] + width, side="right")
                counts[self.order[i, a:low[i]]] += 1
                counts[self.order[i, high[i]:b]] += 1
                low[i], high[i] = min(a, low[i]), max(b, high[i])
            found = np.flatnonzero(counts >= COLLISIONS)
            fresh = found[np.isinf(distance[found])]
            distance[fresh] = np.sqrt(((self.vectors[fresh] - query) ** 2).sum(axis=1))
            if len(found) >= k:
                needed = REACH * np.partition(distance[found], k - 1)[k - 1] / np.sqrt(len(query))
            if width >= needed or (high - low == n).all():
                return found, distance[found]
            width = needed if needed < np.inf else width * 1.3


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors with finite, non-null components that are not all zero."""
    return vectors.where(
        "vec_id IS NOT NULL AND embedding IS NOT NULL "
        "AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')) "
        "AND exists(embedding, x -> x != 0)").select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"))


def nearest(vectors: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """The k nearest other vectors of every query: query_id, rank from 1, vec_id
    and score, the Euclidean distance in double precision. Ties go to the
    smaller vec_id.

    is_query is an SQL condition on the vectors (vec_id, embedding). Vectors
    that are null, zero or hold a null or non-finite component take no part;
    only vectors of the same length are compared."""
    usable = _usable(vectors).withColumn("size", F.size("embedding"))
    blocks = usable.count() // BLOCK_VECTORS + 1
    own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    rows = (usable.select("size", own, F.lit(False).alias("asks"), "vec_id", "embedding")
            .unionByName(usable.where(is_query).select("size", every, F.lit(True).alias("asks"), "vec_id", "embedding")))

    def search(batches: Batches) -> Batches:
        block, held, index = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("size", "block", "asks")])
            starts = np.flatnonzero((np.diff(keys, axis=1, prepend=-1) != 0).any(axis=0)).tolist()
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                part, (size, number, asks) = batch.slice(start, end - start), keys[:, start].tolist()
                if (size, number) != block:
                    block, held, index = (size, number), [], None
                ids = part.column("vec_id").to_numpy()
                matrix = part.column("embedding").flatten().to_numpy().reshape(-1, size)
                if not asks:
                    held.append((ids, matrix))
                elif held:
                    if index is None:
                        known, index = (np.concatenate(column) for column in zip(*held))
                        index = SortedProjections(index)
                    yield _answers(ids, matrix, known, index, k)

    found = map_batches(rows.repartition("size", "block").sortWithinPartitions("size", "block", "asks"),
                        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _answers(queries: np.ndarray, vectors: np.ndarray, known: np.ndarray, index: SortedProjections,
             k: int) -> pa.RecordBatch:
    """Each query's k nearest vectors of a block, itself left out."""
    columns = [], [], []
    for query, vector in zip(queries, vectors):
        found, distance = index.near(vector, k + 1)
        other = known[found] != query
        found, distance = known[found[other]], distance[other]
        best = np.lexsort((found, distance))[:k]
        for column, values in zip(columns, (np.full(len(best), query), found[best], distance[best])):
            column.append(values)
    return pa.record_batch([np.concatenate(column) for column in columns], ["query_id", "vec_id", "score"])
