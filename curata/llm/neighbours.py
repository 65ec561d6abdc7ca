"""Approximate nearest neighbours by cosine, with collision-counting hashing.

Vectors of length one are projected on random lines, and each line keeps them in sorted order.  A
query looks at the window around its own place on every line and widens all windows step by step,
which stands for hashing with wider buckets.  A vector that is in the windows of enough lines is
compared exactly.  The search ends once enough vectors were compared.

Rows are spread over shards of bounded size, each with its own lines; every query visits all
shards, and the best finds of the shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a shard, about.
SHARD_ROWS = 8192
LINES = 128
#: Share of the lines whose windows must hold a vector before it is compared.
COLLISIONS = 0.62
#: Half the width of the first windows, and how they widen.
FIRST_REACH, WIDEN = 0.8, 1.18
#: A search goes on until this share of a shard, and at least so many of it, were compared.
COMPARED_SHARE, COMPARED_LEAST = 0.12, 256

_FOUND = "query_id long, vec_id long, score double"


class Lines:
    """One shard's vectors in sorted order on random lines."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.norms = np.sqrt(np.square(self.vectors).sum(axis=1))
        self.lines = np.random.default_rng(11).standard_normal((vectors.shape[1], LINES))
        places = (self.vectors / self.norms[:, None]) @ self.lines
        self.order = np.argsort(places, axis=0).T.copy()
        self.places = np.take_along_axis(places.T, self.order, axis=1)

    def _near(self, at: np.ndarray) -> np.ndarray:
        """The vectors that collide often enough with a query at these places."""
        n = len(self.ids)
        wanted = min(n, max(COMPARED_LEAST, int(COMPARED_SHARE * n)))
        reach = FIRST_REACH
        while True:
            # What lies outside the windows is less, so that is counted.
            outside = []
            for order, places, x in zip(self.order, self.places, at, strict=True):
                low, high = np.searchsorted(places, (x - reach, x + reach))
                outside += [order[:low], order[high:]]
            missed = np.bincount(np.concatenate(outside), minlength=n)
            found = np.flatnonzero(missed <= LINES * (1 - COLLISIONS))
            if len(found) >= wanted:
                return found
            reach *= WIDEN

    def nearest(self, query_id: int, vector: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the best vectors found, other than the query's own row."""
        norm = np.sqrt(np.square(vector).sum())
        near = self._near(vector / norm @ self.lines)
        near = near[self.ids[near] != query_id]
        scores = (self.vectors[near] * vector).sum(axis=1) / (self.norms[near] * norm)
        best = np.argsort(-scores, kind="stable")[:count]  # ids ascend, so ties go to the smaller
        return self.ids[near[best]], scores[best]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: it is neither null nor zero, and all of it is finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 5) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) that ``is_query`` marks, the ``count`` rows
    with the largest cosine that are found: query_id, rank from 1, vec_id and score.

    Equal scores go to the smaller vec_id.  Rows without an id or a direction take no part, and
    vectors are compared only with others of their length.  Fewer rows than ``count`` are returned
    only where there are no more; an empty table gives none.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    rows = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.size("embedding").alias("dims"), is_query.alias("asks"))
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    held = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).withColumn("asks", F.lit(False))
    asked = rows.where("asks").withColumn("shard", F.explode(F.expr(f"sequence(0L, {shards - 1}L)")))
    both = held.unionByName(asked).repartition("dims", "shard").sortWithinPartitions("dims", "shard", "asks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, parts_, lines = None, [], None
        for batch in batches:
            marks = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("dims", "shard", "asks")])
            edges = [0, *(np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1).tolist(), batch.num_rows]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if a == b:
                    continue
                dims, shard, asks = marks[a].tolist()
                if key != (dims, shard):
                    key, parts_, lines = (dims, shard), [], None
                ids = batch.column("vec_id")[a:b].to_numpy()
                own = batch.column("embedding")[a:b].flatten().to_numpy().reshape(-1, dims)
                if not asks:
                    parts_.append((ids, own))
                    continue
                if not parts_:
                    continue
                lines = lines or Lines(*(np.concatenate(x) for x in zip(*parts_, strict=True)))
                found = [lines.nearest(i, v, count) for i, v in zip(ids.tolist(), own, strict=True)]
                columns = np.repeat(ids, [len(x) for x, _ in found]), *(np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = both.mapInArrow(search, _FOUND).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
