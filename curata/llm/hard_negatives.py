"""Hard negatives for contrastive training, mined with Fagin's threshold algorithm.

An anchor's positives are the rows of its own label with the highest inner products.  Its hard
negatives are rows of other labels that score almost as high as a positive: those in a window below
the positive's score.

Rows are dealt out to shards of bounded size.  A shard keeps, for each dimension, its rows sorted by
their value there.  An anchor reads all these lists from the end that its own sign in the dimension
favours, and scores every row it meets.  The values last read bound the score of all rows not yet
met; the search ends once that bound is strictly below the worst score still wanted in each window,
so that ties are complete.  The best finds of all shards are merged.  Scores are integer products,
so they are the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vector components in a shard, about.
SHARD_VALUES = 1 << 19
#: Rows read from each list at first, and how many times as deep each further look goes.
FIRST_DEPTH, DEEPER = 16, 4

_ENDLESS = np.iinfo(np.int64).max
_FOUND = "anchor_id long, wanted int, vec_id long, score long"


class SortedLists:
    """One shard's rows, and for each dimension their order by value."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.order = np.argsort(self.vectors, axis=0)
        self.values = np.take_along_axis(self.vectors, self.order, axis=0)

    def best(
        self, anchor_id: int, label: int, anchor: np.ndarray, same_label: bool, low: np.ndarray, high: np.ndarray, count: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores from ``low`` to ``high``, the ids and scores of the ``count``
        best rows in it, best first and ties by id; the rows have the anchor's label or another."""
        n, up, down = len(self.ids), np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        fits = ((self.labels == label) == same_label) & (self.ids != anchor_id)
        met, all_scores, least = np.zeros(n, dtype=bool), np.zeros(n, np.int64), low.min()
        depth = min(n, FIRST_DEPTH)
        while True:
            before = met.copy()
            if depth == n:  # also for a zero anchor, which reads no list
                met[:] = True
            else:
                met[self.order[n - depth :, up]] = True
                met[self.order[:depth, down]] = True
            new = np.flatnonzero(met & ~before & fits)
            all_scores[new] = self.vectors[new] @ anchor
            rows = np.flatnonzero(met & fits & (all_scores >= least))
            ranked = np.argsort(-all_scores[rows], kind="stable")  # ids ascend, so ties go to the smaller
            rows, scores = rows[ranked], all_scores[rows[ranked]]
            first = np.searchsorted(-scores, -high, side="left")
            stop = np.searchsorted(-scores, -low, side="right")
            if met.all():
                break
            bound = self.values[n - depth, up] @ anchor[up] + self.values[depth - 1, down] @ anchor[down]
            last = first + count - 1
            worst = np.where(last < stop, scores[np.minimum(last, len(scores) - 1)] if len(scores) else low, low)
            if (bound < worst).all():
                break
            depth = min(n, depth * DEEPER)
        return [(self.ids[rows[a:b]], scores[a:b]) for a, b in zip(first, np.minimum(stop, first + count), strict=True)]


def scaled(vector: Column, scale: int) -> Column:
    """The vector's components times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def _complete(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _search(rows: DataFrame, asked: DataFrame, shards: int, same_label: bool, count: int) -> DataFrame:
    """The best rows in each window of each anchor: anchor_id, the number of the window, vec_id and
    score.  ``asked`` has the anchors, with their windows in the arrays low and high."""
    none = F.lit(None).cast("array<long>")
    held = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"), "*", none.alias("low"), none.alias("high"))
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    both = held.unionByName(asked.select(every.alias("shard"), F.lit(True).alias("asks"), "*"))
    both = both.withColumn("dims", F.size("vector")).repartitionById(shards, "shard").sortWithinPartitions("shard", "dims", "asks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, parts, lists = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            marks = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("shard", "dims", "asks")])
            edges = [0, *(np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1).tolist(), batch.num_rows]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                shard, dims, asks = marks[a].tolist()
                if key != (shard, dims):
                    key, parts, lists = (shard, dims), [], None
                ids, labels = (batch.column(c)[a:b].to_numpy() for c in ("vec_id", "label"))
                vectors = batch.column("vector")[a:b].flatten().to_numpy().reshape(-1, dims)
                if not asks:
                    parts.append((ids, labels, vectors))
                    continue
                if not parts:
                    continue
                lists = lists or SortedLists(*(np.concatenate(x) for x in zip(*parts, strict=True)))
                out = []
                for i, anchor_id in enumerate(ids.tolist()):
                    low, high = (np.array(batch.column(c)[a + i].as_py(), dtype=np.int64) for c in ("low", "high"))
                    found = lists.best(anchor_id, labels[i], vectors[i], same_label, low, high, count)
                    out += [(np.full(len(x), anchor_id), np.full(len(x), w, np.int32), x, s) for w, (x, s) in enumerate(found)]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["anchor_id", "wanted", "vec_id", "score"])

    order = Window.partitionBy("anchor_id", "wanted").orderBy(F.desc("score"), "vec_id")
    return both.mapInArrow(search, _FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the ``negatives``
    best rows of other labels that score at least ``least_percent`` of the positive's score and no
    more than it: anchor_id, positive_id, rank from 1, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, embedding and label (an integer).  Scores are inner products of the
    components times ``scale``, rounded down; higher ones come first, equal ones by the smaller
    vec_id.  A score below zero has no such window, so that positive has no negatives.  Rows with a
    null id, label, vector or component, an empty vector or a component that is not finite take no
    part, and vectors are compared only with others of their length.  Rows repeated under one vec_id
    count once, as the smallest of them.  Other columns are ignored; an empty table gives no rows.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & _complete(F.col("embedding"))
    one = F.min(F.struct(F.col("label").cast("long").alias("label"), scaled(F.col("embedding"), scale).alias("vector"), is_anchor.alias("anchors")))
    rows = vectors.where(usable).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(one.alias("row")).select("vec_id", "row.*")
    values = vectors.where(usable).agg(F.sum(F.size("embedding"))).first()[0] or 0
    shards = -(-values // SHARD_VALUES) or 1
    anchors, rows = rows.where("anchors").drop("anchors"), rows.drop("anchors")

    anything = (F.array(F.lit(x).cast("long")).alias(c) for c, x in (("low", -_ENDLESS), ("high", _ENDLESS)))
    best = _search(rows, anchors.select("*", *anything), shards, same_label=True, count=positives)
    # 100 * score >= least_percent * positive, in whole numbers.
    low = F.expr(f"-((-{least_percent} * score - pmod(-{least_percent} * score, 100L)) div 100)")
    windows = best.where("score >= 0").groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", F.col("vec_id").alias("positive_id"), F.col("score").alias("high"), low.alias("low")))).alias("windows")
    )
    windows = windows.select(F.col("anchor_id").alias("vec_id"), "windows")
    asked = anchors.join(windows, "vec_id").select("vec_id", "label", "vector", "windows.low", "windows.high")
    found = _search(rows, asked, shards, same_label=False, count=negatives)
    named = found.join(windows.withColumnRenamed("vec_id", "anchor_id"), "anchor_id").withColumn("positive", F.get("windows", F.col("wanted")))
    return named.select(
        "anchor_id", "positive.positive_id", "rank", F.col("vec_id").alias("negative_id"),
        F.col("positive.high").alias("positive_score"), F.col("score").alias("negative_score"),
    )
