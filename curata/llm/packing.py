"""Packing token pieces into sequences of fixed length, with as few sequences as possible.

Only the lengths matter for a packing, and there are at most ``capacity`` different ones.  So
Spark counts the pieces of each length, the plan is made from those counts, and Spark then gives
each piece its place.  The plan first fixes sets that dominate all alternatives (Martello and
Toth): a piece that nothing fits beside, a pair that fills a sequence exactly, and a piece with
its largest partner where only one more fits.  Best fit in descending order packs the rest.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curata.llm.encoding import BYTES_TO_ENCODE, text_encoder
from curata.llm.words import parts
from curata.session import fresh_dir

#: Parts in which the pieces of one length are numbered, so that a common length needs no single task.
NUMBERING_PARTS = 64

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACED = f"{_PIECE}, sequence_id long, offset long"

#: A way to fill a sequence, as lengths in order, and how many sequences are filled so.
Pattern = tuple[tuple[int, ...], int]


def fix_dominating_sets(counts: dict[int, int], capacity: int) -> tuple[list[Pattern], dict[int, int]]:
    """Sets that some best packing holds, and the counts of what they leave."""
    left, fixed, changed = np.zeros(capacity + 1, dtype=np.int64), [], True
    for n, c in counts.items():
        left[n] = c
    while changed:
        changed = False
        for n in np.flatnonzero(left)[::-1].tolist():
            gap = capacity - n
            while left[n]:
                left[n] -= 1
                beside = np.flatnonzero(left[: gap + 1])
                least = beside[:1].repeat(2) if len(beside) and left[beside[0]] > 1 else beside[:2]
                left[n] += 1
                if not len(beside):
                    pattern, copies = (n,), int(left[n])
                elif beside[-1] == gap or len(least) < 2 or least.sum() > gap:
                    other = int(beside[-1])
                    pattern, copies = (n, other), int(left[n] // 2 if other == n else min(left[n], left[other]))
                else:
                    break
                fixed.append((pattern, copies))
                np.subtract.at(left, list(pattern), copies)
                changed = True
    return fixed, {n: int(left[n]) for n in np.flatnonzero(left).tolist()}


def best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Best fit in descending order: each piece goes where it leaves the least room.  Sequences
    that are filled alike are handled together."""
    open_: dict[int, list[list]] = defaultdict(list)
    for n in sorted(counts, reverse=True):
        todo = counts[n]
        while todo:
            gap = min((g for g in open_ if g >= n), default=None)
            if gap is None:
                open_[capacity].append([(), todo])
                gap = capacity
            pattern, copies = open_[gap].pop()
            if not open_[gap]:
                del open_[gap]
            each = min(gap // n, todo)
            used = min(copies, todo // each)
            if used < copies:
                open_[gap].append([pattern, copies - used])
            open_[gap - each * n].append([pattern + (n,) * each, used])
            todo -= used * each
    return [(pattern, copies) for group in open_.values() for pattern, copies in group if pattern]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that place every piece; ``counts`` holds the number of pieces by length."""
    fixed, left = fix_dominating_sets(counts, capacity)
    return fixed + best_fit(left, capacity)


def cut_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int) -> DataFrame:
    """The pieces of ``docs`` (doc_id, text): whole documents with their end id, and only longer
    ones cut at multiples of ``capacity``.  A null text counts as empty."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_json)
        for part in parts(batches, "text", BYTES_TO_ENCODE):
            rows = []
            for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist()), strict=True):
                ids = np.append(ids.astype("<u4"), np.uint32(end_id)).astype("<u4")
                for k, start in enumerate(range(0, len(ids), capacity)):
                    piece = ids[start : start + capacity]
                    rows.append((doc_id, k, start, len(piece), zlib.crc32(piece.tobytes())))
            columns = zip(*rows, strict=True)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, _PIECE)


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Pack every document: one row per piece with its sequence and its place there.

    Sequences have no gaps between pieces.  Repeated rows are packed as often as they occur, rows
    without a doc_id too; other columns are ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "pieces")
    cut_pieces(docs, tokenizer_json, end_id, capacity).write.parquet(path)
    parted = spark.read.parquet(path).withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(NUMBERING_PARTS)).cast("int"))
    sizes = parted.groupBy("length", "part").count().collect()  # at most capacity * NUMBERING_PARTS rows
    in_part = np.zeros((capacity + 1, NUMBERING_PARTS), dtype=np.int64)
    for r in sizes:
        in_part[r.length, r.part] = r["count"]
    before = np.cumsum(in_part, axis=1) - in_part
    totals = in_part.sum(axis=1)

    slots, first_sequence, taken = [], 0, Counter()
    for pattern, copies in plan_sequences({n: int(totals[n]) for n in np.flatnonzero(totals)}, capacity):
        offset = 0
        for n, each in Counter(pattern).items():
            slots.append((n, taken[n], each, offset, first_sequence))
            taken[n] += each * copies
            offset += n * each
        first_sequence += copies
    slots.sort()
    slot = np.array(slots, dtype=np.int64).reshape(-1, 5)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_of = {n: np.searchsorted(slot[:, 0], [n, n + 1]) for n in np.unique(slot[:, 0]).tolist()}
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = before[length, batch.column("part").to_numpy()] + batch.column("nth").to_numpy() - 1
            at = np.empty(len(length), dtype=np.int64)
            for n in np.unique(length).tolist():
                a, b = first_of[n]
                own = length == n
                at[own] = a + np.searchsorted(slot[a:b, 1], rank[own], side="right") - 1
            _, first, each, offset, sequence = slot[at].T
            copy, nth = np.divmod(rank - first, each)
            columns = [batch.column(i) for i in range(5)] + [pa.array(sequence + copy), pa.array(offset + nth * length)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    nth = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32"))
    return parted.withColumn("nth", nth.cast("long")).mapInArrow(place, _PLACED)
