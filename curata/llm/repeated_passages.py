"""Removing passages that occur more than once, with a distributed suffix sort.

A passage is a string of ``length`` bytes.  Each one has an anchor: the stretch of a third of its
length with the least hash.  Copies of a passage have the same anchor at the same place, so only
suffixes that begin at anchors need sorting, about one in seventy, and of those only the ones
whose anchor occurs again.  Sampled splitters deal the suffixes out by their leading bytes; equal
beginnings never cross a boundary.  Each task sorts its suffixes and compares, among those that
begin alike, all passages around them.

Suffixes with a very common anchor would all meet in one task.  The passages around those are
counted by their hashes instead, so that no task holds more than a bounded group.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm.words import ByteHashes, parts, text_bytes
from curata.session import fresh_dir

PASSAGE_BYTES = 200
#: Bits of the filter for anchors that occur more than once.
FILTER_BITS = 1 << 26
#: Ranges of suffixes for each partition of a shuffle.
RANGES_A_PARTITION = 4
#: Bytes of text around suffixes that are compared at a time; those that begin alike stay together.
COMPARED_BYTES = 1 << 20
#: The most suffixes with one anchor that are sorted and compared in one task.
MOST_ALIKE = 1 << 14
#: Occurrences from which a passage is marked where it is read, not by a join, and the most such
#: passages.  Any other passage is then a small share of what is joined.
COMMON = 1 << 12
MOST_COMMON = 1 << 20

_STRETCH = "document long, start long, stop long"
_SUFFIX = "range int, suffix binary, before binary, passages int, document long, start long"


def _anchors(data: np.ndarray, places: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Hash and place of each anchor, and the first and last start of the passages it stands for."""
    stretch = length // 3
    starts = np.arange(max(0, len(data) - stretch + 1))
    hashes = ByteHashes(data).of(starts, starts + stretch)
    # Of equal hashes the first counts, which is the same one in every copy.
    least = hashes >> np.uint64(30) << np.uint64(30) | starts.astype(np.uint64)
    window, size = length - stretch + 1, 1
    while 2 * size <= window:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < window:
        least = np.minimum(least[: size - window], least[window - size :])
    # Passages end where their text does.
    ends = np.repeat(places[1:], np.diff(places))[: len(least)]
    inside = np.flatnonzero(np.arange(len(least)) + length <= ends)
    at = (least[inside] & np.uint64((1 << 30) - 1)).astype(np.int64)
    new = np.ones(len(at), dtype=bool)
    new[1:] = (at[1:] != at[:-1]) | (inside[1:] != inside[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    return hashes[at[first]], at[first], inside[first], inside[last[: len(first)]]


def _repeated_anchors(docs: DataFrame, length: int) -> DataFrame:
    """Anchors that occur more than once: hash and leading bytes as a number."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, "text"):
            data, places = text_bytes(part.column("text"))
            if len(data) < length:
                continue
            hashes, at, _, _ = _anchors(data, places, length)
            lead = np.zeros(len(at), dtype=np.uint64)
            for i in range(7):
                lead = lead << np.uint64(8) | data[at + i]
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(lead.astype(np.int64))], ["anchor", "lead"])

    found = docs.select("text").mapInArrow(find, "anchor long, lead long")
    return found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("lead").alias("lead")).where("n > 1")


def _mark_repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The stretches of documents that repeated passages cover, from sorted suffixes."""
    stretch = length // 3
    held: list[pa.RecordBatch] = []

    def compare(rows: pa.Table) -> pa.RecordBatch:
        before, suffix = (rows.column(c).combine_chunks().cast(pa.large_binary()) for c in ("before", "suffix"))
        text = pa.compute.binary_join_element_wise(before, suffix, pa.scalar(b"", pa.large_binary()))
        data = np.frombuffer(text.buffers()[2], np.uint8)
        offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
        count = rows.column("passages").to_numpy()
        row = np.repeat(np.arange(len(count), dtype=np.int32), count)
        first = np.cumsum(count) - count
        nth = (np.arange(len(row)) - np.repeat(first, count)).astype(np.int32)
        hashes = np.empty(len(row), dtype=np.uint64)
        # Many suffixes may begin alike, so their passages are hashed some at a time.
        for i in range(0, len(count), 1024):
            j = min(i + 1024, len(count)) - 1
            a, b = first[i], first[j] + count[j]
            at = offsets[row[a:b]] - offsets[i] + nth[a:b]
            hashes[a:b] = ByteHashes(data[offsets[i] : offsets[j + 1]]).of(at, at + length)
        order = np.argsort(hashes)
        same = hashes[order[1:]] == hashes[order[:-1]]
        again = np.zeros(len(row) + 2, dtype=bool)
        again[order[1:][same] + 1] = again[order[:-1][same] + 1] = True
        begins = again[1:-1] & (~again[:-2] | (nth == 0))
        ends = again[1:-1] & (~again[2:] | (np.append(nth[1:], 0) == 0))
        a, b = np.flatnonzero(begins), np.flatnonzero(ends)
        document, start = rows.column("document").to_numpy()[row[a]], rows.column("start").to_numpy()[row[a]]
        return pa.RecordBatch.from_arrays([pa.array(document), pa.array(start + nth[a]), pa.array(start + nth[b] + length)], ["document", "start", "stop"])

    size = 0
    for batch in batches:
        at = 0
        while at < batch.num_rows:
            if size >= COMPARED_BYTES:
                # Go on to the end of the suffixes that begin like the last one.
                lead = held[-1].column("suffix")[-1].as_py()[:stretch]
                keys = batch.column("suffix")
                stop = bisect.bisect_right(range(at, batch.num_rows), lead, key=lambda i: keys[i].as_py()[:stretch]) + at
                held.append(batch.slice(at, stop - at))
                if stop < batch.num_rows:
                    yield compare(pa.Table.from_batches(held))
                    held, size = [], 0
                at = stop
            else:
                held.append(batch.slice(at, 4096))
                at += held[-1].num_rows
                size += held[-1].num_rows * 2 * length
    if held:
        yield compare(pa.Table.from_batches(held))


def _numbers(df: DataFrame, column: str) -> np.ndarray:
    """The values of a column in order."""
    return np.sort(df.select(column).toArrow().column(0).to_numpy())


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.searchsorted(known, values).clip(max=len(known) - 1)] == values


def _filter_of(df: DataFrame, column: str) -> np.ndarray:
    """A filter of fixed size that holds all values of a column, and by chance some others."""
    slots = df.select((F.pmod(column, F.lit(FILTER_BITS)) + 1).alias("slot"))
    rows = slots.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect()
    held = np.zeros((FILTER_BITS // 32768 + 1, 4096), dtype=np.uint8)
    for row in rows:
        held[row.bucket] = np.frombuffer(row.bits, np.uint8)
    return held[1:].ravel()  # buckets of places from 1 on have numbers from 1 on


def _may_hold(held: np.ndarray, values: np.ndarray) -> np.ndarray:
    slot = values % FILTER_BITS
    return (held[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def _counted_spans(docs: DataFrame, anchors: np.ndarray, length: int, most_alike: int) -> DataFrame:
    """The stretches that repeated passages with one of these anchors cover, found by counting."""
    spark = docs.sparkSession

    def passages(part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Hash, document and start of each passage, in order."""
        data, places = text_bytes(part.column("text"))
        if len(data) < length:
            return (np.zeros(0, dtype=np.int64),) * 3
        hashes, _, first, last = _anchors(data, places, length)
        keep = _among(hashes.view(np.int64), anchors)
        first, count = first[keep], (last - first + 1)[keep]
        at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        text = np.searchsorted(places, at, side="right") - 1
        return ByteHashes(data).of(at, at + length).view(np.int64), part.column("document").to_numpy()[text], at - places[text]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, "text"):
            found = np.unique(passages(part)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([*map(pa.array, found)], ["passage", "n"])

    path = fresh_dir(spark, "repeated-passages")
    counted = docs.select("text", F.lit(0).cast("long").alias("document")).mapInArrow(count, "passage long, n long")
    counted.groupBy("passage").agg(F.sum("n").alias("n")).where("n > 1").write.parquet(path)
    again = spark.read.parquet(path)
    common = _numbers(again.where(F.col("n") > min(COMMON, most_alike)).orderBy(F.desc("n")).limit(MOST_COMMON), "passage")
    repeated = _filter_of(again, "passage")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, "text"):
            hashes, document, start = passages(part)
            keep = _among(hashes, common)
            document, start = document[keep], start[keep]
            new = np.ones(len(start) + 1, dtype=bool)
            new[1:-1] = (document[1:] != document[:-1]) | (start[1:] != start[:-1] + 1)
            a, b = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
            yield pa.RecordBatch.from_arrays([pa.array(document[a]), pa.array(start[a]), pa.array(start[b] + length)], ["document", "start", "stop"])

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, "text"):
            found = passages(part)
            keep = _may_hold(repeated, found[0]) & ~_among(found[0], common)
            yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in found], ["passage", "document", "start"])

    texts = docs.select("document", "text")
    joined = texts.mapInArrow(others, "passage long, document long, start long").join(again.select("passage"), "passage")
    return texts.mapInArrow(mark, _STRETCH).union(joined.select("document", "start", (F.col("start") + length).alias("stop")))


def repeated_spans(docs: DataFrame, length: int = PASSAGE_BYTES, most_alike: int = MOST_ALIKE) -> DataFrame:
    """Stretches of ``docs`` (document, text) that repeated passages cover: document, start, stop.
    Stretches of one document may overlap.  At most ``most_alike`` suffixes with the same anchor are
    held together."""
    spark = docs.sparkSession
    path = fresh_dir(spark, "repeated-anchors")
    _repeated_anchors(docs, length).write.parquet(path)
    anchors = spark.read.parquet(path)
    common = _numbers(anchors.where(F.col("n") > most_alike), "anchor")
    anchors = anchors.where(F.col("n") <= most_alike)
    repeated = _filter_of(anchors, "anchor")
    ranges = RANGES_A_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    splitters = anchors.agg(F.percentile_approx("lead", [i / ranges for i in range(1, ranges)], 10_000)).first()[0] or []
    splitters = np.array(splitters, dtype=np.int64)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, "text"):
            data, places = text_bytes(part.column("text"))
            if len(data) < length:
                continue
            hashes, at, first, last = _anchors(data, places, length)
            keep = _may_hold(repeated, hashes.view(np.int64)) & ~_among(hashes.view(np.int64), common)
            at, first, last = at[keep], first[keep], last[keep]
            lead = np.zeros(len(at), dtype=np.int64)
            for i in range(7):
                lead = lead << 8 | data[at + i]
            text = np.searchsorted(places, first, side="right") - 1
            whole = data.tobytes()
            columns = [
                pa.array(np.searchsorted(splitters, lead, side="right").astype(np.int32)),
                pa.array([whole[a:b] for a, b in zip(at.tolist(), (last + length).tolist(), strict=True)], pa.binary()),
                pa.array([whole[a:b] for a, b in zip(first.tolist(), at.tolist(), strict=True)], pa.binary()),
                pa.array((last - first + 1).astype(np.int32)),
                pa.array(part.column("document").to_numpy()[text]), pa.array(first - places[text]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["range", "suffix", "before", "passages", "document", "start"])

    dealt = docs.select("document", "text").mapInArrow(suffixes, _SUFFIX).repartition("range").sortWithinPartitions("suffix")
    spans = dealt.mapInArrow(lambda batches: _mark_repeats(batches, length), _STRETCH)
    return spans.union(_counted_spans(docs, common, length, most_alike)) if len(common) else spans


def remove_repeated_passages(docs: DataFrame, length: int = PASSAGE_BYTES, most_alike: int = MOST_ALIKE) -> DataFrame:
    """``docs`` (doc_id, text) without any byte of a ``length``-byte string that starts anywhere
    else too, in another document or the same.

    Returns doc_id, n_bytes, the removed ``spans`` of UTF-8 bytes, and ``kept``, the other bytes.
    Matches never cross documents, and all copies of a passage go.  Null and empty texts have no
    bytes; repeated rows are copies of each other.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("document", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(keyed, length, most_alike).groupBy("document").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, "text"):
            data, places = text_bytes(part.column("text"))
            removed, kept = [], []
            for a, b, found in zip(places[:-1].tolist(), places[1:].tolist(), part.column("spans").to_pylist(), strict=True):
                runs: list[dict] = []
                for span in sorted(found or [], key=lambda s: s["start"]):
                    if runs and span["start"] <= runs[-1]["stop"]:
                        runs[-1]["stop"] = max(runs[-1]["stop"], span["stop"])
                    else:
                        runs.append(span)
                edges = [0, *(x for r in runs for x in (r["start"], r["stop"])), b - a]
                own = data[a:b].tobytes()
                kept.append(b"".join(own[i:j] for i, j in zip(edges[::2], edges[1::2], strict=True)))
                removed.append(runs)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            columns = [part.column("doc_id"), pa.array(np.diff(places)), pa.array(removed, kind), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "spans", "kept"])

    together = keyed.join(spans, "document", "left").select("doc_id", "text", "spans")
    return together.mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary")
