"""Near-duplicate documents: an exact similarity join of word shingles with adaptive prefixes.

The shingles of all documents are put in one order, rare ones first.  Two similar documents must
then share shingles near the front, so each document posts only a prefix of its shingles.  Where
the shingles there are common and candidates would be many, the prefix is lengthened by some more,
and a pair must share as many more before it is compared in full.

Of the documents that share a posted shingle each is first compared with only a few others.  That
links most large groups of copies.  Then all pairs that are still apart are compared, so no link
between groups is lost and no group is ever expanded into all its pairs.

Small sets of common shingles would still meet in every combination.  Two small sets can only link if
one is the other without one shingle, or if both are equal but for one.  So they are linked by their
own numbers and those of their parts, without any pairs; only larger sets are joined by shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curata.llm.components import components
from curata.llm.words import SPACED, Words, mix, parts, sequence_hashes, split_words
from curata.session import SMALL_BATCHES, fresh_dir, remove_own_dir, set_for_now

SHINGLE_WORDS = 5
#: Similarity from which documents are linked, as a fraction.
SIMILAR = (3, 4)
#: Counters for how common shingles are; several shingles share one, which only loosens the order.
COUNTERS = 1 << 20
_COUNTERS_A_ROW = 1 << 14
#: The most shared shingles that are asked for before documents are compared.
MOST_MATCHES = 4
#: Sets that a set meets by chance for each shingle, before whole groups are compared.
MET_BY_CHANCE = 6
#: Sets with fewer shingles than this are linked by their parts.
SMALL = 8
#: Bits of the filter for documents whose shingles a comparison needs.
FILTER_BITS = 1 << 24
#: 64-bit columns of a set's signature.
SIGNATURE = tuple(f"bits_{k}" for k in range(8))

_SETS = f"doc_id long, node long, n_shingles long, {', '.join(f'{c} long' for c in SIGNATURE)}, parts array<long>, block int, counts binary"
#: What differs from one row to the next stands side by side, which compresses best.
_POSTED = "node long, about long, shingle long"
_SHARED = "shingle long, node long, size long, place long, matches long, first long, previous long"
#: Bits of a posted shingle's ``about`` for the size of its set, and for the matches asked for.
_SIZE_BITS, _MATCHES_BITS = 32, 3


def _shingle_sets(words: Words) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, in order of their hashes."""
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if a == b:
            yield words.hashes[a:a]
            continue
        found = np.sort(sequence_hashes(words.hashes[a:b], min(SHINGLE_WORDS, int(b - a))))
        yield found[np.concatenate([[True], found[1:] != found[:-1]])]


def _numbers(sums: np.ndarray, size: int) -> np.ndarray:
    return mix(sums + np.uint64(size)).astype(np.int64)


def _node(shingles: np.ndarray) -> int:
    """A number for a set of shingles."""
    return int(_numbers(np.add.reduce(mix(shingles ^ np.uint64(0x5BF03635)), keepdims=True), len(shingles))[0])


def _without_one(shingles: np.ndarray) -> np.ndarray | None:
    """For a small set that can link with a smaller one, the numbers of the sets that lack one of its
    shingles."""
    if not SIMILAR[0] < len(shingles) < SMALL:
        return None
    each = mix(shingles ^ np.uint64(0x5BF03635))
    return _numbers(np.add.reduce(each) - each, len(shingles) - 1)


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(COUNTERS)).astype(np.int64)


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of bits for each set, where every shingle turns one bit over.

    Two sets differ in at least as many shingles as their signatures differ in bits.
    """
    width = 64 * len(SIGNATURE)
    place = np.repeat(np.arange(len(sets)) * width, [len(s) for s in sets])
    place += (np.concatenate(sets) >> np.uint64(40)).astype(np.int64) % width
    turned = np.bincount(place, minlength=len(sets) * width).astype(np.uint8) & 1
    return np.packbits(turned).view(np.int64).reshape(len(sets), -1)


def _write_sets(docs: DataFrame, path: str) -> None:
    """One row per document with its set's number, size and signature, and each task's counts of
    shingles."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, dtype=np.int64)
        for part in parts(batches, "text"):
            found = [*_shingle_sets(split_words(part.column("text"), SPACED))]
            np.add.at(counts, _counter(np.concatenate(found)), 1)
            nodes = [_node(s) if len(s) else None for s in found]
            n = part.num_rows
            columns = [part.column("doc_id"), pa.array(nodes, pa.int64()), pa.array(map(len, found), pa.int64())]
            columns += [*map(pa.array, _signatures(found).T)]
            columns += [pa.array(map(_without_one, found), pa.list_(pa.int64())), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)
        if counts.any():
            rows = counts.astype("<u4").reshape(-1, _COUNTERS_A_ROW)
            n = len(rows)
            columns = [pa.nulls(n, pa.int64())] * (3 + len(SIGNATURE)) + [pa.nulls(n, pa.list_(pa.int64())), pa.array(range(n), pa.int32()), pa.array([r.tobytes() for r in rows], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    longs = [(c, pa.int64()) for c in ("doc_id", "node", "n_shingles", *SIGNATURE)]
    schema = pa.schema([*longs, ("parts", pa.list_(pa.int64())), ("block", pa.int32()), ("counts", pa.binary())])
    with set_for_now(docs.sparkSession, SMALL_BATCHES):
        docs.mapInArrow(sets, _SETS).write.parquet(path)


def _read_counts(counts: DataFrame) -> np.ndarray:
    """The tasks' counts added up: a fixed number of counters, whatever the input."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                total[block] = total.get(block, 0) + np.frombuffer(data.as_buffer(), "<u4").astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array([t.tobytes() for t in total.values()], pa.binary())], ["block", "counts"])

    out = np.zeros((COUNTERS // _COUNTERS_A_ROW, _COUNTERS_A_ROW), dtype=np.int64)
    for row in counts.repartition("block").mapInArrow(add, "block int, counts binary").collect():
        out[row.block] = np.frombuffer(row.counts, np.int64)
    return out.ravel()


def _post_prefixes(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """The shingles that each document looks for partners with; ``about`` holds their places in its
    order, the matches asked for and the size of its set."""
    usual = max(1.0, float(counts.mean()))
    counts = counts.clip(max=2**32 - 1).astype(np.uint32)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, "text"):
            columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(3)]
            for shingles in _shingle_sets(split_words(part.column("text"), SPACED)):
                if not (n := len(shingles)):
                    continue
                common = counts[_counter(shingles)]
                order = np.argsort(common, kind="stable")  # those alike stay in order of their hashes
                least = n - -(-SIMILAR[0] * n // SIMILAR[1]) + 1
                # Estimated candidates for each posted shingle, against the usual number.
                cost = float(common[order[:least]].mean()) / usual
                # No more than the smallest overlap of a link, or small sets could never link.
                matches = min(MOST_MATCHES, 1 + int(cost), n - least + 1)
                posted = shingles[order[: least + matches - 1]]
                k = len(posted)
                about = (((np.arange(k) << _MATCHES_BITS) + matches) << _SIZE_BITS) + n
                for column, values in zip(columns, (np.full(k, _node(shingles)), about, posted.view(np.int64)), strict=True):
                    column.append(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["node", "about", "shingle"])

    return docs.mapInArrow(post, _POSTED)


def _may_link(size_a, place_a, matches_a, size_b, place_b, matches_b, least=F.least):
    """Whether two documents that share a shingle at these places can be similar: what follows the
    places, and the matches that may come before, must suffice for the overlap they need."""
    size_a, place_a, matches_a = (F.col(x) if isinstance(x, str) else x for x in (size_a, place_a, matches_a))
    size_b, place_b, matches_b = (F.col(x) if isinstance(x, str) else x for x in (size_b, place_b, matches_b))
    over, under = SIMILAR
    needed = over * (size_a + size_b)
    large = (size_a >= SMALL) | (size_b >= SMALL)
    return large & ((over + under) * (least(size_a - place_a, size_b - place_b) + least(matches_a, matches_b) - 1) >= needed)


def _find_shared(posted: DataFrame) -> DataFrame:
    """The posted shingles that several sets hold, each with two sets to compare with: the first
    that holds the shingle and the one before in order."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Of a group that goes on in the next batch, only its first and last row are kept.
        kept, done = np.zeros((0, 5), dtype=np.int64), np.zeros(0, dtype=bool)
        for batch in batches:
            node, about, shingle = (c.to_numpy() for c in batch.columns)
            size, asked = about & ((1 << _SIZE_BITS) - 1), about >> _SIZE_BITS
            rows = np.column_stack([shingle, node, size, asked >> _MATCHES_BITS, asked & ((1 << _MATCHES_BITS) - 1)])
            rows = np.concatenate([kept, rows])
            done = np.concatenate([done, np.zeros(batch.num_rows, dtype=bool)])
            new = np.ones(len(rows), dtype=bool)
            new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
            rows, done = rows[new], done[new]
            if not len(rows):
                continue
            begins = np.concatenate([[True], rows[1:, 0] != rows[:-1, 0]])
            first = np.maximum.accumulate(np.where(begins, np.arange(len(rows)), 0))
            shared = ~begins | np.append(~begins[1:], False)
            out = np.flatnonzero(shared & ~done)
            others = []
            for other in (first[out], (out - 1).clip(min=0)):
                fits = _may_link(*rows[out, 2:].T, *rows[other, 2:].T, np.minimum) & ~begins[out]
                others.append(pa.array(rows[other, 1], mask=~fits))
            yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in rows[out].T), *others], ["shingle", "node", "size", "place", "matches", "first", "previous"])
            last = np.unique([first[-1], len(rows) - 1])
            kept, done = rows[last], (done | shared)[last]

    return posted.repartition("shingle").sortWithinPartitions("shingle", "node").mapInArrow(find, _SHARED)


def _slot(doc_id: str) -> Column:
    """A place in the filter, from 1."""
    return F.pmod(F.xxhash64(doc_id), F.lit(FILTER_BITS)) + 1


def _similar(pairs: DataFrame, docs: DataFrame, distinct: DataFrame, compared: list[DataFrame]) -> DataFrame:
    """The pairs of nodes a, b whose shingles are similar enough.

    Pairs in ``compared`` are left out, and those that are compared now are added to it: whole sets are
    large, so no two of them meet twice.
    """
    spark = docs.sparkSession
    # Signatures are short, so they go first; only what they can't tell apart is compared in full.
    ends = (distinct.select(F.col("node").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("n_shingles", *SIGNATURE))) for x in "ab")
    pairs = reduce(lambda p, e: p.join(e, e.columns[0]), ends, pairs).where(_may_be_similar("n_shingles")).select("a", "b")
    pairs = _stored(reduce(lambda p, c: p.join(c, ["a", "b"], "left_anti"), compared, pairs), "close-pairs")
    compared.append(pairs)
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    holders = distinct.select("node", "doc_id").join(nodes, "node").withColumn("slot", _slot("doc_id"))
    # A filter of fixed size spares most other documents the work; the join below is exact.
    rows = holders.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect()
    needed = np.zeros((FILTER_BITS // 32768 + 1, 4096), dtype=np.uint8)
    for row in rows:
        needed[row.bucket] = np.frombuffer(row.bits, np.uint8)
    needed = needed.ravel()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def wanted() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                slot = batch.column("slot").to_numpy() - 1 + 32768  # the first bucket has number 1
                yield batch.filter(pa.array((needed[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1))

        for part in parts(wanted(), "text"):
            found = [s for s in _shingle_sets(split_words(part.column("text"), SPACED)) if len(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_node(s) for s in found], pa.int64()), pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))], ["node", "shingles"]
            )

    path = fresh_dir(spark, "shingles")
    with set_for_now(spark, SMALL_BATCHES):
        docs.withColumn("slot", _slot("doc_id")).mapInArrow(read, "node long, shingles array<long>").write.parquet(path)
    a, b = (spark.read.parquet(path).toDF(side, f"of_{side}") for side in "ab")
    both = pairs.join(b, "b").join(a, "a")
    shared, total = F.size(F.array_intersect("of_a", "of_b")), F.size("of_a") + F.size("of_b")
    links = _stored(both.where(SIMILAR[1] * shared >= SIMILAR[0] * (total - shared)).select("a", "b").distinct(), "similar-pairs")
    remove_own_dir(spark, path)
    return links


def _may_be_similar(size: str) -> Column:
    """Whether the sets a and b, by their sizes and signatures, can be similar."""
    over, under = SIMILAR
    differ = reduce(Column.__add__, (F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in SIGNATURE))
    return (under + over) * differ <= (under - over) * (F.col(f"{size}_a") + F.col(f"{size}_b"))


def _small_links(distinct: DataFrame) -> DataFrame:
    """The links among sets of fewer than ``SMALL`` shingles, enough of them to connect each group.

    A set of at least three shingles links with every set that has one more.  Two sets of seven link
    if six are the same; so all that share such a part link with the first of them.
    """
    parts_ = distinct.where("parts is not null").select("node", "n_shingles", F.explode("parts").alias("part"))
    smaller = parts_.join(distinct.select(F.col("node").alias("part")), "part").select(F.col("node").alias("a"), F.col("part").alias("b"))
    largest = parts_.where(F.col("n_shingles") == SMALL - 1)
    first = largest.groupBy("part").agg(F.min("node").alias("b"), F.max("node").alias("other")).where("b <> other").drop("other")
    return smaller.union(largest.join(first, "part").where("node <> b").select(F.col("node").alias("a"), "b")).distinct()


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of each document in ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    Documents are linked when at least three quarters of the distinct five-word shingles that
    either has are in both; component_id is the smallest doc_id that links lead to.  Words are set
    apart by ASCII white space, A-Z in lower case.  A text with fewer than five words is one
    shingle.  One without words, or a null, has none and stays alone.  Repeated rows are linked; a
    row without a doc_id takes its group's id.
    """
    spark: SparkSession = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    path = fresh_dir(spark, "shingle-sets")
    _write_sets(docs, path)
    written = spark.read.schema(_SETS).parquet(path)
    sets = written.where("block is null").select("doc_id", "node", "n_shingles")
    distinct = written.where("node is not null").groupBy("node").agg(*(F.min(c).alias(c) for c in ("doc_id", "n_shingles", *SIGNATURE, "parts")))
    distinct = _stored(distinct, "distinct-sets")
    counts = _read_counts(written.where("block is not null").select("block", "counts"))

    with set_for_now(spark, SMALL_BATCHES):
        shared = _stored(_find_shared(_post_prefixes(docs, counts)), "shared-shingles")
    tries = reduce(DataFrame.union, (shared.where(f"{x} is not null").select(F.least("node", x).alias("a"), F.greatest("node", x).alias("b")) for x in ("first", "previous")))
    compared: list[DataFrame] = []
    links = _similar(tries.distinct(), docs, distinct, compared).union(_small_links(distinct))
    links = _stored(links, "links")
    labels = components(links)

    apart = shared.drop("first", "previous")
    for choose in (_chance_pairs, _all_pairs):
        # Sets only come closer, so the second look needs no more than the first.
        apart = _stored(_still_apart(apart.drop("label", "main", "low"), labels), "apart")
        pairs = _stored(choose(apart, distinct), "pairs")
        if not pairs.isEmpty():
            more = _similar(pairs, docs, distinct, compared)
            labels = labels if more.isEmpty() else components(labels.toDF("a", "b").union(more))
    grouped = sets.join(labels.toDF("node", "label"), "node", "left").withColumn("label", F.coalesce("label", "node"))
    grouped = _stored(grouped, "groups")
    lowest = grouped.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(lowest, "label", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _still_apart(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """The posted shingles that sets of different groups hold, large ones among them, with each set's
    group as ``label``, one of the groups as ``main``, and the size of the smallest set as ``low``."""
    labelled = shared.join(labels.toDF("node", "label"), "node", "left").withColumn("label", F.coalesce("label", "node"))
    main = labelled.groupBy("shingle").agg(F.min("label").alias("main"), F.max("label").alias("other"), F.min("size").alias("low"), F.max("size").alias("high"))
    return labelled.join(main.where((F.col("main") != F.col("other")) & (F.col("high") >= SMALL)).drop("other", "high"), "shingle")


_POSTING = ("node", "size", "place", "matches", "label")


def _chance_pairs(apart: DataFrame, distinct: DataFrame) -> DataFrame:
    """For each shingle, sets that come close to each other in an order of its own.

    A set that belongs to a large group meets many of its members in this way, so that few sets
    are left to compare with whole groups.
    """
    order = Window.partitionBy("shingle").orderBy(F.xxhash64("shingle", "node"), "node")
    met = []
    for k in range(1, MET_BY_CHANCE + 1):
        before = {c: F.lag(c, k).over(order) for c in _POSTING}
        fits = _may_link("size", "place", "matches", *(before[c] for c in _POSTING[1:4]))
        met.append(F.when((F.col("label") != before["label"]) & fits, before["node"]))
    pairs = apart.select("node", F.array_compact(F.array(*met)).alias("met")).select("node", F.explode("met").alias("other"))
    return pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _all_pairs(apart: DataFrame, distinct: DataFrame) -> DataFrame:
    """All pairs of sets that share enough posted shingles and whose signatures are close enough."""
    apart = apart.join(distinct.select("node", *SIGNATURE), "node")
    columns = (*_POSTING, *SIGNATURE)
    # Within a shingle, sets of its main group need comparing only with the others, and small sets only
    # with large ones: those are there once for each kind of partner that the shingle has.
    small, large = F.lit(0), F.lit(1)
    kind = F.when(F.col("size") < SMALL, small).otherwise(large)
    partners = F.when((F.col("size") < SMALL) | (F.col("low") >= SMALL), F.array(large)).otherwise(F.array(small, large))
    a = apart.where("label <> main").select("shingle", kind.alias("kind"), *(F.col(c).alias(f"{c}_a") for c in columns))
    b = apart.select("shingle", F.explode(partners).alias("kind"), "main", *(F.col(c).alias(f"{c}_b") for c in columns))
    once = (F.col("label_b") == F.col("main")) | (F.col("node_a") < F.col("node_b"))
    fits = (F.col("label_a") != F.col("label_b")) & _may_link(*(f"{c}_{side}" for side in "ab" for c in _POSTING[1:4]))
    fits &= _may_be_similar("size")
    ends = F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")
    counted = a.join(b, ["shingle", "kind"]).where(fits & once).groupBy(*ends)
    counted = counted.agg(F.count("*").alias("n"), F.min(F.least("matches_a", "matches_b")).alias("needed"))
    return counted.where("n >= needed").select("a", "b")
