"""A store of token ids: documents laid end to end, with Elias-Fano coded boundaries.

``write_tokens`` keeps documents in ascending id order and writes them in blocks.  A block is one
row of a Parquet dataset: the ids of its documents as one array of 16- or 32-bit integers, where
each document ends in it, and the document ids, both Elias-Fano coded.  Spark commits the files,
so a lost executor leaves no half-written block, and any file system that Spark knows will do.  A
small index holds the number of tokens before each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curata.llm.elias_fano import EliasFano, encode
from curata.llm.encoding import BYTES_TO_ENCODE, text_encoder
from curata.llm.words import parts

#: A block is closed once it holds this many tokens.
BLOCK_TOKENS = 1 << 20

_BLOCK = "shard long, block long, n_tokens long, first_id long, n_without_id long, width int, ids binary, ends binary, doc_ids binary"
_DOCUMENT = "doc_id long, shard long, block long, place long, n_tokens long, ids binary"


def _block(shard: int, number: int, doc_ids: list[int | None], ids: list[np.ndarray], width: int) -> dict:
    known = np.array([i for i in doc_ids if i is not None], dtype=np.int64)
    first = int(known[0]) if len(known) else 0
    ends = np.cumsum([len(x) for x in ids])[1::2]  # every text is followed by its end id
    return {
        "shard": shard, "block": number, "n_tokens": int(ends[-1]), "first_id": first,
        "n_without_id": len(doc_ids) - len(known), "width": width,
        "ids": np.concatenate(ids).tobytes(), "ends": encode(ends), "doc_ids": encode(known - first),
    }


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text; other columns are ignored) and write the store.

    Every document ends with ``end_id``, so a null or empty text has that one token.  Rows without
    a doc_id come first, and repeated ids stand side by side.  An empty table gives an empty store.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = text_encoder(tokenizer_json), TaskContext.get().partitionId()
        width = encoder.width if end_id < 1 << 8 * encoder.width.itemsize else np.dtype("<u4")
        end = np.array([end_id], dtype=width)
        doc_ids, ids, held, number = [], [], 0, 0
        pack = lambda: pa.RecordBatch.from_pylist([_block(shard, number, doc_ids, ids, width.itemsize)], _SCHEMA)
        for part in parts(batches, "text", BYTES_TO_ENCODE):
            doc_ids += part.column(0).to_pylist()
            for x in encoder.encode(part.column(1).to_pylist()):
                ids += [x.astype(width, copy=False), end]
                held += len(x) + 1
            if held >= BLOCK_TOKENS:
                yield pack()
                doc_ids, ids, held, number = [], [], 0, number + 1
        if doc_ids:
            yield pack()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, _BLOCK).write.parquet(f"{path}/blocks")
    sizes = docs.sparkSession.read.parquet(f"{path}/blocks").select("shard", "block", "n_tokens")
    # One row for each shard, so ordering them takes one small task.
    before = F.coalesce(F.sum("in_shard").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = sizes.groupBy("shard").agg(F.sum("n_tokens").alias("in_shard")).select("shard", before.alias("before_shard"))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))
    index = sizes.withColumn("within", within).join(shards, "shard")
    index.select("shard", "block", (F.col("before_shard") + F.col("within")).alias("first_token")).write.parquet(f"{path}/index")


_SCHEMA = pa.schema([
    ("shard", pa.int64()), ("block", pa.int64()), ("n_tokens", pa.int64()), ("first_id", pa.int64()),
    ("n_without_id", pa.int64()), ("width", pa.int32()), ("ids", pa.binary()), ("ends", pa.binary()), ("doc_ids", pa.binary()),
])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store: doc_id, start (tokens of all documents before it), n_tokens and
    ids (little-endian unsigned 32-bit integers)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
                ends = EliasFano(row["ends"]).values()
                starts = np.concatenate([[0], ends[:-1]])
                doc_ids = [None] * row["n_without_id"] + (EliasFano(row["doc_ids"]).values() + row["first_id"]).tolist()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids, pa.int64()), pa.array([row["shard"]] * len(ends)), pa.array([row["block"]] * len(ends)),
                        pa.array(starts), pa.array(ends - starts),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
                    ],
                    ["doc_id", "shard", "block", "place", "n_tokens", "ids"],
                )

    blocks, index = (spark.read.parquet(f"{path}/{part}") for part in ("blocks", "index"))
    found = blocks.drop("n_tokens").mapInArrow(documents, _DOCUMENT).join(index, ["shard", "block"])
    return found.select("doc_id", (F.col("first_token") + F.col("place")).alias("start"), "n_tokens", "ids")


def read_document(spark: SparkSession, path: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document, found by the ranges of the blocks and a select in one of them;
    null if the store does not hold it."""
    blocks = spark.read.parquet(f"{path}/blocks").where((F.col("first_id") <= doc_id) & (F.length("doc_ids") > 0))
    row = blocks.orderBy(F.desc("first_id"), "shard", "block").first()
    if row is None:
        return None
    doc_ids, ends = EliasFano(row.doc_ids), EliasFano(row.ends)
    place = int(np.searchsorted(doc_ids.values(), doc_id - row.first_id))
    if place == len(doc_ids) or doc_ids.select(place) != doc_id - row.first_id:
        return None
    place += row.n_without_id
    start = ends.select(place - 1) if place else 0
    return np.frombuffer(row.ids, f"<u{row.width}")[start : ends.select(place)].astype(np.uint32)
