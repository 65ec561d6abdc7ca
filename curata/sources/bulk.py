"""Reading one very large CSV file by many tasks, although its quoted cells may hold line breaks.

Where a part of such a file starts, a line may begin a record or continue a quoted cell; which of the
two depends on everything before it.  So the file is read twice.  First each part says, for both
cases, in which state it ends and how many records begin in it.  One step over these few numbers then
gives the state and the record number at the start of every part, and the second reading parses all
parts at the same time.  Only records that cross from one part into the next are put together apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.session import fresh_dir
from curata.sources.deliveries import OpenQuote, read_cells

PART_BYTES = 128 * 1024 * 1024
RECORD_NO = "record_no"
RECORDS_AT_ONCE = 10_000

_CELL = r'(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|)'
#: Lines after which no quoted cell is open: those that begin a record, and those that continue one.
_CLOSED = re.compile(rf"{_CELL}(?:,{_CELL})*+", re.DOTALL)
_CLOSES = re.compile(rf'(?:[^"]++|"")*+"[^,]*+(?:,{_CELL})*+', re.DOTALL)

_STATES = "part long, opened boolean, records long, ends_open boolean, header string"


def open_after(line: str, is_open: bool) -> bool:
    """Whether a quoted cell is open after a line, given whether one was before it."""
    if '"' not in line:
        return is_open
    return not (_CLOSES if is_open else _CLOSED).fullmatch(line)


def _begins(line: str, is_open: bool) -> bool:
    """Whether a line begins a record; empty lines don't."""
    return not is_open and line not in ("", "\r")


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[str]]]:
    """Each part of the file, by its first byte, with its lines."""
    lines = ((part, line) for batch in batches for part, line in zip(batch.column("part").to_pylist(), batch.column("value").to_pylist(), strict=True))
    return ((part, (line for _, line in group)) for part, group in groupby(lines, key=lambda x: x[0]))


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each part does to a reader that comes to it outside and inside a quoted cell."""
    for part, lines in _parts(batches):
        states, counts, header = [False, True], [0, 0], []
        for line in lines:
            for case in (0, 1):
                counts[case] += _begins(line, states[case])
            if part == 0 and counts[0] == 1 and (states[0] or not header):
                header.append(line)
            states = [open_after(line, states[0]), open_after(line, states[1])] if states[0] != states[1] else [open_after(line, states[0])] * 2
        text = "\n".join(header) if header and (counts[0] > 1 or not states[0]) else None
        yield pa.RecordBatch.from_pylist([
            {"part": part, "opened": bool(case), "records": counts[case], "ends_open": states[case], "header": text} for case in (0, 1)
        ], pa.schema([("part", pa.int64()), ("opened", pa.bool_()), ("records", pa.int64()), ("ends_open", pa.bool_()), ("header", pa.string())]))


def read_large_csv(spark: SparkSession, path: str, part_bytes: int = PART_BYTES) -> DataFrame:
    """The records of one CSV file: record_no from 1, and a text column for each name in its first
    record.

    Records end at a line feed, with or without a carriage return before it.  Line breaks and commas
    inside double quotes belong to the cell, and a doubled quote is one.  Empty lines outside quotes
    are skipped and empty cells are null; short records are filled up with nulls and surplus cells
    dropped.  A file that ends inside a quoted cell raises ``OpenQuote``, one without any record
    ``ValueError``, and neither is loaded in part.

    The records are stored as Parquet in the shared work folder, from where the result reads them.
    """
    before = {k: spark.conf.get(k, None) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.minPartitionNum")}
    # Both readings must divide the file alike, whatever executors come and go.
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(part_bytes))
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        return _read(spark, path)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _read(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("_metadata.file_block_start").alias("part"), "value")
    parts: dict[int, dict[bool, tuple[int, bool]]] = {}
    header = None
    for row in lines.mapInArrow(_survey, _STATES).collect():  # two rows for each part
        parts.setdefault(row.part, {})[row.opened] = (row.records, row.ends_open)
        header = row.header if row.part == 0 else header
    starts, is_open, number = {}, False, 0
    for part in sorted(parts):
        starts[part] = (is_open, number)
        records, is_open = parts[part][is_open]
        number += records
    if is_open:
        raise OpenQuote(f"{path} ends inside a quoted cell")
    if header is None:
        raise ValueError(f"{path} has no header within its first part")
    names = read_cells(f"{header}\n")[0]
    if len({n.lower() for n in (RECORD_NO, *names)}) <= len(names):
        raise ValueError(f"{path} names a column twice, or {RECORD_NO}")

    schema = pa.schema([(RECORD_NO, pa.int64()), *((n, pa.string()) for n in names), ("_text", pa.string()), ("_part", pa.int64())])
    store = fresh_dir(spark, "bulk")
    lines.mapInArrow(_loader(starts, schema), _ddl(schema)).write.parquet(f"{store}/read")
    read = spark.read.parquet(f"{store}/read")
    crossing = read.where("_text is not null").groupBy(RECORD_NO).agg(F.sort_array(F.collect_list(F.struct("_part", "_text"))).alias("pieces"))
    joined = crossing.select(F.col(RECORD_NO).alias("part"), F.array_join("pieces._text", "\n").alias("value"))
    joined.mapInArrow(_joiner(schema), _ddl(schema)).write.mode("append").parquet(f"{store}/joined")
    every = spark.read.parquet(f"{store}/read", f"{store}/joined")
    return every.where(F.col("_text").isNull() & (F.col(RECORD_NO) > 0)).drop("_text", "_part")


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"`{f.name.replace('`', '``')}` {'long' if f.type == pa.int64() else 'string'}" for f in schema)


def _batch(records: Sequence[tuple[int, str]], schema: pa.Schema) -> pa.RecordBatch:
    """Parsed records, each cut or filled up to the header's length."""
    width = len(schema) - 3
    rows = [[c or None for c in read_cells(f"{text}\n")[0][:width]] for _, text in records]
    columns = [[r[i] if i < len(r) else None for r in rows] for i in range(width)]
    none = [None] * len(rows)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip([[n for n, _ in records], *columns, none, none], schema, strict=True)], schema=schema)


def _loader(starts: dict[int, tuple[bool, int]], schema: pa.Schema):
    """Parses the records that lie in one part, and passes on the text of those that don't."""

    def pieces(part: int, number: int, held: list[str]) -> pa.RecordBatch:
        row = {f.name: None for f in schema} | {RECORD_NO: number, "_text": "\n".join(held), "_part": part}
        return pa.RecordBatch.from_pylist([row], schema)

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, lines in _parts(batches):
            is_open, number = starts[part]
            number -= 1  # the header is record 0
            continues, held, done = is_open, [], []
            for line in lines:
                if _begins(line, is_open):
                    number += 1
                elif not is_open:
                    continue
                held.append(line)
                is_open = open_after(line, is_open)
                if is_open:
                    continue
                if continues:
                    yield pieces(part, number, held)
                    continues = False
                else:
                    done.append((number, "\n".join(held)))
                held = []
                if len(done) == RECORDS_AT_ONCE:
                    yield _batch(done, schema)
                    done = []
            if done:
                yield _batch(done, schema)
            if held:
                yield pieces(part, number, held)

    return load


def _joiner(schema: pa.Schema):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch(list(zip(batch.column("part").to_pylist(), batch.column("value").to_pylist(), strict=True)), schema)

    return join
