"""From raw documents to training sequences: filter, clean and pack a corpus in five stages.

Every stage works on all that the one before it kept.  Its result is written to the shared work
folder and read again, so a lost executor costs no more than the stage that runs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm import contamination, jobs, near_duplicates, packing, secrets, toxicity
from curata.session import SMALL_BATCHES, fresh_dir, set_for_now
from curata.tables import load


#: The column with each row's own key; doc_ids may repeat or be missing.
ROW = "_row"
FILE, NUMBER = "_file", "_file_number"


def _with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows with a key each, which stays the same however often they are read.

    Rows read from files are known by their file and their place in it, so no text is stored again.
    Only other rows are stored with their keys.
    """
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias(FILE), F.col("_metadata.row_index").alias(ROW))
    except AnalysisException:  # these rows have no place in a file
        path = fresh_dir(spark, "keyed-rows")
        docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
        return spark.read.parquet(path)
    path = fresh_dir(spark, "files")
    files = placed.select(FILE).distinct().coalesce(1)
    files.withColumn(NUMBER, F.monotonically_increasing_id()).write.parquet(path)
    numbered = placed.join(F.broadcast(spark.read.parquet(path)), FILE)
    return numbered.withColumn(ROW, F.shiftleft(NUMBER, 40) + F.col(ROW)).drop(FILE, NUMBER)


def _by_key(spark: SparkSession, rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """The rows whose key is in ``keys`` ('left_semi') or isn't ('left_anti').

    The keys are stored first.  Spark then knows their size before it joins: it sends them to all
    tasks if they are few, and only otherwise shuffles the texts.
    """
    path = fresh_dir(spark, "keys")
    with set_for_now(spark, SMALL_BATCHES):
        keys.write.parquet(path)
    return rows.join(spark.read.parquet(path), ROW, how)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that are more likely harmless than toxic."""
    rows = _with_row_keys(spark, docs)
    model = jobs.toxicity_model(docs, load(spark, sf_dir, "labels"))
    toxic = toxicity.score_toxicity(rows.select(F.col(ROW).alias("doc_id"), "text"), model).where("score >= 0.5")
    return _by_key(spark, rows, toxic.select(F.col("doc_id").alias(ROW)), "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest doc_id, if any has one."""
    rows = _with_row_keys(spark, docs)
    groups = near_duplicates.group_near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias(ROW), "component_id").join(rows.select(ROW, "doc_id"), ROW)
    first = members.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id").alias("missing"), "doc_id", ROW)).alias("first"))
    return _by_key(spark, rows, first.select(f"first.{ROW}"), "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of which benchmark passages cover less than a twentieth."""
    rows = _with_row_keys(spark, docs)
    found = contamination.find_passages(rows.select(F.col(ROW).alias("doc_id"), "text"), load(spark, sf_dir, "benchmark"))
    bad = found.where(contamination.is_contaminated(contamination.n_covered(F.col("spans")), F.col("n_words")))
    return _by_key(spark, rows, bad.select(F.col("doc_id").alias(ROW)), "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the kind of each secret in its place."""
    return secrets.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's tokens, placed in sequences of at most 4096."""
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
