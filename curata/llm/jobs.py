"""The operators applied to the corpus tables; each job takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.llm import contamination, licenses, near_duplicates, neighbours, packing, repeated_passages, secrets, token_store, toxicity, url_filter
from curata.llm.encoding import read_tokenizer
from curata.session import fresh_dir
from curata.tables import load


def tokenizer_file(name: str) -> str:
    """The text of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to a token store and read back each one's place, length and checksum."""
    path = fresh_dir(spark, "tokens")
    token_store.write_tokens(load(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return packing.pack_documents(load(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and which items it holds."""
    found = contamination.find_passages(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))
    found = found.withColumn("n_hit", contamination.n_covered(F.col("spans")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in each document: counts and places by kind."""
    found = secrets.find_secrets(load(spark, tables_dir, "documents"))
    base = [r.kind for r in secrets.BASE_RULES]
    of = lambda kinds: F.filter("secrets", lambda s: s.kind.isin(kinds))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")
    return found.select(
        "doc_id", *(F.size(of([k])).cast("long").alias(f"n_{k}") for k in base),
        F.sha2(joined(of(base)), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"),
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences named or quoted in each document."""
    found = licenses.find_licenses(load(spark, tables_dir, "documents")).select("doc_id", "n_words", "found.*")
    return found.select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"),
        F.array_min("names").alias("first_word"), F.array_max("names").alias("last_word"),
        F.array_join("named", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.group_near_duplicates(load(spark, tables_dir, "documents"))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel | None:
    """A model learned from the labelled documents, without the fifth that is held out."""
    return toxicity.fit_toxicity(documents, labels.where(~held_out()))


def held_out() -> Column:
    """Whether a document is kept for measuring the model."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, by a model learned from the labelled ones."""
    documents = load(spark, tables_dir, "documents")
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), toxicity_model(documents, load(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return neighbours.nearest_neighbours(load(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that occur again."""
    cut = repeated_passages.remove_repeated_passages(load(spark, tables_dir, "documents"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


#: The rules for pages: a host with all its subdomains, the beginning of a path, and the verdict.
URL_RULES_SQL = """
VALUES
    ('com', '/', 'allow'),
    ('example.com', '/en/', 'block'),
    ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'),
    ('net', '/fr/', 'block')
"""

#: What ``page_verdicts`` returns.
PAGE_VERDICTS_SQL = f"""
WITH rules(rule_host, rule_path, verdict) AS ({URL_RULES_SQL}),
parts AS (
    SELECT page_id,
        translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, max_by(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
    coalesce(max_by(verdict, length(rule_host || rule_path)), 'allow') AS verdict
FROM parts LEFT JOIN rules
    ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
GROUP BY page_id, host, path
"""


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by the rule for its host and path."""
    rules = spark.sql(URL_RULES_SQL).toDF("host", "path", "verdict")
    judged = url_filter.judge_urls(load(spark, tables_dir, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")
