"""Toxicity scores from boosted trees over a few dense features of a text.

The lexicon is learned first: words that stand in toxic documents far more often than in others.
Copies of one text count once there, or their rare words would look toxic.  The features are how
densely lexicon words stand in a text, how near they are to words of address, and the rates of
capitals, punctuation and characters that disguise words.  Gradient-boosted trees learn from
them, and isotonic regression on documents kept apart turns the trees' sums into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curata.llm.words import LETTERS_AND_DIGITS, parts, sequence_hashes, split_words, text_bytes
from curata.session import SMALL_BATCHES, fresh_dir, set_for_now

#: Labelled documents that a model learns from at most; a random choice by doc_id beyond that.
MOST_EXAMPLES = 20_000
#: Every so many examples, one is kept for calibration.
CALIBRATE_EVERY = 4
#: How many times likelier a lexicon word is in a toxic text.
LEXICON_RATIO = 8.0
#: How strong the evidence for that must be: twice the log of how much likelier the word's counts are
#: than if it stood in toxic and other texts alike.  Chance reaches 15 for one word in ten thousand.
LEXICON_EVIDENCE = 15.0

#: Words that address the reader, in English, French, German and Spanish.
ADDRESS = ("you", "your", "yours", "yourself", "u", "ur", "thou", "tu", "te", "toi", "vous", "votre", "du", "dich", "dir", "dein", "ihr", "euch", "usted", "tú", "ti", "vosotros")
#: Characters that stand for letters in disguised words.
DISGUISES = "@$*#0134578!"

FEATURES = ("lexicon_words", "lexicon_density", "lexicon_kinds", "lexicon_weight", "near_address", "address", "capitals", "punctuation", "disguises", "disguised_words", "log_words")


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon as word hashes with weights, the trees and the calibration."""

    lexicon: dict[int, float]
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel


def _byte_set(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(characters.encode(), np.uint8))


_CAPITALS = _byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_PUNCTUATION = _byte_set("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
_DISGUISES = _byte_set(DISGUISES)


def _text_words(docs: DataFrame) -> DataFrame:
    """The distinct words of each labelled text, with a mark that near copies mostly share."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, "text"):
            words = split_words(part.column("text"), LETTERS_AND_DIGITS)
            own = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
            marks = [int(sequence_hashes(w, min(5, len(w))).min().astype(np.int64)) if len(w) else 0 for w in own]
            distinct = pa.array([np.unique(w).view(np.int64) for w in own], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(marks, pa.int64()), distinct], ["toxic", "mark", "words"])

    return docs.select("toxic", "text").mapInArrow(read, "toxic int, mark long, words array<long>")


def _learn_lexicon(docs: DataFrame) -> dict[int, float]:
    weighed = _text_words(docs).withColumn("weight", 1.0 / F.count("*").over(Window.partitionBy("mark")))
    path = fresh_dir(docs.sparkSession, "labelled-words")
    weighed.write.parquet(path)
    weighed = docs.sparkSession.read.parquet(path)
    share = lambda toxic: F.sum(F.when(F.col("toxic") == toxic, F.col("weight")).otherwise(0.0))
    totals = weighed.agg(share(1).alias("toxic"), share(0).alias("clean")).first()
    if not totals.toxic or not totals.clean:
        return {}
    words = weighed.select("toxic", "weight", F.explode("words").alias("word")).groupBy("word").agg(share(1).alias("bad"), share(0).alias("good"))
    share_toxic = totals.toxic / (totals.toxic + totals.clean)
    ratio = (F.col("bad") + 0.5) / (F.col("good") + 0.5) * (totals.clean / totals.toxic)
    surprise = lambda n, share: F.when(n > 0, n * F.log(n / (F.col("bad") + F.col("good")) / share)).otherwise(0.0)
    evidence = 2 * (surprise(F.col("bad"), share_toxic) + surprise(F.col("good"), 1 - share_toxic))
    # As many words as the examples prove; their number is bounded, and so is what comes to the driver.
    found = words.select("word", ratio.alias("ratio")).where((ratio >= LEXICON_RATIO) & (evidence >= LEXICON_EVIDENCE))
    return {r.word: float(np.log(r.ratio)) for r in found.collect()}


def text_features(docs: DataFrame, lexicon: dict[int, float]) -> DataFrame:
    """``docs`` with ``features`` in place of ``text``; a null or empty text has only zeros."""
    keys = np.array(sorted(np.array(list(lexicon), np.int64).view(np.uint64)), dtype=np.uint64)
    weights = np.array([lexicon[int(k)] for k in keys.view(np.int64)])
    kept = [f for f in docs.schema.fields if f.name != "text"]

    def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
        return sums[first[1:]] - sums[first[:-1]]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        address = split_words(pa.array([" ".join(ADDRESS)]), LETTERS_AND_DIGITS).hashes
        for part in parts(batches, "text"):
            words, (data, places) = split_words(part.column("text"), LETTERS_AND_DIGITS), text_bytes(part.column("text"))
            n, size, first = words.counts.clip(min=1), np.diff(places).clip(min=1), words.first
            at = np.searchsorted(keys, words.hashes).clip(max=max(0, len(keys) - 1))
            bad = keys[at] == words.hashes if len(keys) else np.zeros(len(at), bool)
            you = np.isin(words.hashes, address)
            text = words.text_of()
            near = np.zeros(len(bad), dtype=bool)
            for gap in range(1, 6):  # an address up to five words before or after
                together = text[gap:] == text[:-gap]
                near[gap:] |= you[:-gap] & together
                near[:-gap] |= you[gap:] & together
            kinds = np.zeros(part.num_rows)
            np.add.at(kinds, np.unique(np.stack([text[bad], at[bad]]), axis=1)[0], 1)
            disguise = np.concatenate([[0], np.cumsum(_DISGUISES[data])])
            inside = np.zeros(len(bad), dtype=bool)  # a disguise between two words that touch it
            inside[:-1] = (words.starts[1:] - words.ends[:-1] == 1) & (disguise[words.starts[1:]] > disguise[words.ends[:-1]])
            found = per_text(bad, first)
            columns = np.column_stack([
                found, found / n, kinds, per_text(np.where(bad, weights[at] if len(keys) else 0.0, 0.0), first) / n,
                per_text(bad & near, first), per_text(you, first) / n, per_text(_CAPITALS[data], places) / size,
                per_text(_PUNCTUATION[data], places) / size, per_text(_DISGUISES[data], places) / size,
                per_text(inside, first) / n, np.log1p(words.counts),
            ])
            rows = pa.FixedSizeListArray.from_arrays(pa.array(columns.ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), rows], [*(f.name for f in kept), "features"])

    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "features array<double>"])
    return docs.mapInArrow(measure, fields)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks 0 or 1.

    Beyond ``MOST_EXAMPLES`` labels, a random choice by doc_id is used.  Other labels and
    null ones are left out.  Null if not both labels occur: nothing can be learned then.
    """
    spark = docs.sparkSession
    chosen = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int"), F.xxhash64("doc_id").alias("draw"))
    chosen = chosen.orderBy("draw", "doc_id").limit(MOST_EXAMPLES)
    # At most MOST_EXAMPLES small rows are broadcast.
    path = fresh_dir(spark, "example-texts")
    docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").write.parquet(path)
    sample = spark.read.parquet(path)
    lexicon = _learn_lexicon(sample)
    path = fresh_dir(spark, "examples")
    with set_for_now(spark, SMALL_BATCHES):
        text_features(sample, lexicon).coalesce(4).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("features", array_to_vector("features"))
    apart = F.pmod(F.xxhash64("draw"), F.lit(CALIBRATE_EVERY)) == 0
    learn, check = rows.where(~apart), rows.where(apart)
    if any(part.agg(F.count_distinct("toxic")).first()[0] < 2 for part in (learn, check)):
        learn = check = rows
        if rows.agg(F.count_distinct("toxic")).first()[0] < 2:
            return None
    learn = learn.persist()
    trees = GBTClassifier(labelCol="toxic", predictionCol="tree_label", maxIter=20, maxDepth=3, stepSize=0.2, seed=7).fit(learn)
    learn.unpersist()
    calibration = IsotonicRegression(labelCol="toxic", featuresCol="margin").fit(_margins(trees, check))
    return ToxicityModel(lexicon, trees, calibration)


def _margins(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("margin", vector_to_array("rawPrediction")[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Each row's ``score`` in place of its ``text``: the probability, 0 to 1, that it is toxic.

    Every row has a score, those with a null or empty text too; without a model it is 0.
    """
    if model is None:
        return docs.drop("text").withColumn("score", F.lit(0.0))
    rows = text_features(docs, model.lexicon).withColumn("features", array_to_vector("features"))
    scored = model.calibration.setPredictionCol("score").transform(_margins(model.trees, rows))
    kept = [c for c in docs.columns if c != "text"]
    return scored.select(*kept, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))
