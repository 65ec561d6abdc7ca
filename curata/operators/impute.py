"""Imputing property type and floor area with Spark ML models trained on the clean records.

Both models use the same features, built by Spark ML stages that run on the executors: address
words hashed into a fixed-width vector, codes of the categorical fields (one-hot for the type model,
their mean area for the area model), and lenient numeric reads of rooms, energy score and (for the
type model) floor area.
Training data is persisted once and the optimisers make distributed passes over it; nothing is
collected to the driver.  Each fit holds out a random fifth of its labelled rows and reports the
model's quality on them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, OneHotEncoder, RegexTokenizer, StringIndexer, TargetEncoder, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.functions.casts import lenient_float, lenient_int
from curata.functions.text import is_present
from curata.schema import AREA, POSITION_COLUMN, PROPERTY_TYPE, SOURCE_COLUMN

# The property types a record can be labelled with.
PROPERTY_TYPES = ("flat", "house", "bungalow", "maisonette", "park home")

CATEGORICAL = ("built_form", "tenure", "energy_rating", "area_code")
HOLDOUT = 0.2


def _clean_code(col: str) -> Column:
    """Lower-cased, trimmed category; missing values share the category '(none)'."""
    return F.coalesce(F.nullif(F.lower(F.trim(F.col(col))), F.lit("")), F.lit("(none)"))


def _bounded(value: Column, low: float, high: float) -> Column:
    return F.when((value >= low) & (value <= high), value.cast("double"))


def features(records: DataFrame) -> DataFrame:
    """Model inputs derived from the raw text columns (numbers read leniently, nulls as 0 with
    a present/absent indicator)."""
    rooms = _bounded(lenient_int("habitable_rooms"), 0, 50)
    score = _bounded(lenient_int("energy_score"), 0, 150)
    area = _bounded(lenient_float(AREA), 10, 1000)
    return records.select(
        SOURCE_COLUMN,
        POSITION_COLUMN,
        F.col(PROPERTY_TYPE),
        F.col(AREA),
        F.coalesce(F.lower(F.col("address")), F.lit("")).alias("address_text"),
        _clean_code("built_form").alias("built_form"),
        _clean_code("tenure").alias("tenure"),
        _clean_code("energy_rating").alias("energy_rating"),
        F.upper(_clean_code("administrative_area")).alias("area_code"),
        F.coalesce(rooms, F.lit(0.0)).alias("rooms"),
        rooms.isNull().cast("double").alias("rooms_missing"),
        F.coalesce(score, F.lit(0.0)).alias("score"),
        score.isNull().cast("double").alias("score_missing"),
        F.coalesce(F.log(area), F.lit(0.0)).alias("log_area"),
        area.isNull().cast("double").alias("area_missing"),
        area.alias("area_value"),
    )


def _word_stages(hashed_words: int):
    return [
        RegexTokenizer(inputCol="address_text", outputCol="words", pattern="[^\\p{L}]+", minTokenLength=2),
        HashingTF(inputCol="words", outputCol="word_vec", numFeatures=hashed_words),
    ]


def _feature_stages(numeric: list[str], categorical=CATEGORICAL, hashed_words: int = 1 << 10):
    stages = _word_stages(hashed_words)
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep"))
    stages.append(
        OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical], outputCols=[f"{c}_oh" for c in categorical],
                      handleInvalid="keep")
    )
    stages.append(
        VectorAssembler(inputCols=["word_vec", *[f"{c}_oh" for c in categorical], *numeric], outputCol="features")
    )
    return stages


@dataclass
class Fitted:
    """A trained pipeline and its quality on the held-out rows."""

    model: PipelineModel
    holdout_quality: float
    holdout_rows: int


def type_label() -> Column:
    """The trimmed, lower-cased property type when it is one of the known types, else null."""
    t = F.lower(F.trim(F.col(PROPERTY_TYPE)))
    return F.when(t.isin(*PROPERTY_TYPES), t)


def fit_property_type(records: DataFrame, seed: int = 7) -> Fitted:
    """Train a multinomial logistic regression for the property type; quality is the share of
    held-out labelled rows predicted right."""
    labelled = features(records).withColumn("type_label", type_label()).filter(F.col("type_label").isNotNull())
    train, held = labelled.randomSplit([1 - HOLDOUT, HOLDOUT], seed=seed)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    indexer = StringIndexer(inputCol="type_label", outputCol="label").fit(train)
    stages = _feature_stages(
        ["rooms", "rooms_missing", "score", "score_missing", "log_area", "area_missing"],
        ("built_form", "tenure"),
        1 << 8,
    )
    lr = LogisticRegression(family="multinomial", maxIter=60, regParam=1e-2, elasticNetParam=0.0)
    back = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=indexer.labels)
    model = Pipeline(stages=[indexer, *stages, lr, back]).fit(train)
    train.unpersist()
    scored = model.transform(held).agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("predicted_type") == F.col("type_label")).cast("double")).alias("acc")
    ).first()
    return Fitted(model, float(scored["acc"] or 0.0), int(scored["n"]))


def predict_property_type(fitted: Fitted, records: DataFrame) -> DataFrame:
    """Every record with its predicted property type."""
    rows = features(records).withColumn("type_label", F.lit("flat"))
    return fitted.model.transform(rows).select(SOURCE_COLUMN, POSITION_COLUMN, "predicted_type")


def _area_stages(categorical: Sequence[str]):
    """Ten numbers per record, however many words and codes there are, as trees weigh every one of them
    for every record: the address words' linear estimate of the area, each code's mean, and the rest."""
    words = LinearRegression(featuresCol="word_vec", labelCol="label", predictionCol="words_area", regParam=1e-3, solver="normal")
    codes = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in categorical]
    means = TargetEncoder(
        inputCols=[f"{c}_ix" for c in categorical], outputCols=[f"{c}_mean" for c in categorical],
        labelCol="label", targetType="continuous", smoothing=10.0, handleInvalid="keep",
    )
    numbers = ["rooms", "rooms_missing", "score", "score_missing"]
    together = VectorAssembler(inputCols=["words_area", *[f"{c}_mean" for c in categorical], *numbers], outputCol="features")
    return [*_word_stages(1 << 8), words, *codes, means, together]


def fit_floor_area(records: DataFrame, seed: int = 7) -> Fitted:
    """Train gradient-boosted trees for the log floor area on records whose area reads as a
    finite number between 10 and 1000; quality is the median relative error on held-out rows."""
    rows = features(records).withColumn("type_code", _clean_code(PROPERTY_TYPE))
    training = rows.filter(F.col("area_value").isNotNull()).withColumn("label", F.log("area_value"))
    train, held = training.randomSplit([1 - HOLDOUT, HOLDOUT], seed=seed)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    prepare = Pipeline(stages=_area_stages((*CATEGORICAL, "type_code"))).fit(train)
    # The means keep their codes' description; without it, trees take them as the numbers they are.
    plain = {"ml_attr": {"num_attrs": len(prepare.stages[-1].getInputCols())}}
    ready = prepare.transform(train).select(F.col("features").alias("features", metadata=plain), "label").persist(StorageLevel.MEMORY_AND_DISK)
    ready.count()
    train.unpersist()
    trees = GBTRegressor(maxIter=20, maxDepth=5, stepSize=0.3, seed=seed).fit(ready)
    ready.unpersist()
    model = PipelineModel(stages=[*prepare.stages, trees])
    err = F.abs(F.exp("prediction") - F.col("area_value")) / F.col("area_value")
    scored = model.transform(held).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(err, 0.5, 10_000).alias("median")
    ).first()
    return Fitted(model, float(scored["median"] if scored["median"] is not None else 1.0), int(scored["n"]))


def predict_floor_area(fitted: Fitted, records: DataFrame) -> DataFrame:
    """Records whose area is null, blank or unreadable, with a positive predicted area."""
    missing = records.filter(~is_present(AREA) | lenient_float(AREA).isNull())
    rows = features(missing).withColumn("type_code", _clean_code(PROPERTY_TYPE))
    return fitted.model.transform(rows).select(
        SOURCE_COLUMN, POSITION_COLUMN, F.exp("prediction").cast("float").alias("predicted_area")
    )
