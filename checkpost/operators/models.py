"""Classifiers trained on past ledger stops.

They predict a stop's outcome or violation from the fields a request form
gives: gender, age, search and drug flags and the duration label. Training
is Spark ML (distributed feature encoding and a random forest, which can
use interactions such as drugs with search); quality is measured on a
held-out split against the majority-class baseline.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkpost.operators.dealing import deal_evenly

CATEGORICAL = ["driver_gender", "stop_duration"]
#: Training rows in a task, about: the forest keeps some 330 bytes for each and reads them again for every level of its trees.
TRAINING_ROWS = 250_000


def training_frame(ledger: DataFrame, target: str) -> DataFrame:
    """Feature columns and the label; rows with no label are left out."""
    return ledger.where(F.col(target).isNotNull()).select(
        *[F.coalesce(F.col(c), F.lit("(missing)")).alias(c) for c in CATEGORICAL],
        F.coalesce(F.col("driver_age").cast("double"), F.lit(-1.0)).alias("age"),
        F.col("driver_age").isNull().cast("double").alias("age_missing"),
        F.coalesce(F.col("search_conducted"), F.lit(False)).cast("double").alias("searched"),
        F.coalesce(F.col("drug_related_stop"), F.lit(False)).cast("double").alias("drugs"),
        F.col(target).alias("label_text"),
    )


def classifier_pipeline(trees: int = 40, depth: int = 8, seed: int = 42) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
                            handleInvalid="keep")
    label = StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="keep")
    features = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CATEGORICAL] + ["age", "age_missing", "searched", "drugs"], outputCol="features"
    )
    model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed)
    return Pipeline(stages=[*indexers, encoder, label, features, model])


def train_and_evaluate(ledger: DataFrame, target: str, seed: int = 42, test_fraction: float = 0.2):
    """Fit on a random split and score the held-out part. Returns (model, one-row report)."""
    data = training_frame(ledger, target)
    train, test = data.randomSplit([1 - test_fraction, test_fraction], seed=seed)
    train_rows = train.count()
    model = classifier_pipeline().fit(deal_evenly(train, train_rows, TRAINING_ROWS))
    scored = model.transform(test)
    acc = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored)
    majority = train.groupBy("label_text").count().orderBy(F.col("count").desc(), "label_text").limit(1)
    baseline = test.join(majority.select("label_text"), "label_text", "left_semi").count()
    n_test = test.count()
    spark = ledger.sparkSession
    report = spark.createDataFrame(
        [(target, train_rows, n_test, float(acc), (baseline / n_test) if n_test else None)],
        "target string, train_rows bigint, test_rows bigint, accuracy double, majority_baseline double",
    )
    return model, report
