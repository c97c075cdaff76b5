"""Satisfaction classifier: multinomial logistic regression on nine customer features.

The label (satisfaction level) is never among the features.  Categorical
features are indexed on the training rows, unseen values getting one extra
index; the label is indexed on the training rows only, and predictions are
mapped back to the label text.
"""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.customer import is_at_risk
from shoplens.ml.features import assemble_features, index_strings, scale_features
from shoplens.operators.master import missing_columns, stripped

LABEL = "satisfaction_level"
MODELS_AT_ONCE = 5
CLASSIFIER_CATEGORICAL = ["gender", "city", "membership_type"]
CLASSIFIER_FEATURES = [
    "age",
    "total_spend",
    "items_purchased",
    "discount_applied",
    "average_rating",
    "days_since_last_purchase",
    "gender_index",
    "city_index",
    "membership_type_index",
]


def classifier_pipeline(scale: bool = True, max_iter: int = 100, classifier: Estimator | None = None) -> Pipeline:
    """Preprocessing and a classifier, by default multinomial logistic regression."""
    label_indexer = StringIndexer(
        inputCol=LABEL, outputCol="label", stringOrderType="frequencyDesc", handleInvalid="error"
    )
    stages = [
        index_strings(CLASSIFIER_CATEGORICAL, invalid="keep"),
        assemble_features(CLASSIFIER_FEATURES, "raw_features"),
    ]
    if scale:
        stages.append(scale_features("raw_features", "features"))
    classifier = classifier or LogisticRegression(
        featuresCol="features" if scale else "raw_features",
        labelCol="label",
        family="multinomial",
        regParam=0.0,
        maxIter=max_iter,
    )
    return Pipeline(stages=[*stages, label_indexer, classifier])


def fit_classifier(train: DataFrame, scale: bool = True) -> PipelineModel:
    """Fit on the training rows; the label indexer sees only their classes."""
    return classifier_pipeline(scale).fit(train)


def predict_satisfaction(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted``: the class text of the model's prediction.

    The label is hidden from the model, so rows of a class that it never saw are predicted too.
    """
    labels = model.stages[-2].labels
    to_text = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    hidden = rows.withColumnRenamed(LABEL, "_truth")
    return to_text.transform(model.transform(hidden)).withColumnRenamed("_truth", LABEL)


def estimate_missing_satisfaction(rows: DataFrame) -> DataFrame:
    """The likely satisfaction of customers who gave none, learned from all complete rows.

    A number that such a customer lacks counts as the mean of the complete rows, and a
    missing text as one never seen.  Returns ``customer_id, days_since_last_purchase,
    predicted, probability, probably_at_risk``; without any complete row the
    prediction is null.
    """
    numeric = [c for c in CLASSIFIER_FEATURES if not c.endswith("_index")]
    asked = rows.where(F.coalesce(stripped(LABEL), F.lit("")) == "").withColumn("recency", F.col("days_since_last_purchase"))
    as_numbers = {c: F.col(c).cast("double") for c in numeric}
    complete = rows.where(F.size(missing_columns()) == 0).withColumns(as_numbers)
    # Rounded, so that the order in which rows are summed does not show.
    means = complete.agg(*[F.round(F.avg(c), 2).alias(c) for c in numeric]).first().asDict()
    if means[numeric[0]] is None:
        found = asked.withColumns({"predicted": F.lit(None).cast("string"), "likelihood": F.lit(None).cast("double")})
    else:
        predictions = predict_satisfaction(fit_classifier(complete), asked.withColumns(as_numbers).fillna(means))
        likelihood = F.get(vector_to_array("probability"), F.col("prediction").cast("int"))
        found = predictions.withColumn("likelihood", likelihood)
    return found.select(
        "customer_id",
        F.col("recency").alias("days_since_last_purchase"),
        "predicted",
        F.col("likelihood").alias("probability"),
        F.coalesce(is_at_risk(recency="recency", satisfaction="predicted"), F.lit(False)).alias("probably_at_risk"),
    )


def accuracy(predictions: DataFrame, label: str = LABEL, predicted: str = "predicted") -> DataFrame:
    """One row: test rows and the share predicted correctly."""
    return predictions.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.when(F.col(label) == F.col(predicted), 1.0).otherwise(0.0)).alias("accuracy"),
    )


def multiclass_accuracy(predictions: DataFrame) -> float:
    """The same share through MLlib's evaluator, on the indexed columns."""
    return float(
        MulticlassClassificationEvaluator(
            labelCol="label", predictionCol="prediction", metricName="accuracy"
        ).evaluate(predictions)
    )


def confusion_matrix(
    predictions: DataFrame,
    classes: list[str],
    label: str = LABEL,
    predicted: str = "predicted",
) -> DataFrame:
    """Counts per (true, predicted) class over every pair of classes, zeros included.

    The grid of classes is tiny and broadcast; the counts are one grouped
    aggregation over the predictions.
    """
    spark = predictions.sparkSession
    test_labels = predictions.select(F.col(label).alias("label")).distinct()
    train_classes = spark.createDataFrame([(c,) for c in classes], "label string")
    label_axis = train_classes.unionByName(test_labels).distinct()
    pred_axis = spark.createDataFrame([(c,) for c in classes], "predicted string")
    grid = label_axis.crossJoin(F.broadcast(pred_axis))
    counts = predictions.groupBy(F.col(label).alias("label"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return grid.join(counts, ["label", "predicted"], "left").select(
        "label", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def candidate_classifiers(seed: int = 42) -> dict[str, Estimator]:
    """The kinds of classifier to choose from, by name."""
    columns = {"featuresCol": "features", "labelCol": "label"}
    return {
        "logistic_regression": LogisticRegression(family="multinomial", maxIter=50, **columns),
        "decision_tree": DecisionTreeClassifier(maxDepth=8, seed=seed, **columns),
        "random_forest": RandomForestClassifier(numTrees=20, maxDepth=8, seed=seed, **columns),
    }


def cross_validate(rows: DataFrame, candidates: dict[str, Estimator], folds: int = 5, seed: int = 42) -> DataFrame:
    """Rows predicted, and the share predicted correctly, for each of ``candidates``; the best is ``chosen``.

    All rows of a customer are in one fold, so no model predicts a customer that it
    was trained on.  Of equally accurate candidates the first is chosen.
    """
    fold = F.pmod(F.xxhash64(F.lit(seed), "customer_id"), F.lit(folds))
    dealt = rows.withColumn("fold", fold).persist(StorageLevel.MEMORY_AND_DISK)

    def count_right(held_out: int) -> dict[str, int]:
        others, own = dealt.where(F.col("fold") != held_out), dealt.where(F.col("fold") == held_out)
        # The candidates differ in the last stage only, so the rows are prepared once for all of them.
        prepare = Pipeline(stages=classifier_pipeline().getStages()[:-1]).fit(others)
        prepared = prepare.transform(others).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
        right = {}
        for name, classifier in candidates.items():
            predicted = predict_satisfaction(PipelineModel([*prepare.stages, classifier.fit(prepared)]), own)
            right[name] = predicted.where(F.col(LABEL) == F.col("predicted")).count()
        prepared.unpersist()
        return right

    right = Counter(dict.fromkeys(candidates, 0))
    try:
        total = dealt.count()
        held_out = [r[0] for r in dealt.select("fold").distinct().collect()]
        # Each fit is a chain of short jobs, so several run side by side.
        with ThreadPoolExecutor(MODELS_AT_ONCE) as pool:
            for found in pool.map(inheritable_thread_target(rows.sparkSession)(count_right), held_out):
                right.update(found)
    finally:
        dealt.unpersist()
    best = max(right, key=right.get)
    table = [(name, total, n / total if total else None, name == best) for name, n in right.items()]
    return rows.sparkSession.createDataFrame(table, "model string, n_rows bigint, accuracy double, chosen boolean")
