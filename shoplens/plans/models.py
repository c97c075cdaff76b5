"""Model jobs: preprocessing, clusters, the satisfaction classifier, the
isolation forest and PCA.  Each query is a function of (spark, data_dir)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.ml.classification import (
    LABEL,
    accuracy,
    candidate_classifiers,
    classifier_pipeline,
    confusion_matrix,
    cross_validate,
    estimate_missing_satisfaction,
    fit_classifier,
    predict_satisfaction,
)
from shoplens.ml.clustering import (
    cluster_customers,
    cluster_profiles,
    cluster_report,
    cluster_samples,
    cluster_sizes,
    scaled_cluster_features,
    silhouette,
)
from shoplens.ml.elbow import elbow_curve
from shoplens.ml.features import (
    CLUSTER_FEATURES,
    as_array,
    feature_scales,
    fit_preprocessing,
    frequency_indexes,
    load_pipeline,
    save_pipeline,
    split_side,
    train_test_split,
)
from shoplens.ml.forest import Forest, fit_isolation_forest, load_forest, save_forest, score_anomalies
from shoplens.ml.pca import project_pca
from shoplens.operators.cleaning import drop_incomplete
from shoplens.schema import CUSTOMER_COLUMNS
from shoplens.session import new_work_dir
from shoplens.sources.tables import shoppers

SEED = 42


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_incomplete(shoppers(spark, data_dir).select(*CUSTOMER_COLUMNS))


def split_rows(spark: SparkSession, data_dir: str, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    return train_test_split(complete_rows(spark, data_dir), (0.8, 0.2), seed)


def string_index_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency_indexes(complete_rows(spark, data_dir)).select(
        "customer_id", "gender_index", "city_index", "membership_type_index", "satisfaction_level_index"
    )


def scaled_cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaled_cluster_features(shoppers(spark, data_dir)).select("customer_id", "features", "scaled")


def split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = complete_rows(spark, data_dir)
    return rows.select("customer_id", split_side(rows.columns, SEED, 0.8).alias("split"))


def preprocessing_scales(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the preprocessing on the training rows, save it, load it back and report its scales."""
    train, _ = split_rows(spark, data_dir)
    path = model_dir or f"{new_work_dir(spark, 'preprocessing')}/model"
    save_pipeline(fit_preprocessing(train), path)
    loaded = load_pipeline(path)
    return spark.createDataFrame(feature_scales(loaded), "position int, name string, std double")


def kmeans_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    assigned, _ = cluster_customers(shoppers(spark, data_dir), 4, SEED)
    return assigned.select("customer_id", F.col("prediction").cast("int").alias("prediction"))


def elbow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return elbow_curve(shoppers(spark, data_dir), range(2, 11), SEED)


def silhouette_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of the four clusters, measured on the unscaled features."""
    assigned, _ = cluster_customers(shoppers(spark, data_dir), 4, SEED)
    value = silhouette(assigned, "features")
    return spark.createDataFrame([(value,)], "silhouette double")


def sample_report(spark: SparkSession, data_dir: str) -> DataFrame:
    assigned, _ = cluster_customers(shoppers(spark, data_dir), 4, SEED)
    return cluster_samples(assigned.withColumn("prediction", F.col("prediction").cast("int")), 5).select(
        "prediction", "customer_id", "membership_type", "total_spend", "items_purchased"
    )


def cluster_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Four clusters: per-cluster report, plus silhouette and samples written alongside."""
    out = out_dir or new_work_dir(spark, "cluster-report")
    assigned, _ = cluster_customers(shoppers(spark, data_dir), 4, SEED)
    assigned = assigned.withColumn("prediction", F.col("prediction").cast("int"))
    assigned.write.parquet(f"{out}/assigned")
    assigned = spark.read.parquet(f"{out}/assigned")
    spark.createDataFrame([(silhouette(assigned, "features"),)], "silhouette double").write.parquet(
        f"{out}/silhouette"
    )
    cluster_samples(assigned, 5).select(
        "prediction", "customer_id", "membership_type", "total_spend", "items_purchased"
    ).write.parquet(f"{out}/samples")
    return cluster_report(assigned)


def cluster_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and their share of all clustered customers, per k-means cluster."""
    assigned, _ = cluster_customers(shoppers(spark, data_dir), 4, SEED)
    sizes = cluster_sizes(assigned.withColumn("prediction", F.col("prediction").cast("int")))
    return sizes.select(
        F.col("prediction").alias("cluster"), F.col("n_rows").alias("customers"), (F.col("share") * 100).alias("percent")
    )


def cluster_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample sd, min and max of each clustering feature per k-means cluster."""
    assigned, _ = cluster_customers(shoppers(spark, data_dir), 4, SEED)
    return cluster_profiles(
        assigned.withColumn("prediction", F.col("prediction").cast("int")), CLUSTER_FEATURES
    ).withColumnRenamed("prediction", "cluster")


def highest_spending_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer row of the k-means cluster with the highest mean spend, as a target group."""
    assigned, _ = cluster_customers(shoppers(spark, data_dir), 4, SEED)
    means = assigned.groupBy("prediction").agg(F.avg("total_spend").alias("mean"))
    top = means.agg(F.max_by("prediction", "mean")).first()[0]
    columns = ["customer_id", "city", "membership_type", "total_spend", "items_purchased"]
    return assigned.where(F.col("prediction") == F.lit(top)).select(*columns)


def missing_satisfaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted satisfaction of customers who gave none, to find those at risk whom the at-risk report cannot see."""
    return estimate_missing_satisfaction(shoppers(spark, data_dir).select(*CUSTOMER_COLUMNS))


@dataclass
class Classified:
    predictions: DataFrame
    classes: list[str]


def classify_test_rows(spark: SparkSession, data_dir: str) -> Classified:
    train, test = split_rows(spark, data_dir)
    model = fit_classifier(train, scale=True)
    preds = predict_satisfaction(model, test)
    return Classified(preds, list(model.stages[-2].labels))


def satisfaction_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    c = classify_test_rows(spark, data_dir)
    return c.predictions.select("customer_id", F.col(LABEL).alias("label"), "predicted")


def satisfaction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy(classify_test_rows(spark, data_dir).predictions)


def satisfaction_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    c = classify_test_rows(spark, data_dir)
    return confusion_matrix(c.predictions, c.classes)


def satisfaction_classifier_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predictions for the held-out rows; accuracy and confusion matrix written alongside."""
    out = out_dir or new_work_dir(spark, "satisfaction-classifier")
    c = classify_test_rows(spark, data_dir)
    preds = c.predictions.select("customer_id", F.col(LABEL).alias(LABEL), "predicted")
    preds.write.parquet(f"{out}/predictions")
    preds = spark.read.parquet(f"{out}/predictions")
    accuracy(preds).write.parquet(f"{out}/accuracy")
    confusion_matrix(preds, c.classes).write.parquet(f"{out}/confusion_matrix")
    return preds.select("customer_id", F.col(LABEL).alias("label"), "predicted")


def satisfaction_model_choice(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Cross-validated accuracy of three kinds of classifier.

    The most accurate kind is trained on all complete rows and saved to ``model_dir``.
    """
    rows = complete_rows(spark, data_dir)
    candidates = candidate_classifiers(SEED)
    report = cross_validate(rows, candidates, folds=5, seed=SEED)
    chosen = report.where("chosen").first()["model"]
    path = model_dir or f"{new_work_dir(spark, 'satisfaction-model')}/model"
    save_pipeline(classifier_pipeline(classifier=candidates[chosen]).fit(rows), path)
    return report


@dataclass
class AnomalyModels:
    preprocessing: PipelineModel
    forest: Forest
    train: DataFrame
    test: DataFrame


def preprocessed(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("features", as_array("scaled_features"))


def fit_anomaly_models(spark: SparkSession, data_dir: str, split: bool = True) -> AnomalyModels:
    """Preprocessing and forest fitted on the training rows (all complete rows without ``split``)."""
    if split:
        train, test = split_rows(spark, data_dir)
    else:
        train = complete_rows(spark, data_dir)
        test = train.limit(0)
    model = fit_preprocessing(train)
    forest = fit_isolation_forest(preprocessed(model, train).select("features"), "features", seed=SEED)
    return AnomalyModels(model, forest, train, test)


def forest_nodes(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the forest, save it with its threshold, and return the saved node table."""
    m = fit_anomaly_models(spark, data_dir)
    path = model_dir or f"{new_work_dir(spark, 'forest')}/forest"
    save_forest(m.forest, path)
    return load_forest(spark, path).nodes


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label every complete row with the forest fitted on the training rows."""
    m = fit_anomaly_models(spark, data_dir)
    rows = preprocessed(m.preprocessing, complete_rows(spark, data_dir))
    return score_anomalies(rows, m.forest, "features", "score", "anomaly").select(
        "customer_id", "score", "anomaly"
    )


def anomalous_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the complete rows the forest labels anomalous, with their scores, for review."""
    m = fit_anomaly_models(spark, data_dir)
    rows = preprocessed(m.preprocessing, complete_rows(spark, data_dir))
    scored = score_anomalies(rows, m.forest, "features", "score", "anomaly")
    return scored.filter(F.col("anomaly") == -1).select(*CUSTOMER_COLUMNS, "score")


def pca_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows on the first two principal components of the training features."""
    m = fit_anomaly_models(spark, data_dir)
    train = preprocessed(m.preprocessing, m.train)
    test = score_anomalies(preprocessed(m.preprocessing, m.test), m.forest, "features", "score", "anomaly")
    return project_pca(train, test, 2, "features", 10).select("customer_id", "pc1", "pc2", "anomaly")
