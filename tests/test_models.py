import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from shoplens.ml import classification
from shoplens.ml.classification import accuracy, confusion_matrix, estimate_missing_satisfaction, fit_classifier, predict_satisfaction
from shoplens.ml.features import split_side, train_test_split
from shoplens.ml.pca import fit_pca, project
from shoplens.operators.master import missing_columns
from shoplens.schema import CUSTOMER_COLUMNS, CUSTOMER_SCHEMA
from shoplens.sources.tables import shoppers


def _customers(spark, n=400, seed=0):
    """Made-up shoppers in three planted groups; satisfaction follows spend."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        g = i % 3
        tier = ["Bronze", "Silver", "Gold"][g]
        spend = float(round([300, 700, 1300][g] + rng.normal(0, 30), 2))
        items = int([5, 12, 20][g] + rng.integers(-2, 3))
        level = ["Unsatisfied", "Neutral", "Satisfied"][g]
        rows.append((i, ["Male", "Female"][i % 2], int(20 + i % 50), ["A", "B", "C"][i % 3], tier, spend, items, 3.0 + g * 0.5, bool(i % 2), int(10 + g * 20), level))
    return spark.createDataFrame(rows, CUSTOMER_SCHEMA)


def test_split_is_stable_and_value_based(spark):
    df = _customers(spark, 2000)
    a = {r.customer_id: r.s for r in df.select("customer_id", split_side(df.columns).alias("s")).collect()}
    b = {r.customer_id: r.s for r in df.repartition(7).select("customer_id", split_side(df.columns).alias("s")).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert 0.15 < share < 0.25


def test_classifier_beats_majority_and_matrix_sums(spark):
    train, test = train_test_split(_customers(spark, 600))
    model = fit_classifier(train)
    preds = predict_satisfaction(model, test)
    acc = accuracy(preds).first()
    majority = train.groupBy("satisfaction_level").count().agg(F.max("count")).first()[0] / train.count()
    assert acc.accuracy >= majority
    cm = confusion_matrix(preds, list(model.stages[-2].labels)).collect()
    assert sum(r.n for r in cm) == acc.n_test
    assert len(cm) == 9


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 10)) @ rng.normal(size=(10, 10))
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "id bigint, features array<double>")
    mean, comps = fit_pca(df, "features", 10, 2)
    c = np.cov(x, rowvar=False)
    w, v = np.linalg.eigh(c)
    top = v[:, np.argsort(w)[::-1][:2]].T
    for a, b in zip(comps, top):
        b = b if b[np.argmax(np.abs(b))] > 0 else -b
        assert np.allclose(a, b, atol=1e-8)
    proj = project(df, mean, comps).select("pc1", "pc2").toPandas()
    assert abs(proj["pc1"].mean()) < 1e-8 and proj["pc1"].var() >= proj["pc2"].var()


def test_missing_satisfaction_is_estimated_from_complete_rows(spark, data_root):
    # Levels of every fifth complete customer are blanked, so that the estimates can be judged.
    rows = shoppers(spark, f"{data_root}/sf0.01").select(*CUSTOMER_COLUMNS)
    complete = rows.where(F.size(missing_columns()) == 0).dropDuplicates(["customer_id"])
    hidden = F.pmod(F.xxhash64("customer_id"), F.lit(5)) == 0
    blanked = complete.withColumn("satisfaction_level", F.when(hidden, " ").otherwise(F.col("satisfaction_level")))
    lacking = complete.limit(3).select(*[F.lit(None).cast(t).alias(n) if n != "customer_id" else F.lit(-1).cast(t).alias(n) for n, t in complete.dtypes])
    found = estimate_missing_satisfaction(blanked.union(lacking)).persist()
    assert found.where("customer_id = -1 and predicted is not null and not probably_at_risk").count() == 3
    assert found.where("probability < 0.33 or probability > 1").isEmpty()
    truth = complete.where(hidden).select("customer_id", "satisfaction_level")
    judged = found.join(truth, "customer_id")
    assert judged.count() == truth.count()
    most_frequent = truth.groupBy("satisfaction_level").count().agg(F.max("count")).first()[0]
    assert judged.where("predicted = satisfaction_level").count() >= 0.95 * most_frequent
    nothing = estimate_missing_satisfaction(lacking).collect()
    assert [(r.predicted, r.probability, r.probably_at_risk) for r in nothing] == [(None, None, False)] * 3


def test_cross_validation_prepares_each_fold_once(spark, monkeypatch):
    prepared = []
    index_strings = classification.index_strings
    monkeypatch.setattr(classification, "index_strings", lambda *a, **b: prepared.append(a) or index_strings(*a, **b))
    trees = {str(depth): DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=depth) for depth in (0, 3)}
    found = {r.model: r for r in classification.cross_validate(_customers(spark, 90), trees, folds=2).collect()}
    assert len(prepared) == 2
    assert found["3"].chosen and found["3"].accuracy == 1.0 and found["0"].accuracy < 0.5
    assert found["0"].n_rows == found["3"].n_rows == 90
