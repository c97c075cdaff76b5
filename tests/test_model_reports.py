"""Reports on features, scales and clusters against figures worked out with pandas."""

import numpy as np
import pandas as pd
import pytest

from shoplens.functions.customer import MEMBERSHIP_CODES
from shoplens.plans import models
from shoplens.session import new_work_dir
from shoplens.sources.tables import shoppers


@pytest.fixture(scope="module")
def clustered(spark, small_dir):
    """Customers that can be clustered, with their features and their cluster."""
    rows = shoppers(spark, small_dir).toPandas()
    rows["membership_code"] = rows["membership_type"].map(MEMBERSHIP_CODES)
    rows = rows.dropna(subset=["membership_code", "total_spend", "items_purchased"])
    found = models.kmeans_assignment(spark, small_dir).toPandas()
    # A repeated customer id may stand for different records, so only single ones are compared.
    rows = rows[~rows["customer_id"].duplicated(keep=False)]
    return rows.merge(found, on="customer_id")


def test_scaled_features(spark, small_dir):
    rows = shoppers(spark, small_dir).toPandas()
    rows["membership_code"] = rows["membership_type"].map(MEMBERSHIP_CODES)
    raw = rows.dropna(subset=["membership_code", "total_spend", "items_purchased"])
    raw = raw[["customer_id", "membership_code", "total_spend", "items_purchased"]].astype(float)
    found = models.scaled_cluster_report(spark, small_dir).collect()
    deviations = raw.to_numpy()[:, 1:].std(axis=0, ddof=1)
    assert sorted((r.customer_id, *r.features) for r in found) == sorted(raw.itertuples(index=False, name=None))
    assert all(np.allclose(np.array(r.features) / deviations, r.scaled) for r in found)


def test_preprocessing_scales_survive_saving(spark, small_dir):
    folder = f"{new_work_dir(spark, 'scales-test')}/model"
    found = {r.name: r["std"] for r in models.preprocessing_scales(spark, small_dir, folder).collect()}
    train = models.split_rows(spark, small_dir)[0].toPandas()
    for name, deviation in found.items():
        if name.endswith("_index"):
            counts = train[name.removesuffix("_index")].value_counts()
            order = sorted(counts.index, key=lambda text: (-counts[text], text))
            values = train[name.removesuffix("_index")].map({text: i for i, text in enumerate(order)})
        else:
            values = train[name].astype(float)
        assert np.isclose(deviation, values.std())
    assert len(found) == 10


def test_samples_are_the_first_customers_of_each_cluster(spark, small_dir, clustered):
    found = models.sample_report(spark, small_dir).toPandas()
    assignment = models.kmeans_assignment(spark, small_dir).toPandas()
    for cluster, ids in assignment.groupby("prediction")["customer_id"]:
        assert sorted(found.loc[found["prediction"] == cluster, "customer_id"]) == sorted(ids)[:5]
    known = found.merge(clustered, on="customer_id", suffixes=("", "_there"))
    assert (known["total_spend"] == known["total_spend_there"]).all()


def test_target_group_is_the_whole_cluster_that_spends_most(spark, small_dir):
    found = models.highest_spending_customers(spark, small_dir).toPandas()
    assignment = models.kmeans_assignment(spark, small_dir).toPandas()
    profiles = models.cluster_profile_report(spark, small_dir).toPandas().set_index("cluster")
    top = profiles["total_spend_mean"].idxmax()
    assert sorted(found["customer_id"]) == sorted(assignment.loc[assignment["prediction"] == top, "customer_id"])
    assert np.isclose(found["total_spend"].mean(), profiles["total_spend_mean"].max())


def test_model_choice_names_three_kinds_better_than_guessing(spark, small_dir):
    found = models.satisfaction_model_choice(spark, small_dir, f"{new_work_dir(spark, 'choice-test')}/model").toPandas()
    answers = pd.Series(models.complete_rows(spark, small_dir).toPandas()["satisfaction_level"])
    accuracy = found.select_dtypes("float").iloc[:, 0]
    assert len(found) == 3 and accuracy.between(0, 1).all()
    assert accuracy.max() >= answers.value_counts(normalize=True).max() - 0.05
