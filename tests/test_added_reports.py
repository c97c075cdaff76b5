"""Vertex degrees, cluster sizes and profiles, the anomalous-row review list and segment affinity."""

import re

import pytest
from comparison import rows_of
from pyspark.sql import functions as F
from shoplens.plans import models


def test_anomalous_rows_are_the_rows_labelled_anomalous(spark, small_dir):
    flagged = models.anomalous_customers(spark, small_dir)
    labelled = models.anomaly_report(spark, small_dir).filter(F.col("anomaly") == -1)
    assert rows_of(flagged.select("customer_id", "score")) == rows_of(labelled.select("customer_id", "score"))
    total = models.complete_rows(spark, small_dir).count()
    assert 0 < flagged.count() < total


def test_cluster_size_report_covers_every_clustered_customer(spark, small_dir):
    got = models.cluster_size_report(spark, small_dir).collect()
    assigned = models.kmeans_assignment(spark, small_dir)
    assert sum(r.customers for r in got) == assigned.count()
    assert sum(r.percent for r in got) == pytest.approx(100.0)
    assert [r.cluster for r in got] == sorted(r.cluster for r in got)
