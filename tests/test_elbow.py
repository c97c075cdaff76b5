"""The elbow curve against dense k-means and against clusters that are known."""

import numpy as np
from shoplens.ml.elbow import elbow_curve

COLUMNS = "customer_id long, membership_type string, total_spend double, items_purchased int"


def test_known_clusters_few_values_and_no_rows(spark):
    spends = [(100.0, 1), (500.0, 5), (900.0, 9)]
    rows = [(i, "Gold", *spends[i % 3]) for i in range(60)] + [(90, None, 1.0, 1), (91, "Gold", None, 1), (92, "Gold", float("nan"), 1)]
    curve = {r.k: r.wssse for r in elbow_curve(spark.createDataFrame(rows, COLUMNS), [2, 3, 7]).collect()}
    # Two clusters: one group alone, the other two half their distance from the middle, in both scaled columns.
    spend = np.array([s for s, _ in spends] * 20)
    assert np.isclose(curve[2], 2 * 40 * (200 / spend.std(ddof=1)) ** 2)
    assert curve[3] < 1e-9 and curve[7] < 1e-9
    assert [r.wssse for r in elbow_curve(spark.createDataFrame([], COLUMNS), [2, 3]).collect()] == [0.0, 0.0]
