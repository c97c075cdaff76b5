import random
from collections import Counter

import pytest
from comparison import rows_of

from shoplens.operators.drift import distances, value_counts


def apart(here, there):
    """Both distances by their definitions, over all values."""
    values = sorted(set(here) | set(there))
    if isinstance(values[0], str):
        return sum(abs(here.count(v) / len(here) - there.count(v) / len(there)) for v in values) / 2
    return max(abs(sum(x <= v for x in here) / len(here) - sum(x <= v for x in there) / len(there)) for v in values)


def test_distances_match_their_definitions(spark):
    draw = random.Random(3)
    rows = [(week, draw.choice("abc" if week else "bcd"), draw.randint(0, 9) * 1.5 + week, True) for week in range(4) for _ in range(60)]
    snapshot = [(draw.choice("abe"), draw.randint(-3, 12) * 1.5, False) for _ in range(80)]
    columns = ["city", "spend", "flag"]
    messages = spark.createDataFrame(rows, "week int, city string, spend double, flag boolean")
    customers = spark.createDataFrame(snapshot, "city string, spend double, flag boolean")
    found = distances(value_counts(messages, columns, ["week"]), value_counts(customers, columns), "week")
    want = []
    for week in range(4):
        for i, name in enumerate(columns[:2]):
            want.append((week, name, 60, apart([r[i + 1] for r in rows if r[0] == week], [r[i] for r in snapshot])))
        want.append((week, "flag", 60, 1.0))
    assert rows_of(found.select("week", "attribute", "n_rows", "distance")) == rows_of(want)
    nothing = distances(value_counts(messages, columns, ["week"]), value_counts(customers.limit(0), columns), "week")
    assert Counter(r.distance for r in nothing.collect()) == {None: 12}


@pytest.mark.parametrize("columns", [["city"], ["spend"]])
def test_no_messages(spark, columns):
    rows = spark.createDataFrame([], "week int, city string, spend double")
    assert distances(value_counts(rows, columns, ["week"]), value_counts(rows, columns), "week").isEmpty()
