"""Small hand-made shopper rows with odd values: nulls, NaN, repeats,
trailing spaces, lower case and out-of-range ages (all made up for the tests)."""

import math

from shoplens.schema import CUSTOMER_SCHEMA

ROWS = [
    (1, "Female", 29, "Eastvale", "Gold", 1200.50, 60, 4.5, True, 10, "Satisfied"),
    (2, "Male", 35, "Eastvale", "Silver", 600.00, 12, 3.9, False, 45, "Unsatisfied"),
    (3, "Male", 50, "Eastvale ", "Bronze", 200.00, 5, 2.0, False, 31, "Unsatisfied"),
    (4, "Female", 51, "Larkmoor", "gold", 1000.00, 51, 4.0, True, 30, "Neutral"),
    (5, None, None, "Larkmoor", "Platinum", None, None, math.nan, None, None, None),
    (6, "Female", 130, None, "Bronze", math.nan, 3, 3.0, True, 90, "unsatisfied"),
    (6, "Female", 130, None, "Bronze", math.nan, 3, 3.0, True, 90, "unsatisfied"),
    (7, "Male", 8, "Sainte-Élise", "Gold", -15.25, 0, 1.0, False, 60, "Unsatisfied"),
    (7, "Male", 8, "Sainte-Élise", "Gold", 1500.10, 70, 1.0, False, 2, "Satisfied"),
    (8, "Male", 60, "Larkmoor", "Silver", 1000.01, None, 5.0, False, 0, "Satisfied "),
]


def shopper_frame(spark):
    return spark.createDataFrame(ROWS, CUSTOMER_SCHEMA)
