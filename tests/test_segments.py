from comparison import rows_of
from customer_rows import shopper_frame

from shoplens.operators.cleaning import at_risk_customers, drop_incomplete, young_customer_count
from shoplens.operators.segments import city_segments, customer_segments, items_by_city_and_tier


def test_complete_rows_drop_nulls_and_nan(spark):
    kept = drop_incomplete(shopper_frame(spark))
    assert sorted(r.customer_id for r in kept.collect()) == [1, 2, 3, 4, 7, 7]


def test_segments_of_complete_rows(spark):
    got = rows_of(customer_segments(drop_incomplete(shopper_frame(spark))))
    assert got == rows_of(
        [
            ("Bronze", "Between 35-50", "Eastvale ", 200.0, 5),
            ("Gold", "Under 35", "Eastvale", 1200.5, 60),
            ("Gold", "Under 35", "Sainte-Élise", (1500.10 - 15.25) / 2, 70),
            ("Silver", "Between 35-50", "Eastvale", 600.0, 12),
            ("gold", "Over 50", "Larkmoor", 1000.0, 51),
        ]
    )


def test_segments_keep_null_age_as_over_50(spark):
    got = {(r.membership_type, r.age_group) for r in customer_segments(shopper_frame(spark)).collect()}
    assert ("Platinum", "Over 50") in got
    assert ("Bronze", "Over 50") in got


def test_city_segments_skip_nan_and_group_null(spark):
    got = {r.city: (r.avg_total_spend, r.total_items_purchased) for r in city_segments(shopper_frame(spark)).collect()}
    assert got[None] == (None, 6)
    assert got["Eastvale "] == (200.0, 5)
    assert got["Larkmoor"][1] == 51
    assert abs(got["Larkmoor"][0] - 1000.005) < 1e-9


def test_at_risk_is_strict_and_exact(spark):
    ids = sorted(r.customer_id for r in at_risk_customers(shopper_frame(spark)).collect())
    assert ids == [2, 3, 7]


def test_young_count(spark):
    r = young_customer_count(shopper_frame(spark)).first()
    assert (r.n_rows, r.n_under_30) == (10, 3)


def test_items_by_city_and_tier_sums_age_groups(spark):
    got = {(r.city, r.membership_type): r.total_items_purchased for r in items_by_city_and_tier(shopper_frame(spark)).collect()}
    assert got[("Sainte-Élise", "Gold")] == 70
    assert got[("Larkmoor", "Platinum")] is None
