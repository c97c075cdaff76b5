"""Column expressions over the shopper record.

All of these are native Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age-group labels used by every segment report.
UNDER_35 = "Under 35"
BETWEEN_35_50 = "Between 35-50"
OVER_50 = "Over 50"

# Satisfaction levels mapped to scores: top, middle and bottom level.
DEFAULT_SATISFACTION_SCORES: dict[str, int] = {"Satisfied": 3, "Neutral": 2, "Unsatisfied": 1}

# Membership tiers mapped to ordinal codes.
MEMBERSHIP_CODES: dict[str, int] = {"Bronze": 0, "Silver": 1, "Gold": 2}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: str | Column) -> Column:
    """The value, or null when it is NaN, so that aggregates skip it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


# Money is summed as exact decimals, so totals and means do not depend on the
# order in which rows or micro-batches arrive.
MONEY_SUM_TYPE = "decimal(38,12)"


def money_sums(c: str | Column) -> tuple[Column, Column]:
    """The exact decimal sum, and apart from it the double sum of values that a decimal cannot hold.

    The second one is null unless there are such values: infinite, very large or
    very small ones.  Only null and NaN are skipped.
    """
    c = finite(c)
    fits = (c == 0) | ((F.abs(c) < 1e15) & (F.abs(c) >= 1e-6))
    return F.sum(F.when(fits, c).try_cast(MONEY_SUM_TYPE)), F.sum(F.when(~fits, c))


def add_money(exact: Column, beyond: Column) -> Column:
    """Both sums of ``money_sums`` as one double."""
    return F.when(beyond.isNull(), exact.cast("double")).otherwise(F.coalesce(exact.cast("double"), F.lit(0.0)) + beyond)


def exact_sum(c: str | Column) -> Column:
    """Sum of the values as a double; it does not depend on their order unless some do not fit a decimal."""
    return add_money(*money_sums(c))


def exact_mean(c: str | Column) -> Column:
    """Mean of the values as a double, from the same sums."""
    exact, beyond = money_sums(c)
    count = F.count(finite(c))
    return F.when(beyond.isNull(), F.try_divide(exact, count).cast("double")).otherwise(F.try_divide(add_money(exact, beyond), count))


def age_group(age: str | Column = "age") -> Column:
    """Under 35, 35 to 50 inclusive, and everything else (null included)."""
    age = _col(age)
    return (
        F.when(age < 35, F.lit(UNDER_35))
        .when(age.between(35, 50), F.lit(BETWEEN_35_50))
        .otherwise(F.lit(OVER_50))
    )


def spend_tier(spend: str | Column = "total_spend", items: str | Column = "items_purchased") -> Column:
    """Premium / High / Medium / Low by spend and items; first match wins.

    A null spend gives null, as does spend above 1000 with unknown items,
    because the Premium test cannot be decided.  NaN fails every comparison
    and lands in Low (Spark orders NaN above all numbers, so it is tested
    explicitly).
    """
    spend, items = _col(spend), _col(items)
    return (
        F.when(spend.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(spend), F.lit("Low"))
        .when((spend > 1000) & items.isNull(), F.lit(None).cast("string"))
        .when((spend > 1000) & (items > 50), F.lit("Premium"))
        .when(spend > 500, F.lit("High"))
        .when(spend > 200, F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )


def satisfaction_score(
    level: str | Column = "satisfaction_level",
    mapping: Mapping[str, int] | None = None,
) -> Column:
    """Exact-match score of a satisfaction level; anything else, null included, is 0."""
    level = _col(level)
    mapping = DEFAULT_SATISFACTION_SCORES if mapping is None else mapping
    expr = None
    for text, score in mapping.items():
        expr = (F.when if expr is None else expr.when)(level == F.lit(text), F.lit(int(score)))
    return (expr.otherwise(F.lit(0)) if expr is not None else F.lit(0)).cast("int")


def customer_value(
    age: str | Column = "age",
    spend: str | Column = "total_spend",
    score: str | Column = "satisfaction_score",
) -> Column:
    """Age-weighted blend of spend and satisfaction score; null for a null age or spend."""
    age, spend, score = _col(age), _col(spend), _col(score)
    return (
        F.when(age.isNull() | spend.isNull(), F.lit(None).cast("double"))
        .when(age < 30, spend * 0.5 + score * 10)
        .when(age < 60, spend * 0.8 + score * 5)
        .otherwise(spend * 0.3 + score * 8)
        .cast("double")
    )


def membership_code(membership: str | Column = "membership_type") -> Column:
    """Bronze 0, Silver 1, Gold 2; any other text or null gives null."""
    membership = _col(membership)
    expr = None
    for text, code in MEMBERSHIP_CODES.items():
        expr = (F.when if expr is None else expr.when)(membership == F.lit(text), F.lit(code))
    return expr.cast("int")


def is_at_risk(
    days: int = 30,
    level: str = "Unsatisfied",
    recency: str | Column = "days_since_last_purchase",
    satisfaction: str | Column = "satisfaction_level",
) -> Column:
    """Recency strictly above ``days`` and exactly the given satisfaction level."""
    return (_col(recency) > F.lit(days)) & (_col(satisfaction) == F.lit(level))
