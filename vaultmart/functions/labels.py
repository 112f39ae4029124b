"""Business labels of the wide order table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# segment names, in rule order
SEGMENTS = ["Champions", "Loyal Customers", "Recent Customers", "Big Spenders", "At Risk", "Occasional Buyers"]
# order value tiers, highest first
VALUE_TIERS = ["High Value", "Mid Value", "Low Value"]
# product performance tiers, best first
PERFORMANCE_TIERS = ["Category Leader", "Top 3", "Top 10", "Standard"]


def rfm_segment(recency_days: Column, frequency_q: Column, monetary_q: Column) -> Column:
    """First matching rule wins; a NULL recency satisfies neither recency rule."""
    return (
        F.when((monetary_q == 4) & (frequency_q == 4), "Champions")
        .when((monetary_q >= 3) & (frequency_q >= 3), "Loyal Customers")
        .when(recency_days <= 30, "Recent Customers")
        .when(monetary_q == 4, "Big Spenders")
        .when(recency_days > 180, "At Risk")
        .otherwise("Occasional Buyers")
    )


def order_value_tier(amount: Column) -> Column:
    """>= 400 high, >= 150 mid, anything else (NULL and negative included) low."""
    return F.when(amount >= 400, "High Value").when(amount >= 150, "Mid Value").otherwise("Low Value")


def product_performance_tier(rank_in_category: Column) -> Column:
    return (
        F.when(rank_in_category == 1, "Category Leader")
        .when(rank_in_category <= 3, "Top 3")
        .when(rank_in_category <= 10, "Top 10")
        .otherwise("Standard")
    )
