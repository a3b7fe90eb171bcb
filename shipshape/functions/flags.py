"""The three KPI flags of the fact table.

A null operand never makes a flag null: every comparison with a null falls to
0, so cancelled, undelivered and unreviewed rows stay in every denominator.
Status must be exactly ``delivered`` (case and blanks count), and delivery is
compared with the estimate on full timestamps, so a delivery at 14:00 on the
estimated day (estimate at midnight) is late.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIVERED = "delivered"
SATISFIED_MIN_SCORE = 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_on_time(status: Column | str = "order_status",
               delivered: Column | str = "order_delivered_customer_date",
               estimated: Column | str = "order_estimated_delivery_date") -> Column:
    """True when delivered on or before the estimate; null when unknown."""
    return (_col(status) == DELIVERED) & (_col(delivered) <= _col(estimated))


def is_satisfied(score: Column | str = "review_score", threshold: int = SATISFIED_MIN_SCORE) -> Column:
    return _col(score) >= threshold


def flag(predicate: Column) -> Column:
    """1 where the predicate holds, else 0 (also when it is null)."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def on_time_flag(status="order_status", delivered="order_delivered_customer_date",
                 estimated="order_estimated_delivery_date") -> Column:
    return flag(is_on_time(status, delivered, estimated))


def satisfied_flag(score="review_score", threshold: int = SATISFIED_MIN_SCORE) -> Column:
    return flag(is_satisfied(score, threshold))


def perfect_order_flag(status="order_status", delivered="order_delivered_customer_date",
                       estimated="order_estimated_delivery_date", score="review_score",
                       threshold: int = SATISFIED_MIN_SCORE) -> Column:
    return flag(is_on_time(status, delivered, estimated) & is_satisfied(score, threshold))
