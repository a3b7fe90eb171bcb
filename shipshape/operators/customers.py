"""Buyer behaviour: repeat purchases and monthly cohorts.

A buyer is a ``customer_unique_id``; each order belongs to the buyers of the
customer rows with its ``customer_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.functions import flags
from shipshape.functions.rates import pct


def buyer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (buyer, state, order_id, purchase timestamp) of every order with a known customer."""
    o = orders.select("order_id", "customer_id", "order_purchase_timestamp").distinct()
    c = customers.select("customer_id", F.col("customer_unique_id").alias("buyer"),
                         "customer_state").distinct()
    return o.join(c, "customer_id", "inner").drop("customer_id").distinct()


def repeat_rate(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers, repeat buyers (two or more distinct orders in all) and their
    share per customer state; a buyer seen in several states counts in each."""
    bo = buyer_orders(orders, customers)
    per_buyer = bo.select("buyer", "order_id").distinct().groupBy("buyer").agg(
        F.count(F.lit(1)).alias("n_orders"))
    states = bo.select("buyer", "customer_state").distinct()
    per_state = states.join(per_buyer, "buyer", "inner").groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("n_orders") >= 2).alias("repeat_buyers"))
    return per_state.select("customer_state", "buyers", "repeat_buyers",
                            pct("repeat_buyers", "buyers").alias("repeat_pct"))


def _month_index(c):
    return F.year(c) * 12 + F.month(c)


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Active buyers per (first-purchase month, months since it)."""
    bo = buyer_orders(orders, customers).select("buyer", "order_purchase_timestamp").distinct()
    first = bo.groupBy("buyer").agg(F.min("order_purchase_timestamp").alias("first_purchase"))
    active = (bo.join(first, "buyer", "inner")
              .select("buyer",
                      F.trunc(F.to_date("first_purchase"), "month").alias("cohort_month"),
                      (_month_index("order_purchase_timestamp") - _month_index("first_purchase"))
                      .cast("int").alias("months_since"))
              .distinct())
    return active.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_buyers"))


def return_after_first_order(orders: DataFrame, reviews: DataFrame, customers: DataFrame, days: int = 180) -> DataFrame:
    """Buyers who order again within ``days`` days of their first order, by how that one went.

    Of orders bought at the same moment the lowest order_id is the first. Buyers whose first
    order is younger than ``days`` days at the latest purchase are left out, so that all are
    followed equally long.
    """
    bought = buyer_orders(orders, customers).select(
        "buyer", F.struct(F.col("order_purchase_timestamp").alias("at"), "order_id").alias("order")).distinct()
    span = F.make_dt_interval(F.lit(days))
    latest = orders.select(F.max("order_purchase_timestamp")).scalar()
    first = (bought.groupBy("buyer").agg(F.min("order").alias("first"))
             .where(F.col("first.at") + span <= latest))
    returned = (F.col("order") != F.col("first")) & (F.col("order.at") <= F.col("first.at") + span)
    followed = bought.join(first, "buyer").groupBy("buyer").agg(
        F.first("first.order_id").alias("order_id"), F.max(returned.cast("int")).alias("returned"))
    on_time = orders.groupBy("order_id").agg(F.min(flags.on_time_flag()).alias("on_time"))
    satisfied = reviews.groupBy("order_id").agg(F.max(flags.satisfied_flag()).alias("satisfied"))
    per_outcome = (followed.join(on_time, "order_id").join(satisfied, "order_id", "left")
                   .groupBy((F.col("on_time") == 1).alias("first_on_time"),
                            (F.coalesce("satisfied", F.lit(0)) == 1).alias("first_satisfied"))
                   .agg(F.count("*").alias("buyers"), F.sum("returned").alias("returned_buyers")))
    return per_outcome.withColumn("return_pct", pct("returned_buyers", "buyers"))
