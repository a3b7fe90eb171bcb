"""The hand-sized order set shared by several tests: every flag rule, with
values worked out by hand. Made up for the tests."""

from __future__ import annotations

import datetime as dt

from shipshape import schemas

EST = dt.datetime(2018, 1, 10)
EARLY = dt.datetime(2018, 1, 8, 10)
BUY = dt.datetime(2018, 1, 2, 9)

# (order, status, delivered, lines as (seller, product), scores)
ORDERS = [
    ("o1", "delivered", EARLY, [("s1", "p1"), ("s2", "p2")], [5]),
    ("o2", "delivered", EST, [("s1", "p1")], [4]),                         # on the deadline: on time
    ("o3", "delivered", dt.datetime(2018, 1, 10, 14), [("s1", "p1")], [5]),  # same day, later: late
    ("o4", "delivered", None, [("s2", "p2")], [3]),
    ("o5", "canceled", EARLY, [("s2", "p3")], [4]),
    ("o6", "delivered", EARLY, [("s1", "p3")], []),
    ("o7", "delivered", EARLY, [("s1", "p1"), ("s2", "p2")], [2, 5]),
    ("o8", "delivered", EARLY, [], [5]),
    ("o9", "Delivered", EARLY, [("s9", "p9")], [None]),
]


def build(spark):
    orders = spark.createDataFrame(
        [(o, f"c{o}", st, BUY, None, None, d, EST) for o, st, d, _, _ in ORDERS], schemas.ORDERS)
    lines = [(o, n + 1, p, s, EST, 10.0, 1.0) for o, _, _, ls, _ in ORDERS for n, (s, p) in enumerate(ls)]
    lines.append(("o99", 1, "p1", "s1", EST, 10.0, 1.0))
    items = spark.createDataFrame(lines, schemas.ORDER_ITEMS)
    reviews = spark.createDataFrame(
        [(f"r{o}{k}", o, sc, None, None, EST) for o, _, _, _, scs in ORDERS for k, sc in enumerate(scs)],
        schemas.ORDER_REVIEWS)
    sellers = spark.createDataFrame([("s1", "01000", "sao paulo", "SP"), ("s1", "01001", "sao paulo", "SP"),
                                     ("s2", "20000", "rio", "RJ")], schemas.SELLERS)
    products = spark.createDataFrame([("p1", "toys", 1.0, 1.0, 1.0, 1.0), ("p2", "toys", 1.0, 1.0, 1.0, 1.0),
                                      ("p3", None, 1.0, 1.0, 1.0, 1.0)], schemas.PRODUCTS)
    return orders, items, reviews, sellers, products
