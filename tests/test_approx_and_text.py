"""Reports without a SQL twin, checked against brute-force pandas versions."""

from __future__ import annotations

import math
import os
import unicodedata

import pandas as pd
import pytest

from data_folder import data_dir
from shipshape.plans import analytics_jobs as n

SCALES = ["sf0.01", "odd"]


def _read(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def _key(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


@pytest.mark.parametrize("scale", SCALES)
def test_city_spelling_variants(spark, scale):
    root = os.path.join(data_dir(), scale)
    got = {(_key(r.state), r.normal_city, r.raw_city): r.n_ids
           for r in n.city_spelling_variants(spark, root).collect()}

    def normal(city: str) -> str:
        decomposed = unicodedata.normalize("NFD", city)
        stripped = "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))
        return " ".join(stripped.lower().split())

    c = _read(root, "shop_customers")
    s = _read(root, "shop_sellers")
    ids = pd.concat([
        pd.DataFrame({"state": c.customer_state, "raw": c.customer_city, "id": "c" + c.customer_id}),
        pd.DataFrame({"state": s.seller_state, "raw": s.seller_city, "id": "s" + s.seller_id}),
    ]).dropna(subset=["raw"]).drop_duplicates()
    ids["state"] = ids["state"].map(_key)
    want = {}
    per_raw = ids.groupby(["state", "raw"], dropna=False)["id"].nunique()
    groups: dict = {}
    for (state, raw), cnt in per_raw.items():
        groups.setdefault((_key(state), normal(raw)), []).append((raw, cnt))
    for (state, norm), spellings in groups.items():
        if len(spellings) >= 2:
            for raw, cnt in spellings:
                want[(state, norm, raw)] = cnt
    assert got == want
    assert want, "the data should contain spelling variants"


@pytest.mark.parametrize("scale", SCALES)
def test_approx_buyers_within_five_percent(spark, scale):
    root = os.path.join(data_dir(), scale)
    c = _read(root, "shop_customers")
    exact = c.groupby(c.customer_state.map(_key), dropna=False).customer_unique_id.nunique()
    got = {_key(r.customer_state): r.est_buyers for r in n.approx_buyers_by_state(spark, root).collect()}
    assert set(got) == {_key(k) for k in exact.index}
    for state, count in exact.items():
        assert abs(got[_key(state)] - count) <= 0.05 * count


@pytest.mark.parametrize("scale", SCALES)
def test_delivery_hour_quantiles_within_rank_bounds(spark, scale):
    root = os.path.join(data_dir(), scale)
    o = _read(root, "shop_orders").drop_duplicates()
    o = o[(o.order_status == "delivered") & o.order_purchase_timestamp.notna()
          & o.order_delivered_customer_date.notna()]
    c = _read(root, "shop_customers")[["customer_id", "customer_state"]].drop_duplicates()
    pairs = o.merge(c, on="customer_id")
    pairs["h"] = (pairs.order_delivered_customer_date - pairs.order_purchase_timestamp).dt.total_seconds() / 3600
    got = {_key(r.customer_state): r for r in n.approx_delivery_hours_quantiles(spark, root).collect()}

    def exact_at(values, x):
        values = sorted(values)
        k = max(1, math.ceil(x * len(values) - 1e-12))
        return values[k - 1]

    for state, grp in pairs.groupby(pairs.customer_state.map(_key), dropna=False):
        row = got[_key(state)]
        assert row.n_orders == len(grp)
        for q, value in ((0.5, row.p50_hours), (0.9, row.p90_hours)):
            lo = exact_at(grp.h, max(q - 0.01, 0.0))
            hi = exact_at(grp.h, min(q + 0.01, 1.0))
            assert lo - 1e-9 <= value <= hi + 1e-9


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_sellers(spark, scale):
    root = os.path.join(data_dir(), scale)
    items = _read(root, "order_items")
    share = items.seller_id.value_counts() * 100.0 / len(items)
    got = {r.seller_id: r.est_share_pct for r in n.approx_heavy_sellers(spark, root).collect()}
    assert set(share[share >= 1.0].index) <= set(got)
    for seller, pct in got.items():
        assert share[seller] >= 0.9
        assert abs(pct - share[seller]) <= 0.1
