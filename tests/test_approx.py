"""Approximate aggregates stay inside their stated error bounds."""

from __future__ import annotations


import numpy as np
import pytest

from loadstar.plans import orders as od

from conftest import duck, existing_scale
from loadstar.plans.sqltext import number


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_buyers_within_five_percent(spark, data_dir, scale):
    base = existing_scale(data_dir, scale)
    exact = dict(duck(base).execute(
        "SELECT substr(prt_path, 8), COUNT(DISTINCT user_id) FROM order_lines GROUP BY 1").fetchall())
    got = {r["p_date"]: r["buyers"] for r in od.approx_daily_buyers(spark, base).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, day


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_quantiles_rank_error(spark, data_dir, scale):
    base = existing_scale(data_dir, scale)
    prices = {}
    for wh, p in duck(base).execute(f"SELECT warehouse_id, {number('price')} FROM order_lines").fetchall():
        if p is not None:
            prices.setdefault(wh, []).append(p)
    rows = {r["warehouse_id"]: r for r in od.approx_price_quantiles(spark, base).collect()}
    for wh, values in prices.items():
        v = np.sort(np.array(values))
        r = rows[wh]
        assert r["n"] == len(v)
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo, hi = np.searchsorted(v, est, "left"), np.searchsorted(v, est, "right")
            target = q * len(v)
            assert lo - 0.01 * len(v) - 1 <= target <= hi + 0.01 * len(v) + 1
