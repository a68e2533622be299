"""Sector prices against a plain loop, and the values that sectors share with the instruments' panel."""

from __future__ import annotations

import os

import pytest

from panelforge.plans.build import feature_panel_build_job, panel_build
from panelforge.plans.sectors import sector_closes, sector_panel_build_job
from tests.compare import same_rows


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_sector_prices_and_panel(spark, data_root, name):
    tables = os.path.join(data_root, name)
    build = panel_build(spark, tables)
    sectors = {r.ticker: r.sector for r in build.instruments.collect() if not r.is_benchmark and r.sector is not None}
    closes = {(r.ticker, r.month_end.year * 12 + r.month_end.month): r.close for r in build.month_close.collect()}
    returns: dict = {}
    for (ticker, month), close in closes.items():
        if ticker in sectors and (ticker, month - 1) in closes:
            returns.setdefault(sectors[ticker], {}).setdefault(month, []).append(close / closes[ticker, month - 1] - 1)
    expected = []
    for sector, months in returns.items():
        price = 1.0
        expected.append((sector, min(months) - 1, price))
        for month in sorted(months):
            price *= 1 + sum(months[month]) / len(months[month])
            expected.append((sector, month, price))
    found = sector_closes(build.month_close, build.instruments).collect()
    assert same_rows([(r.ticker, r.month_end.year * 12 + r.month_end.month, r.close) for r in found], expected) is None

    panel = sector_panel_build_job(spark, tables)
    shared = [c for c in panel.columns if c.startswith(("spy_", "rate", "policy", "volidx", "yield"))]
    months = {r.month_end: r for r in feature_panel_build_job(spark, tables).select("month_end", *shared).distinct().collect()}
    rows = panel.collect()
    assert rows and {r.sector for r in rows} <= set(sectors.values())
    for r in rows:
        if r.month_end in months:
            assert all(abs(r[c] - months[r.month_end][c]) < 1e-9 for c in shared)
