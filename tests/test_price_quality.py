"""Suspicious prices: measured against plain medians, and sorted once for each row."""

from __future__ import annotations

import datetime as dt
import random
from statistics import median

from panelforge.operators.price_quality import LIMIT, NEIGHBOURS, suspicious_prices


def test_suspicious_prices_sort_each_neighbourhood_once(spark):
    pick = random.Random(3)
    prices = {t: [round(pick.uniform(9, 11) * pick.choice([1, 1, 1, 1, 3]), 2) for _ in range(n)] for t, n in (("a", 60), ("b", 4))}
    rows = [(t, dt.date(2020, 1, 1) + dt.timedelta(k), p) for t, known in prices.items() for k, p in enumerate(known)]
    found = suspicious_prices(spark.createDataFrame(rows, "ticker string, trade_date date, adj_close double"))
    wanted = set()
    for t, day, p in rows:
        k = (day - dt.date(2020, 1, 1)).days
        around = prices[t][max(0, k - NEIGHBOURS) : k + NEIGHBOURS + 1]
        middle = median(around)
        deviation = median(abs(other - middle) for other in around)
        if abs(p - middle) > LIMIT * deviation:
            wanted.add((t, day, p, middle, deviation))
    assert wanted and {tuple(r) for r in found.collect()} == wanted
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sort_array(") + plan.count("array_sort(") == 2
