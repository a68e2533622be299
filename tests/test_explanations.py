"""Contributions of features to a score against all subsets of features, scored by the model itself."""

from __future__ import annotations

import math
import os
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from panelforge.config import Candidate, PanelSpec
from panelforge.operators import model as ML
from panelforge.operators.explain import contributions
from panelforge.plans import forecast

N_DENSE, N_LEVELS = 4, 4


def _log_odds(p: float) -> float:
    return math.log(p / (1 - p))


@pytest.mark.parametrize("depth", [1, 3])
def test_contributions_are_those_over_all_subsets(spark, depth):
    pick = random.Random(depth)
    made = [([pick.choice([0.0, 0.5, pick.random()]) for _ in range(N_DENSE)], pick.randrange(N_LEVELS)) for _ in range(60)]
    # The fourth feature is constant, so no tree can use it.
    made = [(f[:3] + [1.0], level) for f, level in made]
    label = [int(f[0] + f[1] * (level == 2) + (level == 1) * 0.6 > 0.6) for f, level in made]
    rows = [(f"t{k}", f"m{k}", *row, y) for k, (row, y) in enumerate(zip(made, label))]
    schema = "ticker string, month_end string, features array<double>, level_index int, target int"
    assembler = ML.FeatureAssembler(spark, N_LEVELS)
    table = spark.createDataFrame(rows, schema)
    model = ML.fit(ML.training_rows(assembler.transform(table), 1), Candidate(1, 8, 0.3, depth, 2))

    chosen = made[:3]
    found = contributions(model, table, table.where(F.col("ticker").isin("t0", "t1", "t2")), N_DENSE, ["ticker"]).collect()
    sets = [frozenset(c) for n in range(N_DENSE + 2) for c in combinations(range(N_DENSE + 1), n)]
    mixed = []
    for x, (features, level) in enumerate(chosen):
        for s, taken in enumerate(sets):
            for own, own_level in made:
                values = [features[k] if k in taken else own[k] for k in range(N_DENSE)]
                mixed.append((x, s, values, level if N_DENSE in taken else own_level))
    scored = ML.score(model, assembler.transform(spark.createDataFrame(mixed, "x int, s int, features array<double>, level_index int")))
    odds = F.avg(F.log(F.col("prob_up") / (1 - F.col("prob_up"))))
    worth = {(r.x, sets[r.s]): r.v for r in scored.groupBy("x", "s").agg(odds.alias("v")).collect()}
    assert len(found) == 3
    n = N_DENSE + 1
    for row in found:
        x = int(row.ticker[1:])
        assert row.base == pytest.approx(worth[x, frozenset()], abs=1e-9)
        for k in range(n):
            wanted = sum(
                math.factorial(len(s)) * math.factorial(n - len(s) - 1) / math.factorial(n) * (worth[x, s | {k}] - worth[x, s])
                for s in sets if k not in s
            )
            assert row.contributions[k] == pytest.approx(wanted, abs=1e-9)
        assert row.contributions[3] == 0


def test_explanations_add_up_to_the_forecast(spark, data_root):
    grid = (Candidate(1, 4, 0.1, 1, 5), Candidate(2, 6, 0.1, 2, 5))
    fitted = forecast.fit_forecast(spark, os.path.join(data_root, "sf0.01"), PanelSpec(grid=grid, known_before=forecast.AS_OF))
    rows = forecast.explained(spark, fitted).collect()
    assert len(rows) == 29 * fitted.scored.count() > 0
    assert len({(r.ticker, r.feature) for r in rows}) == len(rows) and len({r.base for r in rows}) == 1
    sums: dict[tuple, float] = {}
    for r in rows:
        assert (r.value is None) == (r.feature == "ETF")
        sums[r.ticker, r.base, r.prob_up] = sums.get((r.ticker, r.base, r.prob_up), 0) + r.contribution
    for (_, base, prob), total in sums.items():
        assert base + total == pytest.approx(_log_odds(prob), abs=1e-6)
