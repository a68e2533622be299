"""Features known at a month's end equal those of a full build over only the rows that had arrived by then."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from panelforge.config import PanelSpec
from panelforge.operators.encoding import dense_feature_names
from panelforge.plans.build import feature_panel_build_job, panel_build
from panelforge.plans.point_in_time import PointInTimeBuild, point_in_time_panel_job
from panelforge.sources.tables import Tables
from tests.compare import same_rows

CUT_OFFS = [dt.datetime(2016, 3, 1), dt.datetime(2018, 10, 1), dt.datetime(2021, 4, 1), dt.datetime(2025, 7, 1)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_features_equal_a_build_of_what_had_arrived(spark, data_root, name):
    tables = os.path.join(data_root, name)
    panel = point_in_time_panel_job(spark, tables).persist()
    final = feature_panel_build_job(spark, tables)
    features = dense_feature_names()
    outcomes = ["next_etf_ret", "next_spy_ret", "target", "level_index"]
    compared = 0
    for cut_off in CUT_OFFS:
        month = (cut_off - dt.timedelta(days=1)).date()
        then = panel_build(spark, tables, PanelSpec(known_before=cut_off)).full_panel
        expected = then.where(F.col("month_end") == month).dropna(subset=features).select("ticker", *features)
        outcome = panel_build(spark, tables).full_panel.where(F.col("month_end") == month).select("ticker", *outcomes)
        expected = expected.join(outcome.dropna(), "ticker").collect()
        found = panel.where(F.col("month_end") == month).select("ticker", *features, *outcomes).collect()
        assert same_rows(found, expected) is None
        compared += len(found)
    assert compared > 0
    assert panel.count() > 0.8 * final.count()


def test_late_rows_change_no_earlier_features(spark, sf_small):
    """Made-up corrections, loaded long after the prices they correct."""
    t = Tables(spark, sf_small)
    late = dt.datetime(2020, 6, 15)
    quotes = t.price_quotes.where(F.col("loaded_at") < F.lit(late))
    corrections = quotes.where(F.col("trade_date") > dt.date(2018, 1, 1)).select(
        *[
            {
                "quote_id": F.col("quote_id") + 10**12,
                "adj_close": F.col("adj_close") * 1.5,
                "loaded_at": F.lit(late),
            }.get(c, F.col(c)).alias(c)
            for c in quotes.columns
        ]
    )
    observations = t.macro_observations.where(F.col("published_at") < F.lit(late))
    features = ["ticker", "month_end", *dense_feature_names()]

    def known(rows):
        panel = PointInTimeBuild(rows, t.instruments, observations).full_panel
        return panel.where(F.col("month_end") < dt.date(2020, 6, 1)).select(*features).dropna().collect()

    before = known(quotes)
    assert before and same_rows(known(quotes.unionByName(corrections)), before) is None
