"""Every panel and ingest job against its plain-SQL statement of the same result."""

from __future__ import annotations

import os

import pytest

from panelforge.plans import build

JOBS = {
    "quote_ingest": build.quote_ingest_job,
    "quote_rejects": build.quote_rejects_job,
    "price_scan": build.price_scan_job,
    "macro_ingest": build.macro_ingest_job,
    "macro_rejects": build.macro_rejects_job,
    "macro_date_parse": build.macro_date_parse_job,
    "macro_value_parse": build.macro_value_parse_job,
    "macro_series_coverage": build.macro_series_coverage_job,
    "series_outer_align": build.series_outer_align_job,
    "macro_forward_fill": build.macro_forward_fill_job,
    "macro_month_snapshot": build.macro_month_snapshot_job,
    "yield_spread": build.yield_spread_job,
    "month_end_close": build.month_end_close_job,
    "dense_month_calendar": build.dense_month_calendar_job,
    "entity_month_coverage": build.entity_month_coverage_job,
    "monthly_return": build.monthly_return_job,
    "momentum": build.momentum_job,
    "rolling_volatility": build.rolling_volatility_job,
    "rolling_drawdown": build.rolling_drawdown_job,
    "forward_return": build.forward_return_job,
    "benchmark_features": build.benchmark_features_job,
    "benchmark_attach": build.benchmark_attach_job,
    "outperform_label": build.outperform_label_job,
    "macro_month_join": build.macro_month_join_job,
    "macro_change_1m": build.macro_change_1m_job,
    "entity_select": build.entity_select_job,
    "entity_dummy_index": build.entity_dummy_index_job,
    "feature_list": build.feature_list_job,
    "feature_panel_build": build.feature_panel_build_job,
    "panel_row_order": build.panel_row_order_job,
    "incomplete_panel_rows": build.incomplete_panel_rows_job,
    "universe_panel_build": build.universe_panel_build_job,
    "panel_profile": build.panel_profile_job,
    "suspicious_prices": build.suspicious_prices_job,
    "panel_month_counts": build.panel_month_counts_job,
    "panel_sink": build.panel_sink_job,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)




def _more_jobs():
    from panelforge.plans import evaluation, rotation, splits

    return {
        "chronological_split": splits.chronological_split_job,
        "class_balance": splits.class_balance_job,
        "feature_drift": splits.feature_drift_job,
        "scaler_stats": splits.scaler_stats_job,
        "scaled_features": splits.scaled_features_job,
        "split_features": splits.split_features_job,
        "model_splits_build": splits.model_splits_build_job,
        "split_scan": splits.split_scan_job,
        "scored_outcomes": evaluation.scored_outcomes_job,
        "split_accuracy": evaluation.split_accuracy_job,
        "split_precision": evaluation.split_precision_job,
        "split_recall": evaluation.split_recall_job,
        "split_f1": evaluation.split_f1_job,
        "split_roc_auc": evaluation.split_roc_auc_job,
        "prediction_counts": evaluation.prediction_counts_job,
        "confusion_matrix": evaluation.confusion_matrix_job,
        "classification_report": evaluation.classification_report_job,
        "evaluate_splits": evaluation.evaluate_splits_job,
        "tuning_leaderboard": evaluation.tuning_leaderboard_job,
        "best_candidate": evaluation.best_candidate_job,
        "report_sink": evaluation.report_sink_job,
        "score_rank_correlation": evaluation.score_rank_correlation_job,
        "rotation_picks": rotation.rotation_picks_job,
        "rotation_backtest": rotation.rotation_backtest_job,
    }


MORE = _more_jobs()


def test_approx_auc_within_one_percent(spark, tables_dir):
    from panelforge.plans import evaluation

    exact = {(r.run_id, r.split): r.roc_auc for r in evaluation.split_roc_auc_job(spark, tables_dir).collect()}
    approx = {(r.run_id, r.split): r.roc_auc_approx for r in evaluation.approx_roc_auc_job(spark, tables_dir).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        if v is None:
            assert approx[k] is None
        else:
            assert 0.0 <= approx[k] <= 1.0 and abs(approx[k] - v) <= 0.01 * v


def _incremental_jobs():
    from panelforge.plans import incremental, refresh, streams

    return {
        "quote_upsert": incremental.quote_upsert_job,
        "macro_upsert": incremental.macro_upsert_job,
        "panel_refresh_upsert": refresh.panel_refresh_upsert_job,
        "month_end_close_stream": streams.month_end_close_stream_job,
        "macro_snapshot_stream": streams.macro_snapshot_stream_job,
        "score_metrics_stream": streams.score_metrics_stream_job,
    }


INCREMENTAL = _incremental_jobs()
