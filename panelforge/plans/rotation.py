"""Sector rotation reports over saved model scores.

A model's probability that an instrument beats the benchmark next month is a
ranking signal: each month, hold the instruments it scores highest. These
jobs list every month's top picks per model run and measure, per split, how
the picks fared against the benchmark and against the whole scored universe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.config import PanelSpec
from panelforge.operators.ranking import top_k_per_group
from panelforge.operators.scaling import chronological_split
from panelforge.plans import training
from panelforge.plans.build import panel_build, panel_schema
from panelforge.sources.scores import latest_scores
from panelforge.sources.sinks import read_back
from panelforge.sources.tables import Tables

# Instruments held each month by the rotation.
TOP_K = 3

MONTH = ["run_id", "split", "month_end"]


def excess_next_return() -> Column:
    """The instrument's next-month return minus the benchmark's."""
    return (F.col("next_etf_ret") - F.col("next_spy_ret")).alias("excess_next_ret")


def scored_returns(spark: SparkSession, tables_dir: str, spec: PanelSpec = PanelSpec()) -> DataFrame:
    """Latest saved score per (run, instrument, month) with its split, label and excess next-month return.

    The excess return is the instrument's next-month return minus the
    benchmark's, the quantity the label compares with zero.
    """
    clean = panel_build(spark, tables_dir, spec).clean_panel
    rows = chronological_split(clean, spec.splits).select("ticker", "month_end", "split", "target", excess_next_return())
    scores = latest_scores(Tables(spark, tables_dir).model_scores)
    return scores.join(rows, ["ticker", "month_end"], "inner")


def rotation_picks(scored: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per (run, month) the k highest-scored instruments, ties to the smaller ticker."""
    order = [F.col("prob_up").desc(), F.col("ticker").asc()]
    top = top_k_per_group(scored, ["run_id", "month_end"], order, k)
    return top.select("run_id", "month_end", "rank", "ticker", "prob_up", "split", "target", "excess_next_ret")


def rotation_backtest(scored: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per (run, split): hit rate and mean excess return of the monthly picks against the universe.

    Both sides reduce to one row per (run, split, month) first (partial
    aggregates and a partial group limit before their shuffles), so the final
    join and aggregate run over run-by-month sized tables.
    """
    universe = scored.groupBy(*MONTH).agg(
        F.count(F.lit(1)).alias("n_all"),
        F.sum("target").alias("hits_all"),
        F.avg("excess_next_ret").alias("excess_all"),
    )
    picks = (
        rotation_picks(scored, k)
        .groupBy(*MONTH)
        .agg(
            F.count(F.lit(1)).alias("n_picks"),
            F.sum("target").alias("hits_picks"),
            F.avg("excess_next_ret").alias("excess_picks"),
        )
    )
    monthly = universe.join(picks, MONTH, "inner")
    return (
        monthly.groupBy("run_id", "split")
        .agg(
            F.count(F.lit(1)).alias("months"),
            F.sum("n_picks").alias("picks"),
            (F.sum("hits_picks") / F.sum("n_picks")).alias("hit_rate"),
            (F.sum("hits_all") / F.sum("n_all")).alias("base_rate"),
            F.avg("excess_picks").alias("mean_excess_picks"),
            F.avg("excess_all").alias("mean_excess_universe"),
        )
        .withColumn("excess_spread", F.col("mean_excess_picks") - F.col("mean_excess_universe"))
    )


def excess_returns(panel: DataFrame) -> DataFrame:
    """Next-month return over the benchmark's per panel row."""
    return panel.select("ticker", "month_end", excess_next_return())


def refit_rotation_backtest_in(spark: SparkSession, run_folder: str, spec: PanelSpec = PanelSpec()) -> DataFrame:
    """The rotation backtest of the refit winner's probabilities over every split.

    ``run_folder`` holds the stored panel and splits; the tuned model is
    shared with the other model jobs of the application. The rows carry the
    winning candidate's run id.
    """
    tuned = training.tune(spark, run_folder, spec)
    panel = read_back(spark, f"{run_folder}/panel_build/panel", panel_schema(spec))
    scored = (
        tuned.scored.join(excess_returns(panel), ["ticker", "month_end"], "inner")
        .withColumn("run_id", F.lit(tuned.best.run_id).cast("int"))
    )
    return rotation_backtest(scored)


def rotation_picks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model run's top three instruments per month by saved probability."""
    return rotation_picks(scored_returns(spark, tables_dir))


def rotation_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each run's monthly top-three basket did against the benchmark and the universe, per split."""
    return rotation_backtest(scored_returns(spark, tables_dir))


def refit_rotation_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the refit winning model's monthly top-three baskets did, per split."""
    return refit_rotation_backtest_in(spark, training.prepared_folder(spark, tables_dir))
