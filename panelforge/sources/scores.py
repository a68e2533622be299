"""Saved model scores: the latest score of each run, instrument and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_scores(scores: DataFrame) -> DataFrame:
    """Per (run_id, ticker, month_end) the latest non-null score.

    Rows without a probability are dropped first; the latest scored_at wins,
    ties to the larger score_id.
    """
    winner = F.max(F.struct("scored_at", "score_id", "prob_up"))
    return (
        scores.where(F.col("prob_up").isNotNull())
        .groupBy("run_id", "ticker", "month_end")
        .agg(winner.alias("_w"))
        .select("run_id", "ticker", "month_end", F.col("_w.prob_up").alias("prob_up"))
    )
