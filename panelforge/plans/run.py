"""The whole job, from raw quotes and economic rows to reports, resumable by stage.

Stages run in order, each reading what the previous one stored:

1. ``panel``: validate and quarantine inputs, store the clean panel and the
   feature list;
2. ``splits``: store scaled splits (partitioned by split), scaler statistics,
   profile and class balance;
3. ``reports``: tune on Train/Validation, refit the winner on Train, store the
   tuning, metrics and importance reports.

A finished stage writes a small record; a new run on the same folder skips
recorded stages and starts at the first unfinished one. Every stage writes
with overwrite, so rerunning a stage replaces its outputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelforge.config import PanelSpec
from panelforge.plans.build import build_panel_to
from panelforge.plans.evaluation import METRICS_SCHEMA
from panelforge.plans.splits import store_model_splits
from panelforge.plans.training import train_and_report_in
from panelforge.session import new_run_folder
from panelforge.sources.sinks import read_back
from panelforge.streaming.state import path_exists

STAGES = ("panel", "splits", "reports")

STAGE_SCHEMA = T.StructType(
    [T.StructField("stage", T.StringType()), T.StructField("finished_at", T.TimestampNTZType())]
)


def stage_done(spark: SparkSession, run_folder: str, stage: str) -> bool:
    return path_exists(spark, f"{run_folder}/_stages/{stage}/_SUCCESS")


def record_stage(spark: SparkSession, run_folder: str, stage: str) -> None:
    row = spark.createDataFrame([(stage, dt.datetime.now())], STAGE_SCHEMA)
    row.coalesce(1).write.mode("overwrite").parquet(f"{run_folder}/_stages/{stage}")


def run_all(
    spark: SparkSession,
    tables_dir: str,
    run_folder: str,
    spec: PanelSpec = PanelSpec(),
    stop_after: str | None = None,
) -> DataFrame | None:
    """Run the unfinished stages; ``stop_after`` ends the run after that stage, as a stop would.

    Returns the refit winner's metrics per split once the last stage is done.
    """
    steps = {
        "panel": lambda: build_panel_to(spark, tables_dir, f"{run_folder}/panel_build", spec),
        "splits": lambda: store_model_splits(spark, f"{run_folder}/panel_build", f"{run_folder}/model_splits", spec),
        "reports": lambda: train_and_report_in(spark, run_folder, spec),
    }
    for stage in STAGES:
        if not stage_done(spark, run_folder, stage):
            steps[stage]()
            record_stage(spark, run_folder, stage)
        if stop_after == stage:
            break
    if not stage_done(spark, run_folder, STAGES[-1]):
        return None
    fields = [f for f in METRICS_SCHEMA.fields if f.name != "run_id"]
    return read_back(spark, f"{run_folder}/reports/metrics", T.StructType(fields), fmt="csv")


def end_to_end_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job in a new run folder: stored panel, splits, tuned model and reports."""
    return run_all(spark, tables_dir, new_run_folder(spark, "end_to_end"))
