"""Jobs from the clean panel to stored, scaled, profiled model splits.

The stored splits keep the keys and the label beside the feature array, so
features and labels can never be paired by position, and they are written
partitioned by split so that reading one split prunes the others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.config import PanelSpec
from panelforge.operators.drift import ks_distance
from panelforge.operators.scaling import chronological_split, scaled_array, scaler_stats, unscaled_array
from panelforge.plans.build import build_panel_to, panel_build, panel_schema
from panelforge.operators.encoding import dense_feature_names
from panelforge.plans.panel import panel_columns, panel_profile
from panelforge.session import new_run_folder
from panelforge.sources.sinks import read_back, write_table

SPLIT_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("month_end", T.DateType()),
        T.StructField("split", T.StringType()),
        T.StructField("target", T.IntegerType()),
        T.StructField("level_index", T.IntegerType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
    ]
)

SPLIT_COLUMNS = [f.name for f in SPLIT_ROWS_SCHEMA.fields]


def class_balance(split_rows: DataFrame) -> DataFrame:
    """Rows, positive labels and their share per split."""
    return split_rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("target") == 1).alias("n_positive"),
        (F.count_if(F.col("target") == 1) / F.count(F.lit(1))).alias("positive_share"),
    )


@dataclass
class ModelSplits:
    """Split rows of a clean panel with scaled features and the scaler statistics."""

    split_panel: DataFrame
    scaled: DataFrame
    stats: DataFrame
    dense_features: list[str]


def make_model_splits(spark: SparkSession, clean: DataFrame, levels: DataFrame, spec: PanelSpec) -> ModelSplits:
    """Split the clean panel by date and standardize with training statistics."""
    dense = dense_feature_names(spec)
    split_panel = chronological_split(clean, spec.splits)
    train = split_panel.where(F.col("split") == spec.splits[0][0])
    stats, dense_values = scaler_stats(spark, train, dense, levels)
    scaled = split_panel.select(
        "ticker", "month_end", "split", "target", "level_index", scaled_array(dense_values).alias("features")
    )
    return ModelSplits(split_panel, scaled, stats, dense)


def chronological_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean panel rows tagged Train, Validation or Test by inclusive date ranges."""
    spec = PanelSpec()
    clean = panel_build(spark, tables_dir, spec).clean_panel
    return chronological_split(clean, spec.splits).select("ticker", "month_end", "split", "target")


def class_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    spec = PanelSpec()
    clean = panel_build(spark, tables_dir, spec).clean_panel
    return class_balance(chronological_split(clean, spec.splits))


def feature_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each dense feature's distribution in the later splits lies from the training split's."""
    spec = PanelSpec()
    clean = panel_build(spark, tables_dir, spec).clean_panel
    train, *later = [name for name, _, _ in spec.splits]
    return ks_distance(chronological_split(clean, spec.splits), dense_feature_names(spec), "split", train, later)


def _splits_of(spark: SparkSession, tables_dir: str, spec: PanelSpec) -> ModelSplits:
    build = panel_build(spark, tables_dir, spec)
    return make_model_splits(spark, build.clean_panel, build.levels, spec)


def scaler_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population scale of every feature over training rows only."""
    return _splits_of(spark, tables_dir, PanelSpec()).stats


def scaled_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every split row's dense features standardized with the training statistics."""
    return _splits_of(spark, tables_dir, PanelSpec()).scaled


def split_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unscaled dense features and label of the test split."""
    spec = PanelSpec()
    clean = panel_build(spark, tables_dir, spec).clean_panel
    test = chronological_split(clean, spec.splits).where(F.col("split") == spec.splits[2][0])
    dense = dense_feature_names(spec)
    return test.select("ticker", "month_end", "target", "level_index", unscaled_array(dense).alias("features"))


def store_model_splits(spark: SparkSession, panel_folder: str, folder: str, spec: PanelSpec = PanelSpec()) -> DataFrame:
    """From a stored clean panel, store scaled splits, statistics and profile; return the splits."""
    clean = read_back(spark, f"{panel_folder}/panel", panel_schema(spec))
    levels = spark.read.parquet(f"{panel_folder}/feature_list")
    levels = levels.where(F.col("feature_index") > len(dense_feature_names(spec))).select(
        "feature", (F.col("feature_index") - F.lit(len(dense_feature_names(spec)))).alias("level_index")
    )
    ms = make_model_splits(spark, clean, levels, spec)
    write_table(ms.scaled, f"{folder}/splits", partition_by=["split"])
    write_table(ms.stats, f"{folder}/scaler_stats")
    write_table(panel_profile(clean, len(panel_columns(spec))), f"{folder}/panel_profile")
    write_table(class_balance(ms.split_panel), f"{folder}/class_balance")
    return read_splits(spark, f"{folder}/splits")


def read_splits(spark: SparkSession, path: str, split: str | None = None) -> DataFrame:
    """Stored split rows; naming a split reads only that partition."""
    df = spark.read.parquet(path)
    if split is not None:
        df = df.where(F.col("split") == F.lit(split))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SPLIT_ROWS_SCHEMA.fields])


def model_splits_build_to(spark: SparkSession, tables_dir: str, folder: str, spec: PanelSpec = PanelSpec()) -> DataFrame:
    build_panel_to(spark, tables_dir, f"{folder}/panel_build", spec)
    return store_model_splits(spark, f"{folder}/panel_build", f"{folder}/model_splits", spec)


def model_splits_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the clean panel, then the scaled splits, statistics and profile; return the splits."""
    return model_splits_build_to(spark, tables_dir, new_run_folder(spark, "model_splits"))


def split_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload only the stored Validation split, as model scoring does."""
    folder = new_run_folder(spark, "split_scan")
    model_splits_build_to(spark, tables_dir, folder)
    return read_splits(spark, f"{folder}/model_splits/splits", "Validation").drop("split")
