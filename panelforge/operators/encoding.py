"""Identity indicators of the modelled entities and the ordered feature list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.config import PanelSpec
from panelforge.operators.windows import FEATURE_SUFFIXES
from panelforge.session import work_root


def entity_levels(entities: DataFrame, spec: PanelSpec = PanelSpec(), col: str = "ticker") -> DataFrame:
    """One row per entity: its 0-based level in code-point order and its indicator feature name.

    Level 0 gets no indicator (drop-first encoding), so its feature is NULL
    and its rows are 0 in every indicator. Entities are dealt out by ranges of
    their code, numbered within each range, and shifted by the sizes of the
    ranges before it. The ranges are checkpointed, because drawing them a
    second time could give others.
    """
    work_root(entities.sparkSession)
    ranges = (
        entities.where(F.col(col).isNotNull())
        .select(col)
        .distinct()
        .repartitionByRange(col)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint()
    )
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(col)) - 1
    levels = ranges.withColumn("_place", place).join(offsets, "_range")
    levels = levels.select(col, (F.col("_offset") + F.col("_place")).cast("int").alias("level_index"))
    feature = F.when(F.col("level_index") > 0, F.concat(F.lit(spec.dummy_prefix), F.col(col)))
    return levels.withColumn("feature", feature)


def dense_feature_names(spec: PanelSpec = PanelSpec()) -> list[str]:
    """Features materialized as panel columns, in model order."""
    entity = [spec.entity_prefix + s for s in FEATURE_SUFFIXES]
    bench = [spec.benchmark_prefix + s for s in FEATURE_SUFFIXES]
    # The entity and benchmark returns lead the list, then the remaining
    # entity block, then the remaining benchmark block, then economic levels
    # and their one-month changes.
    return [entity[0], bench[0]] + entity[1:] + bench[1:] + spec.level_columns + spec.change_columns


def feature_list(spark: SparkSession, levels: DataFrame, spec: PanelSpec = PanelSpec()) -> DataFrame:
    """Ordered feature names: dense features, then one indicator per level above 0."""
    dense = dense_feature_names(spec)
    schema = T.StructType([T.StructField("feature_index", T.IntegerType()), T.StructField("feature", T.StringType())])
    head = spark.createDataFrame([(i + 1, f) for i, f in enumerate(dense)], schema)
    tail = levels.where(F.col("feature").isNotNull()).select(
        (F.col("level_index") + F.lit(len(dense))).cast("int").alias("feature_index"), "feature"
    )
    return head.unionByName(tail)
