"""The labelled monthly panel of whole sectors, each the average of its instruments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.config import PanelSpec
from panelforge.plans.build import panel_build, panel_schema
from panelforge.plans.panel import PanelBuild
from panelforge.session import new_run_folder
from panelforge.sources.sinks import read_back, write_table


def sector_closes(month_close: DataFrame, instruments: DataFrame) -> DataFrame:
    """Month-end prices of sectors, in the layout of the month-end resampling with the sector as ``ticker``.

    A sector's return is the plain average over its instruments with a close in
    both months, so a listing or delisting alone never moves the price. The
    price is 1 in the month before the first return.
    """
    members = instruments.where(~F.col("is_benchmark") & F.col("sector").isNotNull()).select("ticker", "sector")
    months = Window.partitionBy("ticker").orderBy("month_end")
    returns = (
        month_close.join(members, "ticker")
        .withColumn("before", F.lag(F.struct("month_end", "close")).over(months))
        .where(F.col("before.month_end") == F.last_day(F.add_months("month_end", -1)))
        .groupBy(F.col("sector").alias("ticker"), "month_end")
        .agg(F.avg(F.col("close") / F.col("before.close") - 1).alias("ret"))
    )
    growth = F.exp(F.sum(F.log1p("ret")).over(months.rowsBetween(Window.unboundedPreceding, 0)))
    grown = returns.select("ticker", "month_end", growth.alias("close"))
    first = grown.groupBy("ticker").agg(F.last_day(F.add_months(F.min("month_end"), -1)).alias("month_end"))
    prices = first.withColumn("close", F.lit(1.0)).unionByName(grown)
    return prices.withColumn("last_trade_date", F.col("month_end"))


def sector_build(instruments_build: PanelBuild) -> PanelBuild:
    """The panel build with sectors for instruments, over the same months and beside the same benchmark."""
    instruments, closes = instruments_build.instruments, instruments_build.month_close
    benchmark = instruments.where("is_benchmark").select("ticker", "is_benchmark")
    sectors = instruments.where(~F.col("is_benchmark") & F.col("sector").isNotNull())
    entities = sectors.select(F.col("sector").alias("ticker"), "is_benchmark").distinct().unionByName(benchmark)
    own = closes.join(benchmark.select("ticker"), "ticker", "left_semi")
    prices = sector_closes(closes, instruments).unionByName(own)
    series, spec = instruments_build.series_values, instruments_build.spec
    return PanelBuild(None, entities, series, spec, month_close=prices, span=instruments_build.span)


def sector_panel_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean panel of all sectors, stored with a header and read back."""
    spec = PanelSpec()
    folder = new_run_folder(spark, "sector_panel") + "/panel"
    write_table(sector_build(panel_build(spark, tables_dir, spec)).clean_panel, folder, fmt="csv")
    return read_back(spark, folder, panel_schema(spec), fmt="csv").withColumnRenamed("ticker", "sector")
