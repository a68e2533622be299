"""Parsing, quarantine and revision handling of delivered economic observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.functions import parse_decimal, parse_iso_date

REJECT_BAD_DATE = "bad_date"

SERIES_COLUMNS = ["series_code", "obs_date", "value", "published_at"]


def parse_observations(obs: DataFrame) -> DataFrame:
    """Raw observations with ``obs_date_parsed`` and ``value_num`` beside the text."""
    return obs.withColumn("obs_date_parsed", parse_iso_date("obs_date")).withColumn(
        "value_num", parse_decimal("value")
    )


def macro_rejects(parsed: DataFrame) -> DataFrame:
    """One row per distinct obs_id whose date text is not a valid ISO date."""
    return (
        parsed.where(F.col("obs_date_parsed").isNull())
        .select("obs_id", "series_code", "obs_date", "value", F.lit(REJECT_BAD_DATE).alias("reason"))
        .dropDuplicates(["obs_id"])
    )


def latest_revision(parsed: DataFrame) -> DataFrame:
    """Typed series table: per (series_code, obs_date) the latest accepted revision.

    Latest published_at wins, ties to the larger obs_id, and the winner's value
    is kept even when it is NULL. A struct max is one partial-aggregated pass.
    """
    winner = F.max(F.struct("published_at", "obs_id", "value_num"))
    return (
        parsed.where(F.col("obs_date_parsed").isNotNull())
        .groupBy("series_code", F.col("obs_date_parsed").alias("obs_date"))
        .agg(winner.alias("_w"))
        .select(
            "series_code",
            "obs_date",
            F.col("_w.value_num").alias("value"),
            F.col("_w.published_at").alias("published_at"),
        )
    )


def macro_ingest(obs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed series table and quarantine of one delivery of observations."""
    parsed = parse_observations(obs)
    return latest_revision(parsed), macro_rejects(parsed)


def date_parse_report(obs: DataFrame) -> DataFrame:
    """Per distinct obs_id, the parsed date and whether the text was valid."""
    d = parse_iso_date("obs_date")
    return (
        obs.select("obs_id", d.alias("obs_date_parsed"))
        .dropDuplicates(["obs_id"])
        .withColumn("is_valid", F.col("obs_date_parsed").isNotNull())
    )


def value_parse_report(obs: DataFrame) -> DataFrame:
    """Per distinct obs_id, the value as a double, NULL when not a plain number."""
    return obs.select("obs_id", parse_decimal("value").alias("value_num")).dropDuplicates(["obs_id"])


def series_coverage(series_values: DataFrame, rejects: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per catalogued series: covered dates, row and NULL counts, rejected rows."""
    stats = series_values.groupBy("series_code").agg(
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_obs"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
    )
    rej = rejects.groupBy("series_code").agg(F.countDistinct("obs_id").alias("n_rejected"))
    return (
        catalogue.select("series_code", "frequency")
        .join(stats, "series_code", "left")
        .join(rej, "series_code", "left")
        .select(
            "series_code",
            "frequency",
            "first_date",
            "last_date",
            F.coalesce("n_obs", F.lit(0)).cast("bigint").alias("n_obs"),
            F.coalesce("n_null", F.lit(0)).cast("bigint").alias("n_null"),
            F.coalesce("n_rejected", F.lit(0)).cast("bigint").alias("n_rejected"),
        )
    )
