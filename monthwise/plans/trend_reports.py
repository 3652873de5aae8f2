"""Reports that follow series and snapshots over time.

Each function takes a session and the folder holding the input tables, and returns a
DataFrame over all their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthwise.operators import analysis, pair_trends, published_facts, refreshes, seasonality
from monthwise.operators import similar_series as similarity
from monthwise.plans.landing_reports import Landing
from monthwise.plans.long_reports import pairs_of, star_of
from monthwise.sources import landing
from monthwise.sources.tables import read_table


def _gaps(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.gap_summary(star_of(spark, folder), pairs_of(spark, folder))


def refresh_history(spark: SparkSession, folder: str) -> DataFrame:
    """The gaps each pair would have shown in every weekly refresh since the first delivery."""
    area = Landing(spark, folder)
    return refreshes.refresh_history(area.vintages(), area.usable_snapshots(), pairs_of(spark, folder))


def lead_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Whether one series of a pair follows the other, and how many months later."""
    return pair_trends.lead_lag(star_of(spark, folder).fact_series_values, pairs_of(spark, folder))


def real_terms_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Whether pay kept up with prices, per pair and year."""
    return pair_trends.real_terms_by_year(_gaps(spark, folder), read_table(spark, folder, "series_catalog"))


def gap_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Each pair's history as periods with a steady gap, which dates the shocks between them."""
    return pair_trends.gap_periods(_gaps(spark, folder))


def seasonal_adjustment(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly values without their usual seasonal pattern, beside the published adjusted series."""
    return seasonality.seasonal_adjustment(star_of(spark, folder).fact_series_values)


def check_period_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Annual and quarterly figures of the chosen snapshots against the means of their months."""
    area = Landing(spark, folder)
    return published_facts.check_period_averages(landing.records_of(area.chosen, area.tables.file_records), area.numeric(area.chosen))


def registry_update(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata from the newest snapshot of every key, to register new series and spot changes."""
    area = Landing(spark, folder)
    return published_facts.registry_update(landing.choose_latest(landing.snapshots(area.catalog)), area.tables.file_records, area.registry)


def release_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """When each release came, when the next was promised, and how late it was."""
    area = Landing(spark, folder)
    return published_facts.release_calendar(landing.registered_snapshots(area.catalog, area.registry), area.tables.file_records)


def similar_series(spark: SparkSession, folder: str) -> DataFrame:
    """For each series the ten others that move most like it, as candidates for further comparisons."""
    return similarity.similar_series(star_of(spark, folder).fact_series_values)
