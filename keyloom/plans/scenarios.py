"""Named business scenarios: count overrides, multipliers, value lists, date windows."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_WINDOW_YEARS = 5.0
ZERO_YEAR_WINDOW_DAYS = 30


class UnknownScenario(ValueError):
    pass


def scenario_rules_of(scenario_rules: DataFrame, scenario: str) -> DataFrame:
    """Rules of one scenario; an unknown name is an error."""
    rules = scenario_rules.where(F.col("scenario") == scenario)
    if rules.limit(1).count() == 0:
        raise UnknownScenario(f"unknown scenario {scenario!r}")
    return rules


def scenario_volumes(plan: DataFrame, scenario_rules: DataFrame, scenario: str) -> DataFrame:
    """Planned rows after the scenario's anchors, then its multipliers in turn."""
    rules = scenario_rules_of(scenario_rules, scenario)
    anchors = (
        rules.where(F.col("kind") == "anchor")
        .groupBy("table_name")
        .agg(F.max("target_rows").alias("_anchor"))
    )
    skews = (
        rules.where(F.col("kind") == "skew")
        .groupBy("table_name")
        .agg(F.sort_array(F.collect_list("factor")).alias("_factors"))
    )
    joined = plan.join(anchors, "table_name", "left").join(skews, "table_name", "left")
    start = F.coalesce(F.col("_anchor"), F.col("planned_rows")).cast("bigint")
    scaled = F.aggregate(
        F.coalesce(F.col("_factors"), F.array().cast("array<double>")),
        start,
        lambda acc, f: F.greatest(F.lit(1).cast("bigint"), F.floor(acc.cast("double") * f).cast("bigint")),
    )
    return joined.select(
        "table_schema",
        "table_name",
        scaled.alias("planned_rows"),
        (scaled != F.col("planned_rows")).alias("changed"),
    )


def scenario_date_window(scenario_rules: DataFrame, as_of: dt.date) -> DataFrame:
    """Window [start, end] of each scenario that has a dates rule."""
    dates = scenario_rules.where(F.col("kind") == "dates")
    end = F.when(F.col("reference_date") == "today", F.lit(as_of)).otherwise(F.to_date("reference_date"))
    years = F.coalesce(F.col("date_range_years"), F.lit(DEFAULT_WINDOW_YEARS))
    days = F.when(years == 0, F.lit(ZERO_YEAR_WINDOW_DAYS)).otherwise(F.floor(years * 365)).cast("int")
    return dates.groupBy("scenario").agg(F.first(end).alias("window_end"), F.first(days).alias("days")).select(
        "scenario", F.date_sub("window_end", F.col("days")).alias("window_start"), "window_end", "days"
    )


def date_window(scenario_rules: DataFrame, scenario: str, as_of: dt.date) -> tuple[dt.date, dt.date] | None:
    """The window of one scenario, collected for generation, or None."""
    rows = scenario_date_window(scenario_rules.where(F.col("scenario") == scenario), as_of).collect()
    if not rows:
        return None
    return rows[0]["window_start"], rows[0]["window_end"]
