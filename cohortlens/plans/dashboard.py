"""All figures of the dashboard and the missingness report as one long table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.plans.followup import performance_columns


def _figures(rows: DataFrame, section: Column, center: Column, organ: Column, item: Column, value: Column) -> DataFrame:
    return rows.select(
        section.alias("section"),
        center.alias("center"),
        organ.alias("organ"),
        item.cast("string").alias("item"),
        value.cast("double").alias("value"),
    )


def dashboard_figures(
    population: DataFrame, enrolment: DataFrame, samples: DataFrame, performance: DataFrame, missing: DataFrame
) -> DataFrame:
    """One row per figure: section, center, organ, item, value.

    Takes the results of population_counts, cumulative_enrolment,
    sample_marginals, followup_performance and missingness_by_form.
    """
    none = F.lit(None).cast("string")
    center, organ = F.col("center"), F.col("organ")
    figures = [F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value")) for c in performance_columns()]
    followup = performance.select("center", "organ", F.inline(F.array(*figures)))
    sections = [
        _figures(population, F.lit("population"), center, organ, none, F.col("n")),
        _figures(enrolment, F.lit("enrolment"), center, none, F.date_format("week", "yyyy-MM-dd"), F.col("cumulative")),
        _figures(
            samples,
            F.col("kind"),
            F.when(F.col("dimension") == "center", F.col("value")),
            F.when(F.col("dimension") == "organ", F.col("value")),
            F.col("sample_type"),
            F.col("n"),
        ),
        _figures(followup, F.lit("followup"), center, organ, F.col("item"), F.col("value")),
        _figures(missing, F.lit("missingness"), center, organ, F.col("form"), F.col("missing_perc")),
    ]
    return reduce(DataFrame.unionByName, sections)
