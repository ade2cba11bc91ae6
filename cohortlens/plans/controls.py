"""Study controls: comparable transplants without the complication that a case had."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.joins import null_safe_join
from cohortlens.plans.followup import KEY
from cohortlens.plans.outcomes import ANY

# Possible controls per case that the first search is meant to meet, and how much wider each later search is.
FIRST_PAIRS = 64
WIDER = 8

CASE = ("patient_id", "center", "organ", "tx_date", "case_day")


def case_controls(spans: DataFrame, controls: int = 4) -> DataFrame:
    """For each transplant with a complication, the nearest in time that were observed free of one for longer.

    `spans` are the observed_spans. Controls have the same organ and another
    patient; the nearest tx_date comes first, then the least patient and
    centre. A transplant may serve many cases, and a case without possible
    controls has no row.

    No case meets all transplants of its organ. Those that can never be chosen
    are left out first, so a day has few possible controls, however many
    transplants. Then each case looks at the days around its own, the fewer the
    more possible controls a day has; cases that find too few look further,
    until the search covers all dates. Cases and results of each search are
    checkpointed.
    """
    of_any = spans.where(F.col("type") == ANY)
    cases = of_any.where("event").select(*KEY, "tx_date", F.col("day").alias("case_day")).checkpoint()
    pool = _eligible(of_any, controls + 1).select(
        "organ", "day",
        F.col("patient_id").alias("control_patient_id"),
        F.col("center").alias("control_center"),
        F.col("tx_date").alias("control_tx_date"),
    ).checkpoint()
    size = pool.agg(
        F.datediff(F.max("control_tx_date"), F.min("control_tx_date")).alias("days"), F.count("*").alias("rows")
    ).first()
    ends = size["days"] or 0
    reach, found = max(1, FIRST_PAIRS * ends // max(1, 2 * size["rows"])), []
    while True:
        near = _nearest(cases, pool, reach, controls).checkpoint()
        if reach >= ends:
            return _all(found, near)
        served = near.where(F.col("rank") == controls).select(*CASE)
        found.append(null_safe_join(near, served, list(CASE)))
        cases = cases.exceptAll(served).checkpoint()
        reach *= WIDER


def _eligible(transplants: DataFrame, patients: int) -> DataFrame:
    """The transplants that can be among the first `patients` of their organ and date for some case.

    Whoever was observed as long as another and comes before them suits every
    case that the other suits. So the first patients of each length of
    observation or longer are taken, then the first of those left, and so on:
    whoever is never taken has at least `patients` others before them.
    """
    longer = Window.partitionBy("organ", "tx_date").orderBy(F.col("day").desc())
    out = transplants.withColumn("_taken", F.lit(False))
    for _ in range(patients):
        first = F.min(F.when(~F.col("_taken"), F.col("patient_id"))).over(longer)
        out = out.withColumn("_first", first).withColumn(
            "_taken", F.col("_taken") | F.col("patient_id").eqNullSafe(F.col("_first"))
        )
    return out.where("_taken").drop("_taken", "_first")


def _nearest(cases: DataFrame, pool: DataFrame, reach: int, controls: int) -> DataFrame:
    """The first controls of each case among the transplants at most `reach` days from its own."""
    def span_of(date: str):
        return F.floor(F.unix_date(date) / reach)

    around = cases.withColumn("_span", F.explode(F.sequence(span_of("tx_date") - 1, span_of("tx_date") + 1)))
    apart = F.abs(F.datediff("control_tx_date", "tx_date"))
    pairs = null_safe_join(around, pool.withColumn("_span", span_of("control_tx_date")), ["organ", "_span"]).where(
        (F.col("day") > F.col("case_day")) & ~F.col("patient_id").eqNullSafe(F.col("control_patient_id")) & (apart <= reach)
    )
    order = Window.partitionBy(*CASE).orderBy(
        "days_apart", F.col("control_patient_id").asc_nulls_last(), F.col("control_center").asc_nulls_last()
    )
    ranked = pairs.withColumn("days_apart", apart).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= controls).select(
        *CASE, "rank", "control_patient_id", "control_center", "control_tx_date", "days_apart"
    )


def _all(parts: list[DataFrame], last: DataFrame) -> DataFrame:
    for part in parts:
        last = last.unionByName(part)
    return last
