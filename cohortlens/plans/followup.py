"""Follow-up reports: were the 3, 6, 9 and 12 month visits done within their windows?

Transplant dates come from the general-information form, visit dates from the
recipient form. Each transplant (one row per patient, centre and organ) is
paired with the visits of the same key. The pairing is written as an inner
join plus an anti join instead of one outer join, so adaptive execution may
split a key with very many visits on both sides of the inner join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens import config
from cohortlens.functions.dates import as_date, parse_dmy, percent_half_even, window_bounds
from cohortlens.functions.text import parse_number
from cohortlens.operators.joins import lookup_join, null_safe_join
from cohortlens.operators.numbering import group_row_number

KEY = ("patient_id", "center", "organ")

VISIT_COLUMNS = (
    "patient_id",
    "center",
    "organ",
    "tx_date",
    "visit",
    "visit_date",
    "tx_days",
    "visit_days",
    "month",
    "window_start",
    "window_end",
    "checked",
    "due",
    "verdict",
)


def performance_columns(months: Sequence[int] = config.MILESTONES) -> list[str]:
    cols = []
    for m in months:
        cols += [f"actual_{m}", f"due_{m}", f"performance_{m}"]
    return cols


def followup_dates(
    cells: DataFrame,
    forms: Sequence[str] = (config.GENERAL_FORM, config.RECIPIENT_FORM),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Transplant and visit date cells of records with status > 0, tagged TxDate or DateFU and parsed.

    `keep` names further columns of the cells to carry along.
    """
    tx, fu = config.TX_DATE_KEY, config.VISIT_DATE_KEY
    rows = cells.where(
        F.col("form").isin(*forms) & (F.col("status") > 0) & (F.col("field").contains(tx) | F.col("field").contains(fu))
    )
    return rows.select(
        "patient_id",
        "center",
        "organ",
        F.when(F.col("field").contains(tx), F.lit(tx)).otherwise(F.lit(fu)).alias("key"),
        "value",
        parse_dmy("value").alias("date"),
        *keep,
    )


def transplant_dates(dates: DataFrame) -> DataFrame:
    """One transplant date per (patient_id, center, organ): the earliest valid date, null if none."""
    tx = dates.where(F.col("key") == config.TX_DATE_KEY)
    return tx.groupBy(*KEY).agg(F.min("date").alias("tx_date"))


def visit_number(dates: DataFrame) -> DataFrame:
    """Visit entries numbered per patient by date (nulls last), then centre, organ and value."""
    visits = dates.where(F.col("key") == config.VISIT_DATE_KEY).select(*KEY, "value", F.col("date").alias("visit_date"))
    order = [
        F.col("visit_date").asc_nulls_last(),
        F.col("center").asc_nulls_last(),
        F.col("organ").asc_nulls_last(),
        F.col("value").asc_nulls_last(),
    ]
    numbered = group_row_number(visits, ["patient_id"], order, out="visit")
    return numbered.select("patient_id", "center", "organ", "value", "visit_date", "visit")


def _with_window(df: DataFrame, as_of: dt.date, tolerance_days: int) -> DataFrame:
    start, end = window_bounds("tx_date", "month", tolerance_days)
    df = df.withColumn("window_start", start).withColumn("window_end", end)
    return df.withColumn(
        "due", (F.col("window_start") >= F.col("tx_date")) & (F.col("window_end") <= F.lit(as_of))
    )


def _months(months: Sequence[int]):
    return F.explode(F.array(*[F.lit(int(m)) for m in months])).alias("month")


def milestone_windows(
    transplants: DataFrame,
    as_of: str | dt.date = config.DEFAULT_AS_OF,
    months: Sequence[int] = config.MILESTONES,
    tolerance_days: int = config.TOLERANCE_DAYS,
) -> DataFrame:
    """Per transplant with a date and per milestone: the window (anchor +- tolerance) and whether it is due."""
    as_of = as_date(as_of)
    dated = transplants.where(F.col("tx_date").isNotNull()).select(*KEY, "tx_date", _months(months))
    return _with_window(dated, as_of, tolerance_days).select(
        *KEY, "tx_date", "month", "window_start", "window_end", "due"
    )


def _verdict(checked, due):
    return (
        F.when(checked.isNull() | due.isNull(), F.lit(None).cast("string"))
        .when(checked == due, F.lit("ok"))
        .when(checked, F.lit("not needed"))
        .otherwise(F.lit("not done"))
    )


def followup_visits(
    transplants: DataFrame,
    visits: DataFrame,
    as_of: str | dt.date = config.DEFAULT_AS_OF,
    months: Sequence[int] = config.MILESTONES,
    tolerance_days: int = config.TOLERANCE_DAYS,
) -> DataFrame:
    """Every visit of every transplant checked against every milestone window, with a verdict."""
    as_of = as_date(as_of)
    v = visits.select(*KEY, "visit", "visit_date")
    paired = null_safe_join(transplants, v, list(KEY), "inner")
    unvisited = transplants.join(
        v.select(*[F.col(k).alias(f"_v_{k}") for k in KEY]).distinct(),
        [transplants[k].eqNullSafe(F.col(f"_v_{k}")) for k in KEY],
        "left_anti",
    ).select(*KEY, "tx_date", F.lit(None).cast("long").alias("visit"), F.lit(None).cast("date").alias("visit_date"))
    both = paired.select(*KEY, "tx_date", "visit", "visit_date").unionByName(unvisited)
    rows = both.select("*", _months(months))
    rows = _with_window(rows, as_of, tolerance_days)
    rows = rows.withColumn("checked", F.col("visit_date").between(F.col("window_start"), F.col("window_end")))
    return rows.select(
        *KEY,
        "tx_date",
        "visit",
        "visit_date",
        F.datediff(F.lit(as_of), F.col("tx_date")).alias("tx_days"),
        F.datediff(F.lit(as_of), F.col("visit_date")).alias("visit_days"),
        F.col("month").cast("int").alias("month"),
        "window_start",
        "window_end",
        "checked",
        "due",
        _verdict(F.col("checked"), F.col("due")).alias("verdict"),
    )


def followup_patient_flags(checked_visits: DataFrame) -> DataFrame:
    """Per transplant with a dated visit and per milestone: any visit in the window, and whether one is due."""
    dated = checked_visits.where(F.col("tx_date").isNotNull() & F.col("visit_date").isNotNull())
    return dated.groupBy(*KEY, "month").agg(
        F.bool_or("checked").cast("long").alias("actual"),
        F.bool_or("due").cast("long").alias("due"),
    )


def _per_group_months(flags: DataFrame, months: Sequence[int]) -> DataFrame:
    aggs = []
    for m in months:
        aggs.append(F.coalesce(F.sum(F.when(F.col("month") == m, F.col("actual"))), F.lit(0)).cast("long").alias(f"actual_{m}"))
        aggs.append(F.coalesce(F.sum(F.when(F.col("month") == m, F.col("due"))), F.lit(0)).cast("long").alias(f"due_{m}"))
    summed = flags.groupBy("center", "organ").agg(*aggs)
    out = ["center", "organ"]
    for m in months:
        out += [f"actual_{m}", f"due_{m}", percent_half_even(f"actual_{m}", f"due_{m}").alias(f"performance_{m}")]
    return summed.select(*out)


def followup_performance(flags: DataFrame, months: Sequence[int] = config.MILESTONES) -> DataFrame:
    """Visits done, visits due and their percentage per centre, organ and milestone (one row per group)."""
    return _per_group_months(flags, months)


def window_hits(windows: DataFrame, visits: DataFrame) -> DataFrame:
    """Keys (patient, centre, organ, month) of the windows that some visit of the same key falls into.

    Visits are reduced to distinct dated (key, date) rows first: a visit
    exported many times is matched once.
    """
    dates = visits.where(F.col("visit_date").isNotNull()).select(*KEY, "visit_date").distinct()
    w = windows.select(*KEY, "month", "window_start", "window_end")
    joined = null_safe_join(w, dates, list(KEY), "inner")
    hit = joined.where(F.col("visit_date").between(F.col("window_start"), F.col("window_end")))
    return hit.select(*KEY, "month").distinct().withColumn("hit", F.lit(True))


def followup_performance_due_only(
    windows: DataFrame, visits: DataFrame, months: Sequence[int] = config.MILESTONES
) -> DataFrame:
    """Strict performance: every dated transplant counts, and a visit counts only for a due milestone."""
    hits = window_hits(windows, visits)
    flagged = null_safe_join(windows, hits, [*KEY, "month"], "left")
    flags = flagged.select(
        "center",
        "organ",
        "month",
        F.col("due").cast("long").alias("due"),
        (F.col("due") & F.coalesce(F.col("hit"), F.lit(False))).cast("long").alias("actual"),
    )
    return _per_group_months(flags, months)


def month_ends(first: str | dt.date, last: str | dt.date) -> list[dt.date]:
    """Month ends from the month of `first` to the month of `last`, both included."""
    first, last = as_date(first), as_date(last)
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        y, m = nxt.year, nxt.month
    return out


def followup_due_trend(
    windows: DataFrame,
    visits: DataFrame,
    first: str | dt.date = "2019-01-31",
    last: str | dt.date = "2024-06-30",
    months: Sequence[int] = config.MILESTONES,
) -> DataFrame:
    """Strict performance recomputed as of every month end from `first` to `last`, in long form.

    A window is due at a month end when it lies after the transplant and ends
    on or before that day, so each window becomes due at one month end and
    stays due. Windows are counted per (centre, organ, milestone, first due
    month end); a running sum over the month ends gives the counts at each
    date. Only the small counted table is windowed.
    """
    ends = month_ends(first, last)
    lo, hi = ends[0], ends[-1]
    hits = window_hits(windows, visits)
    flagged = null_safe_join(windows, hits, [*KEY, "month"], "left")
    becoming_due = flagged.where(F.col("window_start") >= F.col("tx_date")).select(
        "center",
        "organ",
        "month",
        F.greatest(F.last_day("window_end"), F.lit(lo)).alias("as_of"),
        F.coalesce(F.col("hit"), F.lit(False)).cast("long").alias("hit"),
    ).where(F.col("as_of") <= F.lit(hi))
    counted = becoming_due.groupBy("center", "organ", "month", "as_of").agg(
        F.count("*").alias("new_due"), F.sum("hit").alias("new_actual")
    )
    groups = windows.select("center", "organ").distinct()
    grid = groups.select("center", "organ", F.explode(F.array(*[F.lit(int(m)) for m in months])).alias("month"))
    grid = grid.select("*", F.explode(F.array(*[F.lit(d) for d in ends])).alias("as_of"))
    filled = null_safe_join(grid, counted, ["center", "organ", "month", "as_of"], "left")
    w = (
        Window.partitionBy("center", "organ", "month")
        .orderBy("as_of")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    trend = filled.select(
        "as_of",
        "center",
        "organ",
        F.col("month").cast("int").alias("month"),
        F.sum(F.coalesce("new_actual", F.lit(0))).over(w).cast("long").alias("actual"),
        F.sum(F.coalesce("new_due", F.lit(0))).over(w).cast("long").alias("due"),
    )
    return trend.withColumn("performance", percent_half_even("actual", "due"))


def followup_coverage(performance: DataFrame) -> DataFrame:
    """Number of centres reporting follow-up per organ (a null organ is a group)."""
    return performance.groupBy("organ").agg(F.count("*").alias("n"))


def followup_series(
    performance: DataFrame, organ: str | None = None, months: Sequence[int] = config.MILESTONES
) -> DataFrame:
    """Due (SOLL, position 1) and done (IST, position 2) counts as a long series per centre, organ and milestone."""
    df = performance if organ is None else performance.where(F.col("organ") == organ)
    entries = []
    for m in months:
        entries.append(F.struct(F.lit("SOLL").alias("indicator"), F.lit(m).alias("month"), F.col(f"due_{m}").alias("patients"), F.lit(1).alias("position")))
        entries.append(F.struct(F.lit("IST").alias("indicator"), F.lit(m).alias("month"), F.col(f"actual_{m}").alias("patients"), F.lit(2).alias("position")))
    return df.select("center", "organ", F.inline(F.array(*entries))).select(
        "center", "organ", "indicator", F.col("month").cast("int"), F.col("patients").cast("long"), F.col("position").cast("int")
    )


def followup_organ_table(
    performance: DataFrame, organ: str = "Niere", months: Sequence[int] = config.MILESTONES
) -> DataFrame:
    """One organ's performance table by centre, each performance scaled 0-1 between its worst and best centre."""
    df = performance.where(F.col("organ") == organ)
    w = Window.partitionBy("organ")
    out = ["center", "organ"]
    for m in months:
        p = F.col(f"performance_{m}")
        lo, hi = F.min(p).over(w), F.max(p).over(w)
        score = F.when(p.isNotNull() & (hi != lo), (p - lo) / (hi - lo))
        out += [f"actual_{m}", f"due_{m}", f"performance_{m}", score.alias(f"score_{m}")]
    return df.select(*out)


def verdict_counts(checked_visits: DataFrame) -> DataFrame:
    """Verdicts per centre, organ and milestone: entries, and distinct patients (a null id counts once)."""
    return checked_visits.groupBy("center", "organ", "month", "verdict").agg(
        F.count("*").alias("entries"),
        (F.countDistinct("patient_id") + F.max(F.col("patient_id").isNull().cast("long"))).alias("patients"),
    )


def _month_number(date):
    """Months since year 0, so month ends compare and count as integers."""
    return F.year(date) * 12 + F.month(date) - 1


def followup_verdict_trend(
    cells: DataFrame,
    exports: DataFrame,
    first: str | dt.date = "2019-01-31",
    last: str | dt.date = "2025-01-31",
    months: Sequence[int] = config.MILESTONES,
    tolerance_days: int = config.TOLERANCE_DAYS,
    bound: int | None = None,
) -> DataFrame:
    """verdict_counts as of every month end, each from the exports delivered by then alone.

    `unvisited` counts the patients without any visit in the milestone's window.

    Nothing is recomputed per month end. A date cell is known from the month its
    export was delivered, so each transplant date holds for a span of months and
    each visit from one month on; a transplant and a visit are paired once, for the
    months both are known. Visits with the same outcome are summed before the
    spans are expanded into months, so repeated exports do not multiply the rows.
    """
    ends = month_ends(first, last)
    lo, hi = (d.year * 12 + d.month - 1 for d in (ends[0], ends[-1]))
    known = exports.groupBy("export").agg(F.to_date(F.min("delivered_at")).alias("day"))
    known = known.select("export", F.greatest(_month_number("day"), F.lit(lo)).alias("since")).where(F.col("since") <= hi)
    dates = followup_dates(lookup_join(cells, known, ["export"], "inner", bound=bound), keep=("since",))

    by_month = Window.partitionBy(*KEY).orderBy("since")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    transplants = dates.where(F.col("key") == config.TX_DATE_KEY).groupBy(*KEY, "since").agg(F.min("date").alias("tx_date"))
    transplants = transplants.select(
        *KEY,
        "since",
        F.lead("since", 1, hi + 1).over(by_month).alias("until"),
        F.min("tx_date").over(so_far).alias("tx_date"),
    )
    visits = dates.where(F.col("key") == config.VISIT_DATE_KEY).groupBy(
        *KEY, F.col("date").alias("visit_date"), F.col("since").alias("visit_since")
    ).agg(F.count("*").alias("entries"))
    paired = null_safe_join(transplants, visits, list(KEY), "inner").select(
        *KEY, "tx_date", "visit_date", "entries", F.greatest("since", "visit_since").alias("since"), "until"
    )
    # Until its first visit is known, a transplant stands alone.
    first_visits = visits.groupBy(*KEY).agg(F.min("visit_since").alias("first_visit"))
    alone = null_safe_join(transplants, first_visits, list(KEY), "left").select(
        *KEY,
        "tx_date",
        F.lit(None).cast("date").alias("visit_date"),
        F.lit(1).cast("long").alias("entries"),
        "since",
        F.least("until", "first_visit").alias("until"),
    )
    rows = paired.unionByName(alone).where(F.col("since") < F.col("until")).select("*", _months(months))
    start, end = window_bounds("tx_date", "month", tolerance_days)
    spans = rows.select(
        *KEY,
        "month",
        "since",
        "until",
        "entries",
        F.col("visit_date").between(start, end).alias("checked"),
        F.when(start >= F.col("tx_date"), _month_number(end)).when(F.col("tx_date").isNotNull(), hi + 1).alias("due_from"),
    )
    spans = spans.groupBy(*KEY, "month", "since", "until", "checked", "due_from").agg(F.sum("entries").alias("entries"))
    monthly = spans.select("*", F.explode(F.sequence("since", F.col("until") - 1)).alias("at"))
    monthly = monthly.withColumn("verdict", _verdict(F.col("checked"), F.col("due_from") <= F.col("at")))

    verdicts = [F.lit(v).cast("string") for v in ("ok", "not needed", "not done", None)]
    patients = monthly.groupBy(*KEY, "month", "at").agg(
        F.coalesce(F.bool_or("checked"), F.lit(False)).alias("visited"),
        *[F.sum(F.when(F.col("verdict").eqNullSafe(v), F.col("entries"))).alias(f"n{i}") for i, v in enumerate(verdicts)],
    )
    counted = patients.groupBy("center", "organ", "month", "at").agg(
        *[
            F.struct(
                v.alias("verdict"),
                F.sum(f"n{i}").alias("entries"),
                F.count(f"n{i}").alias("patients"),
                F.count(F.when(~F.col("visited"), F.col(f"n{i}"))).alias("unvisited"),
            ).alias(f"v{i}")
            for i, v in enumerate(verdicts)
        ]
    )
    listed = counted.select(
        "center", "organ", "month", "at", F.inline(F.array(*[F.col(f"v{i}") for i in range(len(verdicts))]))
    ).where(F.col("entries").isNotNull())
    year, month = F.floor(F.col("at") / 12).cast("int"), (F.col("at") % 12 + 1).cast("int")
    return listed.select(
        F.last_day(F.make_date(year, month, F.lit(1))).alias("as_of"),
        "center",
        "organ",
        F.col("month").cast("int").alias("month"),
        "verdict",
        "entries",
        "patients",
        "unvisited",
    )


def visit_values(current: DataFrame, fields: Sequence[tuple[str, str]] = config.LABORATORY_FIELDS) -> DataFrame:
    """One row per visit document of the current cells: its earliest date and its greatest laboratory values."""
    is_date = F.col("field").contains(config.VISIT_DATE_KEY)
    values = [F.max(F.when(F.col("field") == field, parse_number("value"))).alias(name) for field, name in fields]
    visits = current.where((F.col("form") == config.RECIPIENT_FORM) & (F.col("status") > 0))
    return visits.groupBy(*KEY, "document_id").agg(F.min(F.when(is_date, parse_dmy("value"))).alias("visit_date"), *values)


def nearest_visit(windows: DataFrame, visits: DataFrame, fields: Sequence[tuple[str, str]] = config.LABORATORY_FIELDS) -> DataFrame:
    """For each transplant and milestone, the visit after the transplant that is closest to the window's middle.

    Of two equally close visits the earlier one is taken, of those of one day
    the smallest document id. Milestones and visits are sorted together by
    date, so each milestone sees only the last visit before it and the first
    one after it and is never paired with all of them.
    """
    names = ["document_id", "visit_date", *[name for _, name in fields]]
    first = F.min(F.struct(F.col("document_id").isNull().alias("_none"), "document_id", "visit_date", *names[2:]))
    by_day = visits.where(F.col("visit_date").isNotNull()).groupBy(*KEY, F.col("visit_date").alias("_day")).agg(first.alias("_visit"))
    half = F.floor(F.datediff("window_end", "window_start") / 2).cast("int")
    targets = windows.select(
        *KEY, F.date_add("window_start", half).alias("_day"), F.struct("month", "tx_date", "window_start", "window_end").alias("_target")
    )
    line = by_day.unionByName(targets, allowMissingColumns=True)
    # On the target's own day the visit stands first.
    order = Window.partitionBy(*KEY).orderBy("_day", F.col("_target").isNotNull(), "_target")
    before = F.last("_visit", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first("_visit", ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))
    met = line.select(*KEY, "_day", "_target", before.alias("_before"), after.alias("_after")).where("_target is not null")
    # The last visit before the target is too early only if no visit lies between transplant and target.
    earlier = F.when(F.col("_before.visit_date") >= F.col("_target.tx_date"), F.col("_before"))
    later = F.col("_after")
    nearer = F.datediff(later["visit_date"], "_day") < F.datediff("_day", earlier["visit_date"])
    chosen = met.withColumn("_visit", F.when(earlier.isNull() | F.coalesce(nearer, F.lit(False)), later).otherwise(earlier))
    found = {name: F.col(f"_visit.{name}") for name in names}
    return chosen.select(
        *KEY,
        F.col("_target.month").alias("month"),
        F.col("_target.tx_date").alias("tx_date"),
        F.col("_day").alias("target"),
        found["document_id"].alias("document_id"),
        found["visit_date"].alias("visit_date"),
        F.datediff(found["visit_date"], "_day").alias("days_off"),
        found["visit_date"].between(F.col("_target.window_start"), F.col("_target.window_end")).alias("in_window"),
        *[found[name].alias(name) for name in names[2:]],
    )
