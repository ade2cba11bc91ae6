"""Reports on small hand-worked cell tables (made-up patients)."""

from __future__ import annotations

import datetime as dt

from cohortlens.plans import followup
from helpers import cells_frame

GI, RI = "General_information", "Recipient_Information"


def enrolment_cells(spark):
    rows = [
        ("P1", "HD", "Niere", "04.01.2020"),
        ("P2", "HD", "Niere", "05.01.2020"),
        ("P2", "HD", "Pankreas", "06.01.2020"),
        ("P3", "KUM", "Herz", "20.01.2020"),
        ("P3", "KUM", "Herz", "28.01.2020"),
    ]
    return cells_frame(spark, [
        {"form": GI, "patient_id": p, "center": c, "organ": o, "entry_date": e, "field": f, "export": "X_1"}
        for p, c, o, e in rows for f in ("TxDate", "Diagnose")
    ])


def followup_cells(spark):
    def date_cell(p, c, o, form, field, value):
        return {"form": form, "patient_id": p, "center": c, "organ": o, "field": field, "value": value, "status": 2}

    rows = [
        date_cell("P1", "HD", "Niere", GI, "TxDate", "30.11.2019"),
        date_cell("P1", "HD", "Niere", RI, "DateFU", "01.02.2020"),
        date_cell("P1", "HD", "Niere", RI, "DateFU", "27.06.2020"),
        date_cell("P2", "HD", "Niere", GI, "TxDate", "15.01.2020"),
        date_cell("P2", "HD", "Niere", RI, "DateFU", "14.05.2020"),
        date_cell("P2", "HD", "Niere", RI, "DateFU", "20.06.2020"),
        date_cell("P3", "HD", "Niere", GI, "TxDate", "01.01.2019"),
        date_cell("P4", "KUM", "Herz", GI, "TxDate", "01.04.2020"),
        date_cell("P4", "KUM", "Herz", RI, "DateFU", "10.06.2020"),
        date_cell("P5", "KUM", "Herz", GI, "TxDate", "31.02.2020"),
        date_cell("P5", "KUM", "Herz", RI, "DateFU", "10.06.2020"),
    ]
    return cells_frame(spark, rows)


def test_followup(spark):
    dates = followup.followup_dates(followup_cells(spark))
    tx, visits = followup.transplant_dates(dates), followup.visit_number(dates)
    checked = followup.followup_visits(tx, visits, "2020-07-01")
    perf = {(r.center, r.organ): tuple(r)[2:] for r in followup.followup_performance(
        followup.followup_patient_flags(checked)).collect()}
    assert perf == {
        ("HD", "Niere"): (1, 2, 50.0, 2, 1, 200.0, 0, 0, None, 0, 0, None),
        ("KUM", "Herz"): (1, 0, None, 0, 0, None, 0, 0, None, 0, 0, None),
    }
    verdicts = {(r.patient_id, r.visit_date, r.month): r.verdict for r in checked.collect()}
    assert verdicts[("P2", dt.date(2020, 5, 14), 3)] == "not done"
    assert verdicts[("P2", dt.date(2020, 6, 20), 6)] == "not needed"
    assert verdicts[("P3", None, 3)] is None
    windows = followup.milestone_windows(tx, "2020-07-01")
    strict = {(r.center, r.organ): tuple(r)[2:5] for r in followup.followup_performance_due_only(windows, visits).collect()}
    assert strict[("HD", "Niere")] == (1, 3, 33.33)


def test_due_trend_never_falls(spark):
    dates = followup.followup_dates(followup_cells(spark))
    tx = followup.transplant_dates(dates)
    windows = followup.milestone_windows(tx, "2021-06-30")
    visits = dates.where("key = 'DateFU'").selectExpr("patient_id", "center", "organ", "date AS visit_date")
    trend = followup.followup_due_trend(windows, visits, "2019-01-31", "2021-06-30")
    rows = sorted(trend.collect(), key=lambda r: (r.center, r.organ, r.month, r.as_of))
    by_key: dict = {}
    for r in rows:
        key = (r.center, r.organ, r.month)
        assert r.due >= by_key.get(key, 0) and r.actual <= r.due
        by_key[key] = r.due
    last = {(r.center, r.organ, r.month): r.due for r in rows if r.as_of == dt.date(2021, 6, 30)}
    assert last[("HD", "Niere", 12)] == 3
