"""Cell history, nearest visits, survival and enrolment shifts on small hand-worked cases (made-up patients)."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest

from cohortlens.plans import followup
from helpers import cells_frame

GI, RI = "General_information", "Recipient_Information"
EXPORTS = ["HD_20200101", "HD_20200201", "HD_20200301", "HD_20200401"]


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def cell(export, document, value, field="TxDate", **more):
    return {"export": export, "export_date": dt.date(2020, int(export[7:9]), 1), "center": "HD", "organ": "Niere", "form": GI,
            "patient_id": "P1", "document_id": document, "field": field, "value": value, "status": 2, "entry_state": "1"} | more


def test_nearest_visit(spark):
    def visit(document, date, **more):
        return cell(EXPORTS[0], document, date, "DateFU", form=RI) | more

    cells = cells_frame(spark, [
        # Transplant on 1 January 2020: the middles are 1 April, 1 July, 1 October and 1 January 2021.
        visit("early", "31.12.2019"), visit("b", "30.03.2020"), visit("a", "03.04.2020"), visit("c", "01.07.2020"),
        visit("d", "01.07.2020"), visit(None, "01.07.2020"), visit("unread", "unbekannt"), visit("draft", "01.10.2020", status=0),
        cell(EXPORTS[0], "b", " 1,5", "Kreatinin", form=RI), cell(EXPORTS[0], "b", "0.9", "Kreatinin", form=RI),
        cell(EXPORTS[0], "b", "ca. 7", "Tacrolimus_Spiegel", form=RI),
        visit("only before", "01.01.2019", patient_id="P2"),
    ])
    tx = spark.createDataFrame([("P1", "HD", "Niere", day("2020-01-01")), ("P2", "HD", "Niere", day("2020-01-01"))],
                               "patient_id string, center string, organ string, tx_date date")
    rows = followup.nearest_visit(followup.milestone_windows(tx), followup.visit_values(cells)).collect()
    got = {(r["patient_id"], r["month"]): (r["document_id"], r["days_off"], r["in_window"], r["creatinine"], r["tacrolimus"]) for r in rows}
    assert len(rows) == 8
    # Two days off on both sides: the earlier visit; three visits on one day: the smallest id.
    assert got["P1", 3] == ("b", -2, True, 1.5, None)
    assert got["P1", 6] == ("c", 0, True, None, None)
    assert got["P1", 9] == ("c", -92, False, None, None) and got["P1", 12][0] == "c"
    assert {got["P2", m] for m in (3, 6, 9, 12)} == {(None, None, None, None, None)}


def plain_change_points(counts, penalty) -> list[int]:
    """Every way to split the counts, compared by total, number of periods and starts."""
    found = []
    for size in range(len(counts)):
        for cuts in itertools.combinations(range(1, len(counts)), size):
            starts = [0, *cuts]
            total = 0.0
            for a, b in zip(starts, [*cuts, len(counts)]):
                s = sum(counts[a:b])
                total += penalty - (2 * s * math.log(s / (b - a)) if s else 0)
            found.append((total, len(starts), starts))
    least = min(found)[0]
    return min((f[1:] for f in found if f[0] <= least + 1e-9))[1]
