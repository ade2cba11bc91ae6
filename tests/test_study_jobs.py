"""Study controls, patient linkage, missing blocks, renames, alerts and releases against plain versions (made-up patients)."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random

from cohortlens.plans import controls, renames
from helpers import ExportBuilder, bag

START = dt.date(2020, 1, 1)


def last(value):
    """Sort key that puts nulls last."""
    return (value is None, value or "")


def test_case_controls_equal_comparing_every_pair(spark):
    rng = random.Random(3)
    keys = {(rng.choice([None, *[f"P{i}" for i in range(90)]]), rng.choice(["HD", "KUM", None]), rng.choice(["Niere", None])) for _ in range(160)}
    spans = [(*k, START + dt.timedelta(rng.choice([0, 1, 2, 40, 900, rng.randint(0, 3000)])), "any", rng.random() < 0.4, rng.randint(0, 6))
             for k in sorted(keys, key=lambda k: [last(v) for v in k])]
    spans.append(("alone", "HD", "Herz", START, "any", True, 1))
    frame = spark.createDataFrame(spans, "patient_id string, center string, organ string, tx_date date, type string, event boolean, day int")
    expected = []
    for p, c, o, tx, _, event, day in spans:
        fit = [(abs((s[3] - tx).days), last(s[0]), last(s[1]), s) for s in spans if s[2] == o and s[0] != p and s[6] > day]
        for rank, (apart, _, _, s) in enumerate(sorted(fit)[:3] if event else [], 1):
            expected.append((p, c, o, tx, day, rank, s[0], s[1], s[3], apart))
    assert bag(controls.case_controls(frame, 3).collect()) == bag(expected)
    assert controls.case_controls(frame.limit(0)).count() == 0


def test_possible_controls_of_a_day_stay_few(spark):
    """Of many transplants of one day, only those that some case could be given are searched."""
    rng = random.Random(8)
    rows = [(f"P{i:04}", "Niere", START, rng.randint(0, 2000)) for i in range(1000)]
    kept = controls._eligible(spark.createDataFrame(rows, "patient_id string, organ string, tx_date date, day int"), 3).collect()
    for case_day in range(0, 2001, 50):
        fit = lambda found: sorted(p for p, _, _, day in found if day > case_day)[:3]
        assert fit(kept) == fit(rows)
    assert len(kept) < 60


def test_renamed_fields(spark):
    def lines(shift=0, kept="v"):
        return [[f"D{i}", f" {kept}{i} ", "NA" if i == 11 else f"w{i + shift * (i > 9)}"] for i in range(12)]

    b = ExportBuilder().export("HD_20200101").export("HD_20200201").export("KUM_20200201")
    b.file("HD_20200101", "/Niere/Old.csv", ["Dokument", "Alter", "Wert"], lines())
    b.file("HD_20200201", "/Niere/Old.csv", ["Dokument", "Age", "Wert"], lines())
    b.file("HD_20200201", "/Niere/Other.csv", ["Dokument", "Value", "Level"], lines(shift=1, kept="z"))
    b.file("KUM_20200201", "/Niere/Old.csv", ["Dokument", "Years"], [r[:2] for r in lines()])  # another centre's documents
    t = b.tables(spark)
    got = renames.renamed_fields(renames.document_cells(t.export_files, t.form_lines))
    assert bag(got.collect()) == bag([
        ("Old", "Age", "Old", "Alter", 12, 12), ("Old", "Dokument", "Other", "Dokument", 12, 12),
        ("Old", "Wert", "Other", "Level", 11, 10),
    ])
    again = t.form_lines.unionByName(t.form_lines)
    assert bag(renames.renamed_fields(renames.document_cells(t.export_files, again)).collect()) == bag(got.collect())
