"""Expected rows worked out by hand for the follow-up tables, the newest exports, the manifest and the person variables (made-up data)."""

from __future__ import annotations

import datetime as dt

from cohortlens.plans import followup, ingest
from helpers import ExportBuilder, bag, cells_frame

COUNTS = ", ".join(f"actual_{m} bigint, due_{m} bigint, performance_{m} double" for m in (3, 6, 9, 12))


def performance(spark):
    """Month 3 differs between the centres, month 6 is equal, month 9 has one value and month 12 none."""
    return spark.createDataFrame([
        ("HD", "Niere", 1, 4, 25.0, 1, 2, 50.0, 3, 3, 100.0, 0, 0, None),
        ("KUM", "Niere", 3, 4, 75.0, 2, 4, 50.0, 0, 0, None, 0, 0, None),
        (None, "Niere", 2, 4, 50.0, 3, 6, 50.0, 0, 0, None, 0, 0, None),
        ("HD", None, 1, 1, 100.0, 1, 1, 100.0, 1, 1, 100.0, 1, 1, 100.0),
    ], f"center string, organ string, {COUNTS}")


def test_followup_coverage(spark):
    assert bag(followup.followup_coverage(performance(spark)).collect()) == bag([("Niere", 3), (None, 1)])


def test_followup_series(spark):
    got = followup.followup_series(performance(spark)).collect()
    assert len(got) == 4 * 4 * 2 and len(followup.followup_series(performance(spark), "Niere").collect()) == 24
    assert bag(r for r in got if r["center"] == "KUM" and r["month"] <= 6) == bag([
        ("KUM", "Niere", "SOLL", 3, 4, 1), ("KUM", "Niere", "IST", 3, 3, 2),
        ("KUM", "Niere", "SOLL", 6, 4, 1), ("KUM", "Niere", "IST", 6, 2, 2),
    ])


def test_followup_organ_table(spark):
    rows = {r["center"]: r for r in followup.followup_organ_table(performance(spark)).collect()}
    assert {c: r["score_3"] for c, r in rows.items()} == {"HD": 0.0, "KUM": 1.0, None: 0.5}
    assert all(r[f"score_{m}"] is None for r in rows.values() for m in (6, 9, 12))
    assert rows["HD"][2:6] == (1, 4, 25.0, 0.0)


def test_latest_snapshot(spark):
    def cell(export, center, date):
        return {"export": export, "center": center, "export_date": date, "form": "General_information", "value": export}

    old, new = dt.date(2020, 1, 1), dt.date(2021, 1, 1)
    exports = [("HD_a", "HD", new), ("HD_b", "HD", new), ("HD_c", "HD", old), ("KUM_a", "KUM", old), ("KUM_b", "KUM", new),
               ("KUM_c", "KUM", None), ("other", None, new), ("TUE_a", "TUE", None)]
    # KUM_b is newer but yields no cells; of the two newest of HD the greater name counts.
    cells = cells_frame(spark, [cell(*e) for e in exports if e[0] != "KUM_b"] + [cell("HD_b", "HD", new)])
    catalog = spark.createDataFrame(exports, "export string, center string, export_date date")
    assert bag(ingest.latest_snapshot(cells, catalog).select("export").collect()) == bag([("HD_b",), ("HD_b",), ("KUM_a",)])


def test_export_manifest(spark):
    b = ExportBuilder()
    b.export("HD_20200101").export("HD_20210101")
    paths = ["Herz/Par_Parasite_complications.csv", "Herz/Par_Parasite_complications(E).csv", "Niere/x/General_information.csv",
             "Niere/x/General_information(M).csv", "LabBio/BloodSample.csv", "LabBio/BloodSample(C).csv", "Stamm/Personenvariablen.csv",
             "general_information.csv", "Readme.txt"]
    ids = {path: b.file("HD_20200101", path, ["A"]) for path in paths}
    # A sidecar of another export does not count.
    b.file("HD_20210101", "Niere/x/General_information(E).csv", ["A"])
    got = b.tables(spark).manifest().select("file_id", "kind", "form", "organ", "e_file_id", "m_file_id", "c_file_id").collect()
    assert bag(got) == bag([
        (ids[paths[0]], "form", "ParasiteComp", "Herz", ids[paths[1]], None, None),
        (ids[paths[2]], "form", "General_information", "Niere", None, ids[paths[3]], None),
        (ids[paths[4]], "blood", None, None, None, None, ids[paths[5]]),
        (ids[paths[6]], "person", None, "Stammzellen", None, None, None),
    ])


def test_person_variables(spark):
    b = ExportBuilder()
    b.export("HD_20200101").export("KUM_20200101")
    header = ["Geburtsjahr", "Patient_ID", "Erfassungsdatum", "Geschlecht"]
    rows = [["1960", " 01", "01.01.2020", "NA"], ["1960", " 01", "01.01.2020", "NA"], ["", "NA", "x", "w"]]
    for export in ("HD_20200101", "KUM_20200101"):
        b.file(export, "Personenvariablen.csv", header, rows)
    b.file("HD_20200101", "LabBio/Personenvariablen.csv", header, rows)
    kept = spark.createDataFrame([("HD_20200101",)], "export string")
    got = ingest.person_variables(b.tables(spark), kept).select("patient_id", "field", "value").collect()
    assert bag(got) == bag([("01", "Geburtsjahr", "1960"), ("01", "Geschlecht", None)] * 2 + [(None, "Geburtsjahr", None), (None, "Geschlecht", "w")])
