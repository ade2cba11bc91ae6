"""Ingest on small made-up exports: header order, sidecars, repeats and near-empty exports."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortlens.plans import ingest
from cohortlens.sources import lines
from helpers import ExportBuilder, bag

HEADER = ["PatientID", "Dokument", "Container", "Status", "TxDate", "Note", "Tmp"]
ENTRY_STATES = [["1", "Zustand", "1", "filled"], ["2", "Zustand", "3", "missing"], ["3", "Other", "1", "ignored"]]


def small_export(b: ExportBuilder, name: str = "HD_20200701") -> None:
    b.export(name)
    b.form(
        name,
        "Niere/General_information.csv",
        HEADER,
        [
            ["007", "D1", "C1", "2", "30.11.2019", "NA", "x"],
            ["008", "D2", "C1", "0", "15.01.2020", "hi", "x"],
            ["009", "D3", "C1", "-1", "01.01.2019", "no", "x"],
        ],
        states=[["007", "D1", "C1", "2", "1", "3", "1"], ["009", "D3", "C1", "-1", "1", "1", "1"]],
        dictionary=[["TxDate", "Ja"], ["Note", "Nein"]],
    )
    b.file(name, "EntryStates.csv", ["Nr", "Beschreibung", "Code", "Label"], ENTRY_STATES, table="meta")


def test_golden_cells(spark):
    b = ExportBuilder()
    small_export(b)
    cells = ingest.cell_table(b.tables(spark))
    got = bag(cells.select("patient_id", "field", "value", "mandatory", "entry_state", "entry_state_label").collect())
    assert got == bag([
        ("007", "TxDate", "30.11.2019", "Ja", "1", "filled"),
        ("007", "Note", None, "Nein", "3", "missing"),
        ("008", "TxDate", "15.01.2020", "Ja", None, None),
        ("008", "Note", "hi", "Nein", None, None),
    ])
    meta = {tuple(r) for r in cells.select("export", "center", "organ", "form", "export_date", "entry_date").collect()}
    assert meta == {("HD_20200701", "HD", "Niere", "General_information", dt.date(2020, 7, 1), None)}


def test_reordered_columns_and_repeats(spark):
    b = ExportBuilder()
    small_export(b)
    # Made-up second file: other column order in data and sidecar, an alias form name,
    # a document on two lines with different containers, a blank mandatory flag.
    b.form(
        "HD_20200701",
        "Herz/Kohorte 1/Transplant_proceedings_overview.csv",
        ["Status", "Note", " PatientX", "Patient_ID", "Dokument", "Container"],
        [["2", "a", "p", " 010", "D9", "C1"], ["2", "b", "p", "010", "D9", "C2"]],
        states=[["3", "D9", "C1", "010", "2", "p"]],
        state_header=["Note", "Dokument", "Container", "Patient_ID", "Status", " PatientX"],
        dictionary=[["Note", ""], [" PatientX", "NA"]],
    )
    cells = ingest.cell_table(b.tables(spark)).where("organ = 'Herz'")
    got = bag(cells.select("form", "patient_id", "container", "field", "value", "mandatory", "entry_state").collect())
    # Both lines match the single state line by patient and document; ' PatientX' has a null flag.
    assert got == bag([
        ("TransplantProcOver", "010", "C1", "Note", "a", "", "3"),
        ("TransplantProcOver", "010", "C2", "Note", "b", "", "3"),
    ])


def test_header_only_form_and_near_empty_export(spark):
    b = ExportBuilder()
    small_export(b)
    b.export("KUM_20200701")
    b.form("KUM_20200701", "Lunge/General_information.csv", HEADER, [["1", "D", "C", "2", "x", "y", "z"]],
           states=[], dictionary=[["TxDate", "Ja"]])
    b.form("KUM_20200701", "Leber/General_information.csv", HEADER, [], states=[], dictionary=[["TxDate", "Ja"]])
    t = b.tables(spark)
    assert {r.export for r in ingest.cell_table(t).select("export").distinct().collect()} == {"HD_20200701"}
    report = {r.export: (r.cells, r.kept) for r in ingest.skip_empty_exports(t).collect()}
    assert report == {"HD_20200701": (4, True), "KUM_20200701": (1, False)}


def test_missing_sidecar_is_an_error(spark):
    b = ExportBuilder()
    small_export(b)
    b.form("HD_20200701", "Herz/General_information.csv", HEADER, [], states=None, dictionary=[])
    with pytest.raises(ingest.MissingSidecarError, match="Herz/General_information.csv"):
        ingest.cell_table(b.tables(spark))


def test_form_records_keep_every_line(spark):
    b = ExportBuilder()
    small_export(b)
    b.form("HD_20200701", "Niere/Recipient_Information.csv", ["Patient_ID", "Status", "Dokument"],
           [["1", " 2", "D"], ["1", "NA", "D"], ["1", "zwei", "D"], ["1"]], states=[], dictionary=[])
    t = b.tables(spark)
    recs = lines.form_records(t.manifest(), t.form_lines).where("form = 'Recipient_Information'")
    assert sorted(r.status if r.status is not None else -99 for r in recs.collect()) == [-99, -99, -99, 2]


def test_one_line_export_kept_when_states_repeat(spark):
    b = ExportBuilder()
    small_export(b)
    # Made-up export with one live line and one flagged field, but two matching state lines: two cells.
    b.export("MRI_20200701")
    b.form("MRI_20200701", "Lunge/General_information.csv", HEADER, [["1", "D", "C", "2", "x", "y", "z"]],
           states=[["1", "D", "C", "2", "1", "1", "1"], ["1", "D", "C2", "2", "3", "1", "1"]],
           dictionary=[["TxDate", "Ja"]])
    cells = ingest.cell_table(b.tables(spark)).where("export = 'MRI_20200701'")
    assert sorted(r.entry_state for r in cells.collect()) == ["1", "3"]


def test_only_ids_and_cells_are_shuffled(spark):
    """What is known per file joins the lines after the shuffle with the entry states."""
    b = ExportBuilder()
    small_export(b, "HD_20200701")
    assert set(ingest.lines_with_states(b.tables(spark)).columns) == {
        "file_id", "line_no", "cells", "patient_id", "document_id", "container", "entry_date", "status", "state_cells",
    }
