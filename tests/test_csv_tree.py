"""Export trees read from CSV files give the same cells as the same content given as tables."""

from __future__ import annotations

import io
import os
import tempfile

import pytest

from cohortlens.plans import ingest
from cohortlens.sources.csv_tree import csv_records, load_csv_tree
from cohortlens.sources.tables import load_tables, save_tables
from helpers import ExportBuilder, bag
from test_ingest import HEADER, small_export


def write_tree(b: ExportBuilder, base: str) -> None:
    by_file: dict[int, list] = {}
    for table in ("form", "state", "meta"):
        for fid, line_no, cells in b.lines[table]:
            by_file.setdefault(fid, []).append((line_no, cells))
    for fid, export, path, header, _ in b.files:
        full = os.path.join(base, export, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8", newline="\n") as fh:
            fh.write(";".join(header) + "\n")
            for _, cells in sorted(by_file.get(fid, [])):
                fh.write(";".join(cells) + "\n")


def test_tree_round_trip(spark):
    b = ExportBuilder()
    small_export(b, "HD_20200701")
    # Made-up second export with a space and a plus sign in a folder name, umlauts and a long value.
    b.export("KUM_20210101")
    b.form("KUM_20210101", "Herz/Kohorte 1+2/General_information.csv", HEADER,
           [["010", "D1", "C1", "2", "01.02.2021", "Größe über" + "x" * 5000, "t"],
            ["011", "D2", "C1", "2", "02.02.2021", "NA", "t"]],
           states=[["010", "D1", "C1", "2", "1", "3", "1"]], dictionary=[["TxDate", "Ja"], ["Note", "Ja"]])
    b.file("KUM_20210101", "EntryStates.csv", ["Nr", "Code", "Beschreibung", "Label"],
           [["1", "1", "Zustand", "erfasst"], ["2", "3", "Zustand", "fehlend"]], table="meta")
    base = tempfile.mkdtemp(prefix="cohortlens-tree-")
    write_tree(b, base)
    from_tree = ingest.cell_table(load_csv_tree(spark, base))
    from_tables = ingest.cell_table(b.tables(spark))
    cols = [c for c in from_tables.columns if c != "export_date"] + ["export_date"]
    assert bag(from_tree.select(*cols).collect()) == bag(from_tables.select(*cols).collect())
    assert from_tree.count() == 8


def test_quoting_line_ends_and_names(spark):
    """Made-up files: quoted separators and line breaks, doubled quotes, blank cells, a byte-order mark, a leading '_'."""
    base = tempfile.mkdtemp(prefix="cohortlens-tree-")
    folder = os.path.join(base, "HD_20200701", "Herz")
    os.makedirs(folder)
    long = "x" * 200_000
    files = {
        "_Recipient_Information.csv": '\ufeff"PatientID";Note;TxDate\r\n\r\n;"mild;\nstable";30.11.2019\r\n"1";"say ""no""";',
        "General_information.csv": f"PatientID;Note\n NA ;{long}\n\n",
        "Unrelated.csv": "A\n1\n",
        "Readme.txt": "no table",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    loaded = load_csv_tree(spark, base)
    rows = loaded.form_lines.join(loaded.export_files, "file_id").orderBy("path", "line_no").collect()
    assert [r["cells"] for r in rows] == [[" NA ", long], ["", "mild;\nstable", "30.11.2019"], ["1", 'say "no"', ""]]
    assert {r["path"]: r["header"] for r in loaded.export_files.collect()} == {
        "Herz/_Recipient_Information.csv": ["PatientID", "Note", "TxDate"], "Herz/General_information.csv": ["PatientID", "Note"],
        "Herz/Unrelated.csv": ["A"], "Herz/Readme.txt": None,
    }
    stored = tempfile.mkdtemp(prefix="cohortlens-tables-")
    save_tables(loaded, stored)
    assert load_tables(spark, stored).form_lines.count() == 3


@pytest.mark.parametrize(("text", "records"), [
    ("x\ry;2\n", [["x\ry", "2"]]),
    ("x\r\r\ny\r\n", [["x\r"], ["y"]]),
    ("a;b\r", [["a", "b\r"]]),
    ("\r\n\n\r\r\n", [["\r"]]),
    ('"a\r\n\r";"";5" tube\r\n""\n;\n', [["a\r\n\r", "", '5" tube'], [""], ["", ""]]),
    ('"x""";"""";""""""', [['x"', '"', '""']]),
])
def test_carriage_returns_and_quotes(text, records):
    """Made-up files: only the carriage return of a line end goes, all others are text."""
    assert list(csv_records(io.BytesIO(text.encode()))) == records


@pytest.mark.parametrize("text", ['"a;b\n', '"a"b;c\n'])
def test_broken_quoting_is_an_error(text):
    with pytest.raises(ValueError):
        list(csv_records(io.BytesIO(text.encode())))


def test_unreadable_file_is_named(spark):
    """Deliberately broken text: bytes that are no UTF-8 stop the load with the file's name."""
    base = tempfile.mkdtemp(prefix="cohortlens-tree-")
    os.makedirs(os.path.join(base, "HD_20200701"))
    with open(os.path.join(base, "HD_20200701", "General_information.csv"), "wb") as fh:
        fh.write(b"PatientID\n\xff\n")
    with pytest.raises(Exception, match="cannot read HD_20200701/General_information.csv"):
        load_csv_tree(spark, base).form_lines.collect()
