"""Plan checks of what is sent and shuffled: shared headers once, lines before they are unpivoted, documents once."""

from __future__ import annotations

import re

from cohortlens.operators.joins import lookup_join, shared_lookup_join
from cohortlens.plans import ingest, renames
from cohortlens.plans.store import CELL_PARTITIONS, read_deliveries, write_current_cells, write_delivery
from cohortlens.sources.lines import dictionary_lines
from cohortlens.sources.manifest import export_manifest
from cohortlens.sources.tables import load_tables, save_tables
from cohortlens.streaming import incremental
from helpers import ExportBuilder, bag, cells_frame


def plan_text(df, mode: str = "formatted") -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(mode)
    return df._jdf.queryExecution().explainString(mode)


def broadcast_columns(df) -> list[str]:
    """The columns of each broadcast table of the plan."""
    return re.findall(r"\) BroadcastExchange\nInput \[\d+\]: \[(.*)\]", plan_text(df))


def made_up_tables(spark):
    b = ExportBuilder().export("HD_20200101")
    header = ["PatientID", "Dokument", "Container", "Status", "Erfassungsdatum", "TxDate"]
    for i in range(3):
        rows = [[f"P{i}", "D1", "1", "2", "01.01.2020", "02.01.2020"]]
        b.form("HD_20200101", f"/Niere/{i}/General_information.csv", header, rows, states=rows, dictionary=[["TxDate", "Ja"]])
    return b.tables(spark)


def test_shared_lookup_equals_lookup(spark):
    big = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (3, "d"), (4, "e")], "k int, v string")
    small = spark.createDataFrame([(1, ["x", None]), (2, ["x", None]), (3, None), (3, ["x"])], "k int, header array<string>")
    expected = bag(lookup_join(big, small, ["k"]).collect())
    assert bag(shared_lookup_join(big, small, ["k"], ["header"]).collect()) == expected and len(expected) == 5


def test_headers_are_not_sent_per_file(spark):
    t = made_up_tables(spark)
    sent = broadcast_columns(renames.document_cells(t.export_files, t.form_lines))
    assert any("file_id" in s for s in sent) and not any("file_id" in s and "header" in s for s in sent)
    sent = broadcast_columns(ingest.unfiltered_cells(t))
    assert any("file_id" in s for s in sent) and not any("file_id" in s and "fields" in s for s in sent)


def without_small_broadcasts(spark, build):
    """What build() returns when Spark sends no table to all tasks of its own accord."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        return build()
    finally:
        spark.conf.set(key, before)


def test_headers_of_entry_state_files_are_not_sent(spark):
    t = made_up_tables(spark)
    fields = ingest.record_fields(export_manifest(t.export_files), t.export_files)
    assert without_small_broadcasts(spark, lambda: broadcast_columns(fields)) == []
    assert [(r["field"], r["value_pos"], r["state_pos"]) for r in fields.collect()] == [("TxDate", 6, 6)] * 3


def test_dictionaries_are_not_sent(spark):
    t = made_up_tables(spark)
    lines = dictionary_lines(export_manifest(t.export_files), t.export_files, t.meta_lines)
    assert without_small_broadcasts(spark, lambda: broadcast_columns(lines)) == []
    assert [(r["feld"], r["pflichtfeld"]) for r in lines.collect()] == [("TxDate", "Ja")] * 3


def test_the_file_listing_is_not_sent_however_small_its_files_are(spark, tmp_path, monkeypatch):
    save_tables(made_up_tables(spark), str(tmp_path))
    t = load_tables(spark, str(tmp_path))
    manifest = export_manifest(t.export_files)
    for table in (manifest, ingest.record_fields(manifest, t.export_files), dictionary_lines(manifest, t.export_files, t.meta_lines)):
        assert broadcast_columns(table) == []
    monkeypatch.setattr(incremental, "MOST_PUSHED_FILES", 0)
    announced = incremental.announced_tables(t, t.exports)
    assert broadcast_columns(announced.form_lines) == broadcast_columns(announced.state_lines) == []


def test_the_patient_of_a_person_line_is_read_once(spark):
    b = ExportBuilder().export("HD_20200101")
    b.file("HD_20200101", "Personenvariablen.csv", ["PatientID", "Sex", "Born"], [[" 7", "f", "1970"], ["8", "NA", "1980"]])
    t = b.tables(spark)
    persons = ingest.person_variables(t, kept=t.exports.select("export"))
    assert sorted(tuple(r)[2:] for r in persons.fillna("").collect()) == [("7", "Born", "1970"), ("7", "Sex", "f"), ("8", "Born", "1980"), ("8", "Sex", "")]
    assert re.search(r"Generate posexplode\([^)]*\), \[[^\]]*patient_id", plan_text(persons, "simple"))


def test_lines_are_placed_before_they_are_unpivoted(spark):
    t = made_up_tables(spark)
    placed = ingest.unfiltered_cells(t, place_by=CELL_PARTITIONS)
    assert bag(placed.collect()) == bag(ingest.unfiltered_cells(t).collect())
    text = plan_text(placed, "simple")
    assert text.index("Generate inline") < text.index("REBALANCE_PARTITIONS_BY_COL")


def test_delivered_lines_are_placed_before_they_are_unpivoted(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(incremental, "write_delivery", lambda cells, *_, placed=False: seen.append((plan_text(cells, "simple"), placed)))
    t = made_up_tables(spark)
    incremental.ingest_announced(t, t.exports, "not written", 0)
    [(text, placed)] = seen
    assert placed and text.index("Generate inline") < text.index("REBALANCE_PARTITIONS_BY_COL")


def test_a_delivery_with_one_cell_leaves_none(spark, tmp_path):
    names = spark.createDataFrame([("A",), ("B",)], "export string")
    cells = [{"export": e, "center": "HD", "form": "F", "field": f} for e in "AB" for f in "xy"]
    write_delivery(cells_frame(spark, cells), names, str(tmp_path), 0)
    write_delivery(cells_frame(spark, cells[:1]), names.where("export = 'A'"), str(tmp_path), 1)
    assert sorted((r["export"], r["field"]) for r in read_deliveries(spark, str(tmp_path)).collect()) == [("B", "x"), ("B", "y")]


def test_merged_cells_are_stored_by_form_as_they_come(spark, tmp_path):
    cells = cells_frame(spark, [{"export": e, "form": f, "field": "a"} for e in "xy" for f in "FG"])
    write_current_cells(cells, str(tmp_path / "current"))
    assert {p.name for p in (tmp_path / "current").glob("*=*")} == {"form=F", "form=G"}
    assert spark.read.parquet(str(tmp_path / "current")).count() == 4
