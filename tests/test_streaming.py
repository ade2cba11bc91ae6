"""Streaming ingest on made-up exports: stop, restart and a repeated delivery give the batch result."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from cohortlens.plans import ingest
from cohortlens.streaming.incremental import ANNOUNCEMENT_SCHEMA, run_export_stream, stored_cell_table
from helpers import ExportBuilder, bag
from test_ingest import small_export


def write_tables(spark, b: ExportBuilder, root: str) -> None:
    t = b.tables(spark)
    for name in ("exports", "export_files", "form_lines", "state_lines", "meta_lines"):
        getattr(t, name).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))


def announce(spark, inbox: str, rows) -> None:
    spark.createDataFrame(rows, ANNOUNCEMENT_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)


def test_stream_resumes_and_replaces(spark):
    base = tempfile.mkdtemp(prefix="cohortlens-stream-")
    root, inbox, store, ckpt = (os.path.join(base, p) for p in ("tables", "inbox", "cells", "ckpt"))
    b = ExportBuilder()
    small_export(b, "HD_20200701")
    small_export(b, "KUM_20210101")
    small_export(b, "MRI_20210301")  # listed in the files but never announced
    write_tables(spark, b, root)
    t1, t2 = dt.datetime(2021, 1, 2), dt.datetime(2021, 1, 3)
    announce(spark, inbox, [(1, "HD_20200701", "/in", t1)])
    run_export_stream(spark, root, inbox, store, ckpt)
    announce(spark, inbox, [(2, "KUM_20210101", "/in", t2)])
    announce(spark, inbox, [(3, "HD_20200701", "/in", t2)])
    run_export_stream(spark, root, inbox, store, ckpt)
    got = stored_cell_table(spark, store)
    full = ingest.cell_table(b.tables(spark)).where("export <> 'MRI_20210301'")
    assert bag(got.collect()) == bag(full.collect())
    assert got.count() == 8


def test_new_delivery_replaces_whole_export(spark):
    """A second delivery without a form leaves none of that form's earlier cells."""
    base = tempfile.mkdtemp(prefix="cohortlens-stream-")
    first, second, inbox, store, ckpt = (os.path.join(base, p) for p in ("first", "second", "inbox", "cells", "ckpt"))
    b = ExportBuilder()
    small_export(b, "HD_20200701")
    b.form("HD_20200701", "Herz/K1/Recipient_Information.csv", ["PatientID", "Dokument", "Container", "Status", "DateFU"],
           [["001", "V1", "C1", "2", "01.03.2020"]], states=[["001", "V1", "C1", "2", "1"]], dictionary=[["DateFU", "Ja"]])
    write_tables(spark, b, first)
    announce(spark, inbox, [(1, "HD_20200701", "/in", dt.datetime(2021, 1, 2))])
    run_export_stream(spark, first, inbox, store, ckpt)
    assert stored_cell_table(spark, store).where("form = 'Recipient_Information'").count() == 1
    again = ExportBuilder()
    small_export(again, "HD_20200701")
    write_tables(spark, again, second)
    announce(spark, inbox, [(2, "HD_20200701", "/in", dt.datetime(2021, 1, 3))])
    run_export_stream(spark, second, inbox, store, ckpt)
    assert bag(stored_cell_table(spark, store).collect()) == bag(ingest.cell_table(again.tables(spark)).collect())
