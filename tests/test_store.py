"""The stored cell table follows the exports: new ones are ingested, an unchanged listing is read back."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from cohortlens import queries
from cohortlens.plans import ingest
from cohortlens.sources.tables import load_tables
from helpers import WHEN, ExportBuilder, bag
from test_ingest import small_export
from test_streaming import write_tables


def test_versions_follow_the_listing(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="cohortlens-store-"), "tables")
    one = ExportBuilder()
    small_export(one, "HD_20200701")
    write_tables(spark, one, root)
    first = queries._version(spark, root)
    queries._tables.clear()  # as in a new session with the same store
    assert queries._version(spark, root) == first
    two = ExportBuilder()
    small_export(two, "KUM_20210101")
    files = two.tables(spark)
    for name in ("exports", "export_files", "form_lines", "state_lines", "meta_lines"):
        shift = {c: f"{c} + 1000" for c in ("file_id", "export_id")}
        table = getattr(files, name)
        table = table.selectExpr(*(f"{shift[c]} as {c}" if c in shift else c for c in table.columns))
        table.coalesce(1).write.mode("append").parquet(os.path.join(root, f"{name}.parquet"))
    assert {r["export"] for r in queries.stored_cells(spark, root).select("export").distinct().collect()} == {"HD_20200701", "KUM_20210101"}
    second = queries._version(spark, root)
    # The first export's cells stay where they are; only the new one was ingested.
    assert set(first.current) < set(second.current) and len({name for name, _ in second.current}) == 2
    assert bag(queries.stored_cells(spark, root).collect()) == bag(ingest.cell_table(load_tables(spark, root)).collect())
    assert bag(queries.person_variables(spark, root).collect()) == bag(ingest.person_variables(load_tables(spark, root)).select(*ingest.PERSON_COLUMNS).collect())


def test_replaced_and_near_empty_exports(spark):
    """Made-up exports: one is delivered again with another file time and value, one yields a single cell, one goes."""
    root = os.path.join(tempfile.mkdtemp(prefix="cohortlens-store-"), "tables")

    def deliver(value: str, modified: dt.datetime, gone: bool) -> None:
        b = ExportBuilder()
        for name, rows in (("HD_20200701", 2), ("KUM_20210101", 1), ("TUE_20210101", 2)):
            if not (gone and name.startswith("TUE")):
                b.export(name)
                header, cells = ["PatientID", "Dokument", "Container", "Status", "TxDate"], ["1", "D", "C", "2"]
                b.form(name, "Herz/General_information.csv", header, [[*cells, value]] * rows, states=[], dictionary=[["TxDate", "Ja"]])
                b.file(name, "EntryStates.csv", ["Nr", "Code", "Beschreibung", "Label"], [], table="meta")
        b.files = [(*row[:4], modified if row[1].startswith("HD") else row[4]) for row in b.files]
        for name in ("exports", "export_files", "form_lines", "state_lines", "meta_lines"):
            getattr(b.tables(spark), name).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))

    deliver("01.01.2020", WHEN, gone=False)
    assert bag(queries.stored_cells(spark, root).select("export", "value").collect()) == bag(
        [("HD_20200701", "01.01.2020")] * 2 + [("TUE_20210101", "01.01.2020")] * 2)
    deliver("02.02.2020", WHEN + dt.timedelta(days=1), gone=True)
    assert bag(queries.stored_cells(spark, root).select("export", "value").collect()) == bag([("HD_20200701", "02.02.2020")] * 2)
