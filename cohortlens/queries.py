"""Jobs over a folder of export tables: each takes (spark, root) and returns a DataFrame.

`root` holds the five export tables as `<name>.parquet`. The reports share one
cell table: the first job that needs it ingests the exports and writes the
table (partitioned by export and form) to the store folder; later jobs, also of
later sessions with the same store, read it and ingest only exports whose files
are new or have changed. Each job states
its result columns in its docstring.
"""

from __future__ import annotations

import datetime as dt
import os
import threading
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import config
from cohortlens.plans import (
    controls,
    dashboard,
    followup,
    ingest,
    renames,
)
from cohortlens.plans.ingest import CELL_SCHEMA
from cohortlens.plans.store import (
    CELL_PARTITIONS,
    StoredExports,
    find_exports,
    is_complete,
    read_cell_table,
    record_ingest,
    write_cell_table,
    write_current_cells,
    write_person_variables,
)
from cohortlens.session import checkpoint_dir, store_dir
from cohortlens.sources import lines, manifest
from cohortlens.sources.tables import ExportTables, load_tables
from cohortlens.streaming.incremental import announced_tables, run_export_stream, stored_cell_table

_lock = threading.RLock()
_tables: dict[tuple[str, str], tuple[int, ExportTables]] = {}
_stored: dict[tuple[str, int], StoredExports] = {}


def tables(spark: SparkSession, root: str) -> ExportTables:
    """The export tables under root as they are now.

    Metadata derived from them is reused while the listing of files and
    deliveries stays the same, and released when it changes.
    """
    key = (spark.sparkContext.applicationId, os.path.abspath(root))
    with _lock:
        fresh = load_tables(spark, root)
        mark = fresh.listing_mark()
        known = _tables.get(key)
        if known is None or known[0] != mark:
            if known is not None:
                known[1].release()
            _tables[key] = known = (mark, fresh)
        return known[1]


def ingest_exports(spark: SparkSession, root: str, names: set[str]) -> None:
    """Ingest the named exports: their cells and person variables go to new folders of the store.

    They are recorded once both are complete, so a failed run leaves the store
    as it was. Near-empty exports are told by the cells that were written.
    """
    t = tables(spark, root)
    marks, base, name = t.export_marks(), store_dir(spark, root), f"{time.time_ns():020}-{uuid.uuid4().hex[:8]}"
    part = t if names == marks.keys() else announced_tables(t, spark.createDataFrame([(n,) for n in names], "export string"))
    new = StoredExports(base, (), ())
    cells = new.folder("cells", name)
    write_cell_table(ingest.unfiltered_cells(part, place_by=CELL_PARTITIONS), cells, placed=True)
    # One row per export; the counts come from the file footers.
    counts = {r["export"]: r["cells"] for r in ingest.export_cell_counts(read_cell_table(spark, cells)).collect()}
    kept = [(n,) for n, count in counts.items() if count >= ingest.MIN_CELLS]
    persons = ingest.person_variables(part, kept=spark.createDataFrame(kept, "export string"))
    write_person_variables(persons, new.folder("persons", name))
    record_ingest(spark, base, name, {n: marks[n] for n in names}, counts)
    if part is not t:
        part.release()


def _version(spark: SparkSession, root: str) -> StoredExports:
    """The stored form of the present exports; those that are new or changed are ingested first."""
    with _lock:
        t, base = tables(spark, root), store_dir(spark, root)
        key = (base, t.listing_mark())
        if key not in _stored:
            found, missing = find_exports(spark, base, t.export_marks(), ingest.MIN_CELLS)
            if missing:
                ingest_exports(spark, root, missing)
                found, _ = find_exports(spark, base, t.export_marks(), ingest.MIN_CELLS)
            _stored[key] = found
        return _stored[key]


def stored_cells(spark: SparkSession, root: str) -> DataFrame:
    """The cell table of root, read from the store."""
    return _version(spark, root).read(spark, "cells", CELL_SCHEMA, ingest.CELL_COLUMNS)


def _kept(spark: SparkSession, root: str, name: str, rows: DataFrame) -> DataFrame:
    """A table derived from the cell table, written once per stored version and read from there by every report."""
    version = _version(spark, root)
    folder = os.path.join(version.base, name, version.name())
    with _lock:
        if not is_complete(spark, folder):
            rows.hint("rebalance").write.mode("overwrite").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return tables(spark, root).catalog()


def _manifest(spark: SparkSession, root: str) -> DataFrame:
    return tables(spark, root).manifest()


# Sources -------------------------------------------------------------------


def export_catalog(spark: SparkSession, root: str) -> DataFrame:
    """export, center, export_date, delivered_at: one row per export name."""
    return _catalog(spark, root)


def export_manifest(spark: SparkSession, root: str) -> DataFrame:
    """file_id, export, path, kind, form, organ, e_file_id, m_file_id, c_file_id of the files the reports read."""
    return _manifest(spark, root).select(*manifest.MANIFEST_COLUMNS)


def header_variants(spark: SparkSession, root: str) -> DataFrame:
    """form, header, files, exports, first_export_date, last_export_date per distinct form layout."""
    t = tables(spark, root)
    return manifest.header_variants(_manifest(spark, root), _catalog(spark, root), t.metadata_bound())


def form_records(spark: SparkSession, root: str) -> DataFrame:
    """Every form data line with export, path, form, organ, patient_id, document_id, container, entry_date, status."""
    t = tables(spark, root)
    return lines.form_records(_manifest(spark, root), t.form_lines, bound=t.metadata_bound())


def entry_state_scan(spark: SparkSession, root: str) -> DataFrame:
    """export, code, label, description of the entry-state codes of each export's first EntryStates file."""
    t = tables(spark, root)
    return lines.entry_state_scan(t.export_files, t.meta_lines)


# Ingest --------------------------------------------------------------------


def cell_table(spark: SparkSession, root: str) -> DataFrame:
    """The cells of all exports; exports that are new or changed since the last call are ingested and stored first."""
    return stored_cells(spark, root)


def person_variables(spark: SparkSession, root: str) -> DataFrame:
    """export, file, patient_id, field, value of the person files of the kept exports (stored beside the cells)."""
    return _version(spark, root).read(spark, "persons", ingest.PERSON_SCHEMA, ingest.PERSON_COLUMNS)


def skip_empty_exports(spark: SparkSession, root: str) -> DataFrame:
    """export, cells, kept, person_files: what each export yields and whether the ingest keeps it."""
    return ingest.skip_empty_exports(tables(spark, root))


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The cells of each centre's most recent export."""
    return ingest.latest_snapshot(stored_cells(spark, root), _catalog(spark, root))


# Profiling -----------------------------------------------------------------


def renamed_fields(spark: SparkSession, root: str) -> DataFrame:
    """file_a, column_a, file_b, column_b, documents, equal."""
    checkpoint_dir(spark)
    t = tables(spark, root)
    return renames.renamed_fields(renames.document_cells(t.export_files, t.form_lines, t.metadata_bound()))


# Population ----------------------------------------------------------------


# Samples -------------------------------------------------------------------


# Follow-up -----------------------------------------------------------------


def followup_dates(spark: SparkSession, root: str) -> DataFrame:
    """patient_id, center, organ, key, value, date."""
    return _kept(spark, root, "followup-dates", followup.followup_dates(stored_cells(spark, root)))


def transplant_dates(spark: SparkSession, root: str) -> DataFrame:
    """patient_id, center, organ, tx_date."""
    return followup.transplant_dates(followup_dates(spark, root))


def visit_number(spark: SparkSession, root: str) -> DataFrame:
    """patient_id, center, organ, value, visit_date, visit."""
    return followup.visit_number(followup_dates(spark, root))


def milestone_windows(spark: SparkSession, root: str, as_of: str | dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """patient_id, center, organ, tx_date, month, window_start, window_end, due."""
    return followup.milestone_windows(transplant_dates(spark, root), as_of)


def followup_visits(spark: SparkSession, root: str, as_of: str | dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """patient_id, center, organ, tx_date, visit, visit_date, tx_days, visit_days, month, window_start, window_end, checked, due, verdict."""
    dates = followup_dates(spark, root)
    return followup.followup_visits(followup.transplant_dates(dates), followup.visit_number(dates), as_of)


def followup_patient_flags(spark: SparkSession, root: str, as_of: str | dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """patient_id, center, organ, month, actual, due."""
    return followup.followup_patient_flags(followup_visits(spark, root, as_of))


def followup_performance(spark: SparkSession, root: str, as_of: str | dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """center, organ, then actual_m, due_m, performance_m for m = 3, 6, 9, 12."""
    return followup.followup_performance(followup_patient_flags(spark, root, as_of))


def followup_coverage(spark: SparkSession, root: str, as_of: str | dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """organ, n."""
    return followup.followup_coverage(followup_performance(spark, root, as_of))


def followup_series(
    spark: SparkSession, root: str, as_of: str | dt.date = config.DEFAULT_AS_OF, organ: str | None = None
) -> DataFrame:
    """center, organ, indicator, month, patients, position."""
    return followup.followup_series(followup_performance(spark, root, as_of), organ)


def followup_organ_table(
    spark: SparkSession, root: str, as_of: str | dt.date = config.DEFAULT_AS_OF, organ: str = "Niere"
) -> DataFrame:
    """center, organ, then actual_m, due_m, performance_m, score_m for m = 3, 6, 9, 12."""
    return followup.followup_organ_table(followup_performance(spark, root, as_of), organ)


def verdict_counts(spark: SparkSession, root: str, as_of: str | dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """center, organ, month, verdict, entries, patients."""
    return followup.verdict_counts(followup_visits(spark, root, as_of))


def followup_performance_due_only(
    spark: SparkSession, root: str, as_of: str | dt.date = config.DEFAULT_AS_OF
) -> DataFrame:
    """center, organ, then actual_m, due_m, performance_m for m = 3, 6, 9, 12, counting due milestones only."""
    dates = followup_dates(spark, root)
    windows = followup.milestone_windows(followup.transplant_dates(dates), as_of)
    return followup.followup_performance_due_only(windows, _visit_dates(dates))


def followup_due_trend(
    spark: SparkSession, root: str, first: str = "2019-01-31", last: str = "2024-06-30"
) -> DataFrame:
    """as_of, center, organ, month, actual, due, performance at every month end."""
    dates = followup_dates(spark, root)
    windows = followup.milestone_windows(followup.transplant_dates(dates), last)
    return followup.followup_due_trend(windows, _visit_dates(dates), first, last)


def followup_verdict_trend(
    spark: SparkSession, root: str, first: str = "2019-01-31", last: str = "2025-01-31"
) -> DataFrame:
    """as_of, center, organ, month, verdict, entries, patients, unvisited at every month end."""
    t = tables(spark, root)
    return followup.followup_verdict_trend(stored_cells(spark, root), t.exports, first, last, bound=t.metadata_bound())


def _visit_dates(dates: DataFrame) -> DataFrame:
    """Visit rows with their dates; matching a visit to a window needs no visit number."""
    return dates.where(F.col("key") == config.VISIT_DATE_KEY).select(
        "patient_id", "center", "organ", F.col("date").alias("visit_date")
    )


# Missingness ---------------------------------------------------------------


# Dashboard -----------------------------------------------------------------
