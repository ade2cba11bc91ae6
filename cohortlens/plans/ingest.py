"""Ingest: all exports into one long cell table, plus the person variables.

Plan, per the shape of the data:

1. The manifest pairs each form file with its (E) and (M) sidecars; a form
   file lacking either stops the ingest with an error naming it.
2. Form lines are matched to their file layout (broadcast after a size check)
   and read by header name; lines with status < 0 or no status are dropped.
3. Each data line is joined, still wide, to the (E) lines of its sidecar with
   the same patient and document. This shuffles one row per line, not one per
   cell; adaptive execution splits a hot document.
4. The lines are brought together by export and form, as the table is stored,
   and only then unpivoted, by joining the file's field table: one
   row per header field that its (M) dictionary flags, with the field's
   position in the data and in the (E) header.
5. State labels and the export's centre and date come from small lookups.
6. Exports that yield at most one cell are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens import config
from cohortlens.functions.text import cell_at, cell_text, id_text
from cohortlens.operators.joins import SHARED_MARK, lookup_join, shared_lookup_join, shuffled_join, split_shared
from cohortlens.sources.lines import (
    LINE_KEY,
    read_records,
    dictionary_lines,
    entry_state_scan,
    record_layout,
)
from cohortlens.sources.tables import ExportTables

CELL_COLUMNS = (
    "export",
    "export_date",
    "center",
    "organ",
    "form",
    "file",
    "patient_id",
    "document_id",
    "container",
    "status",
    "entry_date",
    "field",
    "value",
    "mandatory",
    "entry_state",
    "entry_state_label",
)

CELL_SCHEMA = T.StructType(
    [
        T.StructField("export", T.StringType()),
        T.StructField("export_date", T.DateType()),
        T.StructField("center", T.StringType()),
        T.StructField("organ", T.StringType()),
        T.StructField("form", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("document_id", T.StringType()),
        T.StructField("container", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("entry_date", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("mandatory", T.StringType()),
        T.StructField("entry_state", T.StringType()),
        T.StructField("entry_state_label", T.StringType()),
    ]
)

#: Exports with fewer cells than this are left out.
MIN_CELLS = 2

PERSON_COLUMNS = ("export", "file", "patient_id", "field", "value")

PERSON_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in PERSON_COLUMNS])


class MissingSidecarError(RuntimeError):
    """A form file has no (E) or no (M) sidecar in its export."""


def check_sidecars(manifest: DataFrame, max_listed: int = 20) -> None:
    """Stop with an error naming the form files that lack their (E) or (M) sidecar."""
    missing = manifest.where(
        (F.col("kind") == "form") & (F.col("e_file_id").isNull() | F.col("m_file_id").isNull())
    ).select("export", "path", F.col("e_file_id").isNull().alias("no_e"), F.col("m_file_id").isNull().alias("no_m"))
    found = missing.orderBy("export", "path").limit(max_listed).collect()
    if found:
        total = len(found) if len(found) < max_listed else missing.count()
        names = ", ".join(
            f"{r['export']}/{r['path']} (missing {'(E)' if r['no_e'] else ''}{'(M)' if r['no_m'] else ''})" for r in found
        )
        more = f" and {total - len(found)} more" if total > len(found) else ""
        raise MissingSidecarError(f"{total} form files without sidecar: {names}{more}")


def record_fields(manifest: DataFrame, export_files: DataFrame) -> DataFrame:
    """Header fields of each form file: every header position other than the record columns.

    Columns: file_id, value_pos (1-based), field, state_pos (position of the
    same name in the (E) sidecar's header, 0 if absent), m_file_id.
    """
    forms = manifest.where(F.col("kind") == "form").select("file_id", "header", "e_file_id", "m_file_id")
    e_headers = export_files.select(F.col("file_id").alias("e_file_id"), F.col("header").alias("e_header"))
    # There is a header for every file, so headers are shuffled to their files, not sent to all tasks.
    forms = shuffled_join(forms, e_headers, "e_file_id", "left")
    exploded = forms.select(
        "file_id",
        "m_file_id",
        "e_header",
        F.posexplode("header").alias("idx", "field"),
        F.coalesce(
            F.array_position(F.transform("header", lambda h: h.startswith(config.PATIENT_PREFIX)), True), F.lit(0)
        ).alias("p_pos"),
    )
    fields = exploded.where(
        ((F.col("idx") + 1) != F.col("p_pos")) & ~F.coalesce(F.col("field").isin(*config.RECORD_COLUMNS), F.lit(False))
    )
    return fields.select(
        "file_id",
        (F.col("idx") + 1).cast("int").alias("value_pos"),
        "field",
        F.coalesce(F.array_position("e_header", F.col("field")), F.lit(0)).cast("int").alias("state_pos"),
        "m_file_id",
    )


def dictionary_fields(manifest: DataFrame, export_files: DataFrame, meta_lines: DataFrame) -> DataFrame:
    """Fields of each form file that its (M) dictionary lists with a non-null flag; one row per dictionary line."""
    fields = record_fields(manifest, export_files)
    dictionary = dictionary_lines(manifest, export_files, meta_lines).where(F.col("pflichtfeld").isNotNull())
    dictionary = dictionary.select(
        F.col("data_file_id").alias("file_id"), F.col("feld").alias("field"), F.col("pflichtfeld").alias("mandatory")
    )
    return shuffled_join(fields, dictionary, ["file_id", "field"]).drop("m_file_id")


def form_file_plan(tables: ExportTables) -> DataFrame:
    """One row per form data file: its export, centre, date, form, organ, record-column positions,
    (E) sidecar and the array of its dictionary-flagged fields (value and state positions, mandatory flag).

    The array per file is bounded by the file's header, not by its lines.
    The table is small and materialised, so every line is matched to it with
    one broadcast join.
    """

    def build() -> DataFrame:
        bound = tables.metadata_bound()
        manifest = tables.manifest()
        fields = dictionary_fields(manifest, tables.listing(), tables.meta_lines)
        packed = fields.groupBy("file_id").agg(
            F.array_sort(F.collect_list(F.struct("value_pos", "state_pos", "field", "mandatory"))).alias("fields")
        )
        files = manifest.where(F.col("kind") == "form").select(
            "file_id", "export", "path", "form", "organ", "header", "e_file_id"
        )
        files = record_layout(files).drop("header")
        files = lookup_join(files, tables.catalog().select("export", "center", "export_date"), ["export"], "left", bound=bound)
        return shuffled_join(files, packed, "file_id")

    return tables.derived("form_file_plan", build)


def state_file_plan(tables: ExportTables) -> DataFrame:
    """Record-column positions of every (E) sidecar of a form file, materialised."""

    def build() -> DataFrame:
        e_ids = tables.manifest().where(F.col("kind") == "form").select(F.col("e_file_id").alias("file_id")).distinct()
        e_files = shuffled_join(tables.listing().select("file_id", "header"), e_ids, "file_id", "left_semi")
        return record_layout(e_files).drop("header")

    return tables.derived("state_file_plan", build)


def entry_labels(tables: ExportTables) -> DataFrame:
    """(export, entry_state, entry_state_label) from each export's first EntryStates file, materialised."""
    return tables.derived(
        "entry_labels",
        lambda: entry_state_scan(tables.listing(), tables.meta_lines).select(
            "export", F.col("code").alias("entry_state"), F.col("label").alias("entry_state_label")
        ),
    )


def lines_with_states(tables: ExportTables) -> DataFrame:
    """Live form lines, still wide, each with the cells of its (E) lines.

    Only ids and cells are shuffled; what is known per file is looked up afterwards.
    """
    bound = tables.metadata_bound()
    layout = form_file_plan(tables).select("file_id", "e_file_id", "_p_pos", "_d_pos", "_c_pos", "_s_pos", "_e_pos")
    data = read_records(tables.form_lines, layout, bound).where(F.col("status") >= 0).drop("_p_pos")
    states = read_records(tables.state_lines, state_file_plan(tables), bound).where(F.col("status") >= 0)
    states = states.select(
        F.col("file_id").alias("e_file_id"), "patient_id", "document_id", F.col("cells").alias("state_cells")
    )
    return data.join(states, ["e_file_id", "patient_id", "document_id"], "left").drop("e_file_id")


def unfiltered_cells(tables: ExportTables, check: bool = True, place_by: Sequence[str] = ()) -> DataFrame:
    """The cell table before exports with at most one cell are dropped.

    With `place_by`, rows alike in these columns of a file are brought together
    while a line is still one row, for a table stored by them.
    """
    if check:
        check_sidecars(tables.manifest())
    bound = tables.metadata_bound()
    files = form_file_plan(tables).select("file_id", "export", "path", "form", "organ", "center", "export_date", "fields")
    # Each file is sent once, with its path; what many files share is looked up by its mark.
    paths, values = split_shared(files, [c for c in files.columns if c not in ("file_id", "path")])
    lines = lookup_join(lines_with_states(tables), paths, ["file_id"], bound=bound, salt_by=list(LINE_KEY)).drop(*LINE_KEY)
    if place_by:
        lines = lookup_join(lines, values.select(SHARED_MARK, *place_by), [SHARED_MARK], bound=bound)
        lines = lines.hint("rebalance", *place_by).drop(*place_by)
    wide = lookup_join(lines, values, [SHARED_MARK], bound=bound)
    cells = wide.select("*", F.inline("fields"))
    cells = cells.select(
        "*",
        cell_text(cell_at("cells", "value_pos")).alias("value"),
        cell_text(cell_at("state_cells", "state_pos")).alias("entry_state"),
    )
    labelled = lookup_join(cells, entry_labels(tables), ["export", "entry_state"], "left", bound=bound)
    return labelled.select(F.col("path").alias("file"), *[c for c in CELL_COLUMNS if c != "file"]).select(*CELL_COLUMNS)


def export_cell_counts(cells: DataFrame) -> DataFrame:
    """Cells per export (partial aggregation, one row per export)."""
    return cells.groupBy("export").agg(F.count("*").alias("cells"))


def keep_exports(cells: DataFrame, min_cells: int = MIN_CELLS) -> DataFrame:
    """Names of the exports that yield at least min_cells cells."""
    return export_cell_counts(cells).where(F.col("cells") >= min_cells).select("export")


def kept_export_names(tables: ExportTables, min_cells: int = MIN_CELLS) -> DataFrame:
    """Names of the exports that yield at least min_cells cells, mostly without the entry-state join.

    Every live line yields at least one cell per flagged field of its file
    (the state and label joins only add rows), so the number of live lines
    times flagged fields is a lower bound of an export's cells. Exports whose
    bound reaches min_cells are kept and exports with bound 0 are dropped
    without any join; only exports with a bound in between are counted
    exactly, on their own lines. The per-export bounds are one small row per
    export with cells.
    """
    spark = tables.spark
    bound = tables.metadata_bound()
    lines = read_records(tables.form_lines, form_file_plan(tables), bound).where(F.col("status") >= 0)
    lower = lines.groupBy("export").agg(F.sum(F.size("fields")).alias("lower")).where(F.col("lower") > 0)
    rows = lower.collect()
    kept = [r["export"] for r in rows if r["lower"] >= min_cells]
    unsure = [r["export"] for r in rows if r["lower"] < min_cells]
    if unsure:
        names = spark.createDataFrame([(e,) for e in unsure], "export string")
        exact = export_cell_counts(unfiltered_cells(tables.only_exports(names), check=False))
        kept += [r["export"] for r in exact.where(F.col("cells") >= min_cells).collect()]
    return spark.createDataFrame([(e,) for e in kept], "export string")


def cell_table(tables: ExportTables, check: bool = True) -> DataFrame:
    """One row per flagged field of every live form line, with value, mandatory flag, entry state and label."""
    cells = unfiltered_cells(tables, check)
    kept = kept_export_names(tables)
    return lookup_join(cells, kept, ["export"], "inner", bound=tables.metadata_bound()).select(*CELL_COLUMNS)


def skip_empty_exports(tables: ExportTables, min_cells: int = MIN_CELLS) -> DataFrame:
    """Per export: how many cells it yields, whether the ingest keeps it, and its person files."""
    cells = unfiltered_cells(tables)
    counts = export_cell_counts(cells)
    manifest = tables.manifest()
    persons = (
        manifest.where((F.col("kind") == "person") & ~F.col("path").contains("LabBio"))
        .groupBy("export")
        .agg(F.count("*").alias("person_files"))
    )
    names = tables.export_files.select("export").distinct()
    out = names.join(counts, "export", "left").join(persons, "export", "left")
    return out.select(
        "export",
        F.coalesce("cells", F.lit(0)).alias("cells"),
        (F.coalesce("cells", F.lit(0)) >= min_cells).alias("kept"),
        F.coalesce("person_files", F.lit(0)).alias("person_files"),
    )


def person_variables(tables: ExportTables, kept: DataFrame | None = None) -> DataFrame:
    """Person-variable files outside LabBio, unpivoted into (export, file, patient_id, field, value).

    `kept` holds the names of the exports the cell table keeps; by default it
    is computed from the cell table.
    """
    manifest = tables.manifest()
    if kept is None:
        kept = keep_exports(unfiltered_cells(tables, check=False))
    files = manifest.where((F.col("kind") == "person") & ~F.col("path").contains("LabBio"))
    bound = tables.metadata_bound()
    p_pos = F.coalesce(
        F.array_position(F.transform("header", lambda h: h.startswith(config.PATIENT_PREFIX)), True), F.lit(0)
    )
    files = lookup_join(files, kept, ["export"], "inner", bound=bound)
    files = files.select("file_id", "export", "path", "header", p_pos.alias("p_pos"))
    shared = ["export", "header", "p_pos"]
    lines = shared_lookup_join(tables.form_lines, files, ["file_id"], shared, bound, salt_by=list(LINE_KEY))
    # The patient is read once per line, before there is a row per variable.
    lines = lines.withColumn("patient_id", id_text(cell_at("cells", "p_pos")))
    exploded = lines.select("export", "path", "cells", "p_pos", "patient_id", F.posexplode("header").alias("idx", "field"))
    kept_cols = exploded.where(
        ((F.col("idx") + 1) != F.col("p_pos")) & ~F.coalesce(F.col("field") == config.ENTRY_DATE_COLUMN, F.lit(False))
    )
    return kept_cols.select(
        "export",
        F.col("path").alias("file"),
        "patient_id",
        "field",
        cell_text(cell_at("cells", (F.col("idx") + 1).cast("int"))).alias("value"),
    )


def latest_snapshot(cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cells of each centre's most recent export that has any: greatest export date, then greatest export name.

    Exports without a centre or a date are never chosen, and an export that
    yields no cells does not hide its centre's previous one.
    """
    present = catalog.join(cells.select("export").distinct(), "export", "left_semi")
    dated = present.where(F.col("center").isNotNull() & F.col("export_date").isNotNull())
    latest = dated.groupBy("center").agg(F.max(F.struct("export_date", "export")).alias("m"))
    # One name per centre; as constants they prune the stored table's export partitions.
    chosen = [row["export"] for row in latest.select(F.col("m.export").alias("export")).collect()]
    return cells.where(F.col("export").isin(chosen)).select(*CELL_COLUMNS)
