"""Readers that align the cells of each line with its file's header by name.

A line is matched to its file's layout (the positions of the named columns in
that file's header) with a size-checked broadcast join, so every header
variant is read in the same scan, whatever its column order, and no header is
ever collected to the Spark driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens import config
from cohortlens.functions.text import (
    cell_at,
    cell_text,
    clean_name,
    id_text,
    int_text,
    patient_position,
    position_of,
    position_where,
)
from cohortlens.operators.joins import lookup_join, shared_lookup_join, shuffled_join

LINE_KEY = ("file_id", "line_no")

FORM_RECORD_COLUMNS = (
    "file_id",
    "line_no",
    "export",
    "path",
    "form",
    "organ",
    "patient_id",
    "document_id",
    "container",
    "entry_date",
    "status",
)


def record_layout(files: DataFrame, header: str = "header") -> DataFrame:
    """Positions of the record columns (patient, Dokument, Container, Status, Erfassungsdatum) per file."""
    return files.select(
        "*",
        patient_position(header).alias("_p_pos"),
        position_of(header, config.DOCUMENT_COLUMN).alias("_d_pos"),
        position_of(header, config.CONTAINER_COLUMN).alias("_c_pos"),
        position_of(header, config.STATUS_COLUMN).alias("_s_pos"),
        position_of(header, config.ENTRY_DATE_COLUMN).alias("_e_pos"),
    )


def read_records(lines: DataFrame, layout: DataFrame, bound: int | None = None) -> DataFrame:
    """Lines matched to their file layout, with patient, document, container, entry date and status read by position."""
    # Only ids and the path belong to one file; headers, positions and fields are those of many.
    shared = [c for c in layout.columns if c != "path" and not c.endswith("file_id")]
    joined = shared_lookup_join(lines, layout, ["file_id"], shared, bound, salt_by=list(LINE_KEY))
    cells = F.col("cells")
    return joined.select(
        "*",
        id_text(cell_at(cells, "_p_pos")).alias("patient_id"),
        id_text(cell_at(cells, "_d_pos")).alias("document_id"),
        id_text(cell_at(cells, "_c_pos")).alias("container"),
        cell_text(cell_at(cells, "_e_pos")).alias("entry_date"),
        int_text(cell_at(cells, "_s_pos")).alias("status"),
    ).drop("_d_pos", "_c_pos", "_s_pos", "_e_pos")


def form_records(
    manifest: DataFrame, form_lines: DataFrame, keep: Sequence[str] = (), bound: int | None = None
) -> DataFrame:
    """Every line of every form data file, with its record columns found by header name.

    No line is dropped. `keep` names extra columns to carry along (the raw
    `cells`, the `header`, the sidecar ids or the patient position `_p_pos`).
    """
    files = manifest.where(F.col("kind") == "form").select(
        "file_id", "export", "path", "form", "organ", "header", "e_file_id", "m_file_id"
    )
    recs = read_records(form_lines, record_layout(files), bound)
    return recs.select(*FORM_RECORD_COLUMNS, *keep)


def named_cells(
    lines: DataFrame,
    files: DataFrame,
    names: Mapping[str, str],
    keep_blank: bool = False,
    cleaned: bool = False,
    bound: int | None = None,
    short: bool = False,
) -> DataFrame:
    """Lines of the given files with one column per wanted header name.

    `files` holds file_id, header and any columns to carry along; `names` maps
    output column to header name. 'NA' is read as null, and '' too unless
    `keep_blank`. With `cleaned`, header names are compared in snake_case.
    `short` files have a few lines each, as dictionaries do: their lines are
    shuffled to them, which costs less than sending every task all files.
    """
    def locate(name):
        if cleaned:
            return position_where("header", lambda h: clean_name(h) == F.lit(name))
        return position_of("header", name)

    layout = files.select("*", *[locate(h).alias(f"_pos_{out}") for out, h in names.items()])
    if short:
        joined = shuffled_join(lines, layout, "file_id")
    else:
        joined = lookup_join(lines, layout, ["file_id"], "inner", salt_by=list(LINE_KEY), bound=bound)
    null_texts = ("NA",) if keep_blank else config.NULL_TEXTS
    carried = [c for c in files.columns if c != "header"]
    return joined.select(
        *carried,
        "line_no",
        *[cell_text(cell_at("cells", f"_pos_{out}"), null_texts).alias(out) for out in names],
    )


def dictionary_lines(manifest: DataFrame, export_files: DataFrame, meta_lines: DataFrame) -> DataFrame:
    """Lines of the (M) field dictionaries of the form files: (file_id of the form file, feld, pflichtfeld).

    'NA' is null and a blank flag stays ''.
    """
    forms = manifest.where((F.col("kind") == "form") & F.col("m_file_id").isNotNull())
    m_files = forms.select(F.col("file_id").alias("data_file_id"), "export", "form", F.col("m_file_id").alias("file_id"))
    m_files = shuffled_join(m_files, export_files.select("file_id", "header"), "file_id")
    out = named_cells(meta_lines, m_files, {"feld": "Feld", "pflichtfeld": "Pflichtfeld"}, keep_blank=True, short=True)
    return out.select("data_file_id", "export", "form", F.col("file_id").alias("m_file_id"), "line_no", "feld", "pflichtfeld")


def code_lines(manifest: DataFrame, export_files: DataFrame, meta_lines: DataFrame) -> DataFrame:
    """Lines of the (C) code lists of the sample files: (kind, feld, code, bedeutung)."""
    samples = manifest.where(F.col("kind").isin("blood", "other") & F.col("c_file_id").isNotNull())
    c_ids = samples.select("kind", F.col("c_file_id").alias("file_id")).distinct()
    c_files = shuffled_join(c_ids, export_files.select("file_id", "header"), "file_id")
    return named_cells(meta_lines, c_files, {"feld": "Feld", "code": "Code", "bedeutung": "Bedeutung"}, short=True)


def entry_state_files(export_files: DataFrame) -> DataFrame:
    """Each export's first EntryStates file: least path in code-point order, then least file_id."""
    candidates = export_files.where(F.col("path").contains("EntryStates"))
    first = candidates.groupBy("export").agg(F.min(F.struct("path", "file_id")).alias("f"))
    first = first.select("export", F.col("f.file_id").alias("file_id"))
    return shuffled_join(first, export_files.select("file_id", "header"), "file_id")


def entry_state_scan(export_files: DataFrame, meta_lines: DataFrame) -> DataFrame:
    """Labels of the entry-state codes per export, from rows whose description contains 'Zustand'."""
    files = entry_state_files(export_files)
    rows = named_cells(meta_lines, files, {"code": "Code", "label": "Label", "description": "Beschreibung"}, short=True)
    return rows.where(F.col("description").contains("Zustand")).select("export", "code", "label", "description")
