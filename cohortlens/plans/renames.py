"""Forms and columns that changed their names between exports, found by the values of the same documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens import config
from cohortlens.functions.text import cell_at, cell_text, classify_center, position_of, trim_ws
from cohortlens.operators.joins import lookup_join, shared_lookup_join
from cohortlens.sources.lines import LINE_KEY

MIN_DOCUMENTS = 10
MIN_EQUAL_PERCENT = 90

DOCUMENT = ("center", "document")


def document_cells(export_files: DataFrame, form_lines: DataFrame, bound: int | None = None) -> DataFrame:
    """Values of the documents that arrive in more than one column layout, known forms or not.

    One row per document, file name, layout, column and value, with the
    exports that hold it. Most documents keep their layout and drop out before
    their cells are unpivoted.
    """
    files = export_files.where(F.array_contains("header", config.DOCUMENT_COLUMN)).select(
        "file_id", "export", "header",
        F.coalesce(classify_center("export"), F.lit("")).alias("center"),
        F.regexp_replace(F.regexp_replace("path", r"(?s)^.*/", ""), r"\.csv$", "").alias("file"),
        F.array_sort(F.array_distinct("header")).alias("columns"),
        position_of("header", config.DOCUMENT_COLUMN).alias("_at"),
    )
    shared = [c for c in files.columns if c != "file_id"]
    lines = shared_lookup_join(form_lines, files, ["file_id"], shared, bound, salt_by=list(LINE_KEY))
    lines = lines.withColumn("document", cell_text(trim_ws(cell_at("cells", "_at")))).where(F.col("document").isNotNull())
    layout = F.xxhash64("file", "columns")
    moved = lines.groupBy(*DOCUMENT).agg(F.min(layout).alias("a"), F.max(layout).alias("b")).where(F.col("a") != F.col("b"))
    cells = lines.join(moved.select(*DOCUMENT), list(DOCUMENT), "left_semi").select(
        *DOCUMENT, "export", "file", "columns", "cells", F.posexplode("header").alias("_i", "column")
    )
    value = cell_text(trim_ws(cell_at("cells", F.col("_i") + 1)))
    valued = cells.withColumn("value", value).where(F.col("value").isNotNull())
    return valued.groupBy(*DOCUMENT, "file", "columns", "column", "value").agg(F.collect_set("export").alias("exports"))


def renamed_fields(cells: DataFrame, min_documents: int = MIN_DOCUMENTS, min_equal: int = MIN_EQUAL_PERCENT) -> DataFrame:
    """Pairs of columns that never share a line, but hold equal values in the same documents of different exports.

    `cells` are the document_cells. Two columns are compared where one export's
    file has only the first and another's only the second. Pairs are first
    found by equal values; only those with enough equal documents are then
    followed through all documents that have both columns.
    """
    cells = cells.checkpoint()
    a, b = (
        cells.select(*DOCUMENT, *[F.col(c).alias(f"{c}_{s}") for c in ("file", "column", "columns", "value", "exports")])
        for s in "ab"
    )
    names = ["file_a", "column_a", "file_b", "column_b"]
    equal = _compared(a.withColumn("value", F.col("value_a")).join(b.withColumn("value", F.col("value_b")), [*DOCUMENT, "value"]))
    likely = (
        equal.select(*names, *DOCUMENT).distinct().groupBy(*names).agg(F.count("*").alias("equal"))
        .where(F.col("equal") * 100 >= min_documents * min_equal)
    ).checkpoint()
    followed = _compared(lookup_join(a, likely, ["file_a", "column_a"]).join(b, [*DOCUMENT, "file_b", "column_b"]))
    counted = followed.select(*names, "equal", *DOCUMENT).distinct().groupBy(*names, "equal").agg(F.count("*").alias("documents"))
    enough = (F.col("documents") >= min_documents) & (F.col("equal") * 100 >= F.col("documents") * min_equal)
    return counted.where(enough).select(*names, "documents", "equal")


def _compared(pairs: DataFrame) -> DataFrame:
    """Pairs of cells in order whose files each lack the other's column and come from different exports."""
    ordered = F.struct("file_a", "column_a") < F.struct("file_b", "column_b")
    same_file = F.col("file_a") == F.col("file_b")
    apart = ~same_file | ~(F.array_contains("columns_a", F.col("column_b")) | F.array_contains("columns_b", F.col("column_a")))
    one_export = (F.size("exports_a") == 1) & (F.col("exports_a") == F.col("exports_b"))
    return pairs.where(ordered & apart & ~one_export)
