"""File metadata of the exports: the export catalog and the manifest of files the reports read.

These tables grow with the number of exports and files, not with the number
of lines, so they are the side that is broadcast (after a size check) when
lines are matched to their files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens import config
from cohortlens.functions.dates import export_date_from_name
from cohortlens.functions.text import classify_center, classify_organ
from cohortlens.operators.joins import lookup_join, shuffled_join

MANIFEST_COLUMNS = ("file_id", "export", "path", "kind", "form", "organ", "e_file_id", "m_file_id", "c_file_id")

SIDECAR_ROLES = ("E", "M", "C")


def export_catalog(export_files: DataFrame, exports: DataFrame) -> DataFrame:
    """One row per export name: centre and export date read from the name, and the last delivery time."""
    names = export_files.select("export").union(exports.select("export")).distinct()
    delivered = exports.groupBy("export").agg(F.max("delivered_at").alias("delivered_at"))
    return names.join(delivered, "export", "left").select(
        "export",
        classify_center("export").alias("center"),
        export_date_from_name("export").alias("export_date"),
        "delivered_at",
    )


def file_kind(path, forms: Sequence[tuple[str, ...]] = config.FORMS):
    """(kind, form) of a file path: blood, other or person files, or one of the forms."""
    path = F.col(path) if isinstance(path, str) else path
    kind = None
    for token, label in config.SAMPLE_AND_PERSON_FILES:
        cond = path.contains(token)
        kind = F.when(cond, F.lit(label)) if kind is None else kind.when(cond, F.lit(label))
    form = None
    for names in forms:
        cond = None
        for name in names:
            c = path.contains(f"{name}.csv")
            cond = c if cond is None else cond | c
        form = F.when(cond, F.lit(names[0])) if form is None else form.when(cond, F.lit(names[0]))
        kind = kind.when(cond, F.lit("form"))
    return kind, F.when(kind == "form", form)


def sidecar_path(path, role: str):
    """The path with its final '.csv' replaced by '(role).csv'."""
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_replace(path, r"^(.*)\.csv", f"$1({role}).csv")


def export_manifest(export_files: DataFrame, forms: Sequence[tuple[str, ...]] = config.FORMS) -> DataFrame:
    """Data files the reports read, with kind, form, organ, header and their sidecar files.

    The sidecars are found with one join of the manifest against the file
    listing on (export, path) for all three roles at once.
    """
    kind, form = file_kind("path", forms)
    files = export_files.select(
        "file_id", "export", "path", "header", kind.alias("kind"), form.alias("form")
    ).where(F.col("kind").isNotNull())
    files = files.withColumn("organ", classify_organ("path"))
    wanted = files.select(
        F.col("file_id").alias("data_file_id"),
        "export",
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("role"), sidecar_path("path", r).alias("path")) for r in SIDECAR_ROLES])
        ).alias("w"),
    ).select("data_file_id", "export", "w.role", "w.path")
    listing = export_files.groupBy("export", "path").agg(F.min("file_id").alias("sidecar_id"))
    found = (
        shuffled_join(wanted, listing, ["export", "path"])
        .groupBy("data_file_id")
        .agg(*[F.min(F.when(F.col("role") == r, F.col("sidecar_id"))).alias(f"{r.lower()}_file_id") for r in SIDECAR_ROLES])
        .withColumnRenamed("data_file_id", "file_id")
    )
    return shuffled_join(files, found, "file_id", "left").select(*MANIFEST_COLUMNS, "header")


def header_variants(manifest: DataFrame, catalog: DataFrame, bound: int | None = None) -> DataFrame:
    """Distinct column layouts per form: how many files and exports use each, first and last export date."""
    forms = manifest.where((F.col("kind") == "form") & F.col("header").isNotNull())
    dated = lookup_join(forms, catalog.select("export", "export_date"), ["export"], "left", bound=bound)
    return dated.groupBy("form", "header").agg(
        F.count("*").alias("files"),
        F.countDistinct("export").alias("exports"),
        F.min("export_date").alias("first_export_date"),
        F.max("export_date").alias("last_export_date"),
    )
