"""The delivered exports as tables.

An export is a directory tree of `;`-separated CSV files. Five tables hold
the trees as delivered:

* ``exports``: one row per delivery (export_id, export, root, delivered_at);
* ``export_files``: one row per file (file_id, export, path, header, modified);
* ``form_lines``: every data line of a form, sample or person file (file_id, line_no, cells);
* ``state_lines``: every line of an ``(E)`` entry-state sidecar;
* ``meta_lines``: every line of an ``(M)``, ``(C)`` or EntryStates file.

Cells are raw texts aligned by position with the file's header.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import materialize
from cohortlens.sources.manifest import export_catalog, export_manifest

TABLE_NAMES = ("exports", "export_files", "form_lines", "state_lines", "meta_lines")


@dataclass
class ExportTables:
    """The five export tables as DataFrames."""

    exports: DataFrame
    export_files: DataFrame
    form_lines: DataFrame
    state_lines: DataFrame
    meta_lines: DataFrame
    _bound: int | None = field(default=None, repr=False)
    _mark: int | None = field(default=None, repr=False)
    _derived: dict = field(default_factory=dict, repr=False)

    def derived(self, key: str, build) -> DataFrame:
        """A small table derived from the file metadata, built and materialised once per tables."""
        if key not in self._derived:
            self._derived[key] = materialize(build())
        return self._derived[key]

    def release(self) -> None:
        """Free the materialised metadata."""
        for table in self._derived.values():
            table.unpersist()
        self._derived.clear()

    def listing_mark(self) -> int:
        """A number that changes when files or deliveries are added, removed or replaced."""
        if self._mark is None:
            files = self.export_files.select(F.xxhash64("file_id", "export", "path", "modified").alias("h"))
            listed = files.unionByName(self.exports.select(F.xxhash64("export_id", "export", "delivered_at").alias("h")))
            row = listed.agg(F.count("h").alias("n"), F.sum(F.col("h").cast("decimal(38,0)")).alias("s")).first()
            self._mark = hash((row["n"], int(row["s"] or 0)))
        return self._mark

    def export_marks(self) -> dict[str, int]:
        """Per export, a number that changes when its files are added, removed or replaced (one row per export)."""
        mark = F.sum(F.xxhash64("file_id", "path", "modified", "header").cast("decimal(38,0)")).alias("s")
        rows = self.export_files.groupBy("export").agg(mark, F.count("*").alias("n")).collect()
        return {r["export"]: (int(r["s"]) + r["n"]) % (1 << 62) for r in rows}

    def listing(self) -> DataFrame:
        """The export_files rows dealt out to many tasks and materialised; as stored, one task may have to read them all."""
        return self.derived("listing", lambda: self.export_files.repartition("file_id"))

    def manifest(self) -> DataFrame:
        """export_manifest of these tables (with headers), materialised."""
        return self.derived("manifest", lambda: export_manifest(self.listing()))

    def catalog(self) -> DataFrame:
        """export_catalog of these tables, materialised."""
        return self.derived("catalog", lambda: export_catalog(self.export_files, self.exports))

    def metadata_bound(self) -> int:
        """Upper bound of the rows of any lookup table derived from the file metadata.

        Manifests, layouts, catalogs, field tables, dictionaries, code lists and
        state labels all have at most (files x (widest header + 1) + metadata
        lines + deliveries) rows. Row counts of Parquet tables come from file
        footers, so the check reads almost nothing; it runs once per tables.
        """
        if self._bound is None:
            files = self.export_files.count()
            width = self.export_files.agg(F.max(F.size("header")).alias("w")).collect()[0]["w"] or 0
            self._bound = files * (max(int(width), 0) + 1) + self.meta_lines.count() + self.exports.count()
        return self._bound

    @property
    def spark(self) -> SparkSession:
        return self.export_files.sparkSession

    def only_exports(self, names: DataFrame) -> ExportTables:
        """The same tables with only the files of the exports named in the single-column table `names`.

        The line tables stay whole: every reader matches lines to the listed
        files, so a list of all file ids need not be sent along to filter them.
        """
        names = names.select("export").distinct()
        files = self.export_files.join(names, "export", "left_semi")
        return ExportTables(
            exports=self.exports.join(names, "export", "left_semi"),
            export_files=files,
            form_lines=self.form_lines,
            state_lines=self.state_lines,
            meta_lines=self.meta_lines,
            _bound=self._bound,
        )


def save_tables(tables: ExportTables, root: str) -> None:
    """Store the five tables as `<root>/<name>.parquet`, the folder that every job takes."""
    for name in TABLE_NAMES:
        getattr(tables, name).write.parquet(os.path.join(root, f"{name}.parquet"))


def load_tables(spark: SparkSession, root: str) -> ExportTables:
    """Read the five tables stored as `<root>/<name>.parquet`."""
    frames = {name: spark.read.parquet(os.path.join(root, f"{name}.parquet")) for name in TABLE_NAMES}
    return ExportTables(**frames)
