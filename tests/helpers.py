"""Builders of small export tables for tests, and result comparison."""

from __future__ import annotations

import collections
import datetime as dt
import math

from pyspark.sql import types as T

from cohortlens.plans.ingest import CELL_SCHEMA
from cohortlens.sources.tables import ExportTables

EXPORTS_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("export", T.StringType()),
        T.StructField("root", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)
FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("export", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("modified", T.TimestampType()),
    ]
)
LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

WHEN = dt.datetime(2020, 7, 2, 12, 0, 0)


class ExportBuilder:
    """Collects files and lines of made-up exports, then builds the five tables."""

    def __init__(self):
        self.exports: list[tuple] = []
        self.files: list[tuple] = []
        self.lines: dict[str, list[tuple]] = {"form": [], "state": [], "meta": []}
        self._next = 1

    def export(self, name: str, delivered: dt.datetime = WHEN) -> ExportBuilder:
        self.exports.append((len(self.exports) + 1, name, "/inbox", delivered))
        return self

    def file(self, export: str, path: str, header: list[str] | None, rows=(), table: str = "form") -> int:
        fid = self._next
        self._next += 1
        self.files.append((fid, export, path, header, WHEN))
        for i, row in enumerate(rows):
            self.lines[table].append((fid, i + 2, list(row)))
        return fid

    def form(self, export: str, path: str, header, rows, states=None, state_header=None, dictionary=()):
        """A form file with its (E) and (M) sidecars (either may be left out with None)."""
        self.file(export, path, header, rows)
        stem = path[: -len(".csv")]
        if states is not None:
            self.file(export, f"{stem}(E).csv", state_header or header, states, table="state")
        if dictionary is not None:
            self.file(export, f"{stem}(M).csv", ["Feld", "Pflichtfeld"], dictionary, table="meta")

    def tables(self, spark) -> ExportTables:
        return ExportTables(
            exports=spark.createDataFrame(self.exports, EXPORTS_SCHEMA),
            export_files=spark.createDataFrame(self.files, FILES_SCHEMA),
            form_lines=spark.createDataFrame(self.lines["form"], LINES_SCHEMA),
            state_lines=spark.createDataFrame(self.lines["state"], LINES_SCHEMA),
            meta_lines=spark.createDataFrame(self.lines["meta"], LINES_SCHEMA),
        )


def cells_frame(spark, rows: list[dict]):
    """A cell table from partial rows; missing columns are null."""
    names = [f.name for f in CELL_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], CELL_SCHEMA)


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> collections.Counter:
    """Rows as a multiset of normalised tuples."""
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)
