"""Stored tables: the cell table and the person variables as partitioned Parquet.

Writing the cell table once and reading it back cuts the lineage between the
ingest and the reports, so a lost executor recomputes from the stored files
instead of from the raw exports.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.plans.ingest import CELL_COLUMNS, CELL_SCHEMA, MIN_CELLS, export_cell_counts

CELL_PARTITIONS = ("export", "form")
# Files a task writes side by side; it sorts the rows of any further partitions.
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
MOST_OPEN_FILES = 100
INGEST_SCHEMA = "ingest string, export string, mark bigint, cells bigint"


def write_cell_table(cells: DataFrame, path: str, placed: bool = False) -> None:
    """Write the cell table partitioned by export and form, replacing whatever the folder held.

    The rebalance hint lets adaptive execution split a hot (export, form) and
    merge small ones, so each partition gets few, evenly sized files. Cells
    that are `placed` by export and form already are not shuffled again.
    """
    _write_partitioned(cells if placed else cells.hint("rebalance", *CELL_PARTITIONS), path, CELL_PARTITIONS)


def write_current_cells(cells: DataFrame, path: str) -> None:
    """Write the merged cells partitioned by form, as the reports select them.

    There are few forms, so each task writes its cells as they come from the
    merge, without another shuffle.
    """
    _write_partitioned(cells, path, ["form"])


def _write_partitioned(rows: DataFrame, path: str, partitions: Sequence[str]) -> None:
    """Write rows that lie together by partition; few files are open at once, so no task has to sort its rows first."""
    conf = rows.sparkSession.conf
    before = conf.get(OPEN_FILES_CONF)
    conf.set(OPEN_FILES_CONF, str(MOST_OPEN_FILES))
    try:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partitions).parquet(path)
    finally:
        conf.set(OPEN_FILES_CONF, before)


@dataclass(frozen=True)
class StoredExports:
    """Which ingests of a store hold the present exports: (ingest, export) pairs, and the pairs beside them to leave out."""

    base: str
    current: tuple[tuple[str, str], ...]
    outdated: tuple[tuple[str, str], ...]

    def folder(self, table: str, ingest: str) -> str:
        return os.path.join(self.base, table, f"ingest={ingest}")

    def read(self, spark: SparkSession, table: str, schema: T.StructType, columns: Sequence[str]) -> DataFrame:
        """The present exports' rows of a stored table."""
        folders = [self.folder(table, i) for i in sorted({i for i, _ in self.current})]
        if not folders:
            return spark.createDataFrame([], schema).select(*columns)
        rows = spark.read.schema(schema).option("basePath", os.path.join(self.base, table)).parquet(*folders)
        if self.outdated:
            pair = F.concat_ws("/", F.col("ingest").cast("string"), "export")
            rows = rows.where(~pair.isin(["/".join(p) for p in self.outdated]))
        return rows.select(*columns)

    def name(self) -> str:
        """A name for tables derived from exactly these exports."""
        return hashlib.sha1(repr(self.current).encode("utf-8")).hexdigest()[:20]


def record_ingest(spark: SparkSession, base: str, name: str, marks: dict[str, int], cells: dict[str, int]) -> None:
    """Note that an ingest has stored the exports with these marks, and how many cells each yields."""
    rows = [(name, export, mark, cells.get(export, 0)) for export, mark in marks.items()]
    spark.createDataFrame(rows, INGEST_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(base, "ingests"))


def find_exports(spark: SparkSession, base: str, marks: dict[str, int], min_cells: int) -> tuple[StoredExports, set[str]]:
    """What the store holds of the exports with these marks, and the names of those it lacks.

    The log has one row per export and ingest. Exports with fewer than
    min_cells cells are known, but not read.
    """
    log = os.path.join(base, "ingests")
    rows = spark.read.schema(INGEST_SCHEMA).parquet(log).collect() if table_exists(spark, log) else []
    held = {r["export"]: r for r in sorted(rows, key=lambda r: r["ingest"]) if marks.get(r["export"]) == r["mark"]}
    current = {(r["ingest"], r["export"]) for r in held.values() if r["cells"] >= min_cells}
    used = {name for name, _ in current}
    beside = {(r["ingest"], r["export"]) for r in rows if r["ingest"] in used and r["cells"]} - current
    return StoredExports(base, tuple(sorted(current)), tuple(sorted(beside))), marks.keys() - held.keys()


def write_delivery(cells: DataFrame, announced: DataFrame, store: str, number: int, placed: bool = False) -> None:
    """Store the cells of the announced exports as one numbered delivery, which takes the place of their earlier ones.

    The cells are written first, under a name of their own for each attempt,
    and the list of exports last: until then the earlier deliveries stay valid.
    Writing a number again replaces its list, and with it whatever the attempt
    before had written. The list also tells how many cells each export has,
    counted in what was written. `placed` is that of write_cell_table.
    """
    attempt = uuid.uuid4().hex
    folder = os.path.join(store, "cells", f"attempt={attempt}")
    write_cell_table(cells, folder, placed)
    counts = export_cell_counts(read_cell_table(cells.sparkSession, folder))
    listed = announced.select("export").distinct().join(counts, "export", "left").fillna(0, ["cells"])
    listed.coalesce(1).withColumn("attempt", F.lit(attempt)).withColumn(
        "delivery", F.lit(number)
    ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery").parquet(os.path.join(store, "deliveries"))


def read_deliveries(spark: SparkSession, store: str) -> DataFrame:
    """The cells of every export's last delivery, if that has MIN_CELLS at least; empty before the first one."""
    if not table_exists(spark, os.path.join(store, "deliveries")):
        return spark.createDataFrame([], CELL_SCHEMA).select(*CELL_COLUMNS)
    done = spark.read.schema("export string, attempt string, cells bigint, delivery bigint").parquet(os.path.join(store, "deliveries"))
    last = done.groupBy("export").agg(F.max_by(F.struct("attempt", "cells"), "delivery").alias("last"))
    # Beside a list without numbers, no cells of exports with too few are stored.
    last = last.where(F.coalesce("last.cells", F.lit(MIN_CELLS)) >= MIN_CELLS).select("export", "last.attempt")
    schema = T.StructType([*CELL_SCHEMA.fields, T.StructField("attempt", T.StringType())])
    cells = spark.read.schema(schema).parquet(os.path.join(store, "cells"))
    return cells.join(last, ["export", "attempt"], "left_semi").select(*CELL_COLUMNS)


def read_cell_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored cell table, columns in their documented order."""
    return spark.read.schema(CELL_SCHEMA).parquet(path).select(*CELL_COLUMNS)


def write_person_variables(persons: DataFrame, path: str) -> None:
    """Write the person variables beside the cell table, partitioned by export."""
    _write_partitioned(persons.hint("rebalance", "export"), path, ["export"])


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to the folder has ended with success."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return bool(marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a write has put files into the folder (any Hadoop file system)."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(folder)) and any(not f.getPath().getName().startswith(("_", ".")) for f in fs.listStatus(folder))
