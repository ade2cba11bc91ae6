"""Reading delivered export trees: a folder with one directory per export, each a tree of CSV files.

The result is the five export tables, so every job runs on freshly delivered
exports as well as on stored tables. Cells are separated by ';'. A cell in
double quotes may hold separators and line breaks, so a file can only be read
from its start: each file is streamed by one task, in constant memory, and the
files are spread over all tasks. Spark's own file sources pass over names that
start with '_' or '.'; here tasks list and open the files themselves, so every
file counts, and one that cannot be read stops the job with an error naming it.
"""

from __future__ import annotations

import io
import os
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.manifest import file_kind
from cohortlens.sources.tables import ExportTables

STATE_SUFFIX = "(E).csv"
META_SUFFIXES = ("(M).csv", "(C).csv")
ENTRY_STATES_TOKEN = "EntryStates"

LISTING = pa.schema([("export", pa.string()), ("path", pa.string()), ("modified", pa.timestamp("us", "UTC"))])
LINES = pa.schema([("file_id", pa.int64()), ("line_no", pa.int64()), ("cells", pa.list_(pa.string()))])

# Rows per Arrow batch handed to Spark.
BATCH_ROWS = 4096


class UnreadableFileError(RuntimeError):
    """A delivered file cannot be opened, decoded or split into cells."""


def _file_system(root: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(root if "://" in root else os.path.abspath(root))


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while chunk := list(islice(rows, BATCH_ROWS)):
        yield pa.record_batch([pa.array(col, t) for col, t in zip(zip(*chunk), schema.types)], schema=schema)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file of every export directory: file_id, export, path inside the export, modified.

    Only the names of the export directories pass through the Spark driver;
    tasks list what is inside them.
    """
    fs, base = _file_system(root)
    names = [(i.base_name,) for i in fs.get_file_info(FileSelector(base)) if i.type == FileType.Directory]

    def inside(batches):
        fs, base = _file_system(root)

        def rows():
            for batch in batches:
                for export in batch.column(0).to_pylist():
                    folder = f"{base}/{export}"
                    for info in fs.get_file_info(FileSelector(folder, recursive=True)):
                        if info.type != FileType.Directory:
                            yield export, info.path[len(folder) + 1 :], info.mtime

        return _batches(rows(), LISTING)

    listed = spark.createDataFrame(names, "export string").mapInArrow(inside, "export string, path string, modified timestamp")
    return listed.select(F.xxhash64("export", "path").alias("file_id"), "export", "path", "modified")


def _cell(rest: str, lines: Iterator[str]) -> tuple[str, str | None]:
    """The first cell of the rest of a line, and what follows it; None at the line's end.

    A line ends with a line feed and at most one carriage return before it;
    any other carriage return is text. A quoted cell may go on over later lines.
    """
    if not rest.startswith('"'):
        cell, separator, after = rest.partition(";")
        return (cell, after) if separator else (_without_end(rest), None)
    parts, start, at = [], 1, 1
    while True:
        at = rest.find('"', at)
        if at < 0:
            parts.append(rest[start:])
            rest, start, at = next(lines, None), 0, 0
            if rest is None:
                raise ValueError("a quoted cell does not end")
        elif rest.startswith('""', at):
            parts.append(rest[start : at + 1])
            start = at = at + 2
        else:
            parts.append(rest[start:at])
            break
    after = rest[at + 1 :]
    if after.startswith(";"):
        return "".join(parts), after[1:]
    if _without_end(after):
        raise ValueError("text follows a quoted cell")
    return "".join(parts), None


def _without_end(line: str) -> str:
    return line[:-1].removesuffix("\r") if line.endswith("\n") else line


def csv_records(stream) -> Iterator[list[str]]:
    """The records of an open CSV file: no byte-order mark, no empty lines, quoted cells unquoted, other text as it is."""
    lines = iter(io.TextIOWrapper(stream, encoding="utf-8-sig", newline="\n"))
    for line in lines:
        if '"' not in line:
            if text := _without_end(line):
                yield text.split(";")
            continue
        record, rest = [], line
        while rest is not None:
            cell, rest = _cell(rest, lines)
            record.append(cell)
        yield record


def read_files(files: DataFrame, root: str, header: bool) -> DataFrame:
    """The header (line_no 1) or all later lines of the listed files: file_id, line_no, cells."""

    def read(batches):
        fs, base = _file_system(root)

        def rows():
            for batch in batches:
                for file_id, export, path in zip(*(c.to_pylist() for c in batch.columns)):
                    try:
                        with fs.open_input_stream(f"{base}/{export}/{path}", compression=None) as stream:
                            records = enumerate(csv_records(stream), start=1)
                            for line_no, cells in islice(records, 0, 1) if header else islice(records, 1, None):
                                yield file_id, line_no, cells
                    except (OSError, ValueError) as error:
                        raise UnreadableFileError(f"cannot read {export}/{path}: {error}") from error

        return _batches(rows(), LINES)

    tasks = files.sparkSession.sparkContext.defaultParallelism * 4
    spread = files.select("file_id", "export", "path").repartition(tasks, "file_id")
    return spread.mapInArrow(read, "file_id bigint, line_no bigint, cells array<string>")


def load_csv_tree(spark: SparkSession, root: str) -> ExportTables:
    """The five export tables of the export directories under root.

    A CSV file goes to the state lines, the meta lines or, if the reports read
    it, the form lines; of other files only the listing is kept. The tables
    are read from the files each time they are used; `save_tables` keeps them.
    """
    files = list_files(spark, root)
    path = F.col("path")
    is_csv = path.endswith(".csv")
    is_state = path.endswith(STATE_SUFFIX)
    is_meta = is_csv & ~is_state & (
        path.endswith(META_SUFFIXES[0]) | path.endswith(META_SUFFIXES[1]) | path.contains(ENTRY_STATES_TOKEN)
    )
    is_form = is_csv & ~is_state & ~is_meta & file_kind("path")[0].isNotNull()

    headers = read_files(files.where(is_csv), root, header=True).select("file_id", F.col("cells").alias("header"))
    exports = files.groupBy("export").agg(F.max("modified").alias("delivered_at"))
    return ExportTables(
        exports=exports.select(F.xxhash64("export").alias("export_id"), "export", F.lit(root).alias("root"), "delivered_at"),
        export_files=files.join(headers, "file_id", "left").select("file_id", "export", "path", "header", "modified"),
        form_lines=read_files(files.where(is_form), root, header=False),
        state_lines=read_files(files.where(is_state), root, header=False),
        meta_lines=read_files(files.where(is_meta), root, header=False),
    )
