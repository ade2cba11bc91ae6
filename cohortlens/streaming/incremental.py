"""Incremental ingest: exports are ingested as their deliveries are announced.

Each delivery drops an announcement row (export_id, export, root,
delivered_at) as a Parquet file into an inbox folder. A Structured Streaming
query reads the inbox; every micro-batch ingests the announced exports with
the cell-table rules and stores their cells as one numbered delivery:

* of each export only the last delivery counts, whole: a form or a cell that
  the new delivery lacks is gone;
* a micro-batch that is replayed after a failure writes the same delivery
  again, so nothing is lost or repeated;
* the streaming checkpoint records which announcements are done and numbers the
  deliveries, so a store belongs to one checkpoint.

The announced exports' file ids, a number bounded by the size of a delivery,
are pushed into the scans of the line tables, which then skip the row groups of
other exports.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortlens.plans import ingest
from cohortlens.plans.store import CELL_PARTITIONS, read_deliveries, write_delivery
from cohortlens.sources.tables import ExportTables, load_tables

ANNOUNCEMENT_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("export", T.StringType()),
        T.StructField("root", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)


#: File ids that are pushed into a scan as constants; more are joined.
MOST_PUSHED_FILES = 20_000


def announced_tables(tables: ExportTables, announced: DataFrame) -> ExportTables:
    """The export tables restricted to the announced exports, with their file ids as scan filters."""
    subset = tables.only_exports(announced.select("export"))
    ids = [row["file_id"] for row in subset.export_files.select("file_id").limit(MOST_PUSHED_FILES + 1).collect()]
    if len(ids) > MOST_PUSHED_FILES:
        return subset
    own = F.col("file_id").isin(ids)
    return replace(
        subset,
        form_lines=tables.form_lines.where(own),
        state_lines=tables.state_lines.where(own),
        meta_lines=tables.meta_lines.where(own),
    )


def ingest_announced(tables: ExportTables, announced: DataFrame, store: str, number: int) -> None:
    """Ingest the exports named in `announced` as delivery `number` of the store.

    An export that yields at most one cell has none afterwards.
    """
    subset = announced_tables(tables, announced)
    write_delivery(ingest.unfiltered_cells(subset, place_by=CELL_PARTITIONS), announced, store, number, placed=True)
    subset.release()


def start_export_stream(
    spark: SparkSession,
    root: str,
    inbox: str,
    store: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming ingest of the announcements in `inbox` into the cell table at `store`.

    `root` holds the export tables. With `available_now`, the query processes
    what the inbox holds and stops; otherwise it keeps watching the inbox.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The tables are listed again for every micro-batch: a delivery's files and lines
        # arrive in them together with its announcement.
        tables = load_tables(spark, root)
        ingest_announced(tables, batch, store, batch_id)
        tables.release()

    stream = (
        spark.readStream.schema(ANNOUNCEMENT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(inbox)
    )
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_export_stream(
    spark: SparkSession, root: str, inbox: str, store: str, checkpoint: str, files_per_batch: int = 1
) -> None:
    """Process every announcement the inbox holds now, then stop."""
    query = start_export_stream(spark, root, inbox, store, checkpoint, files_per_batch, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stored_cell_table(spark: SparkSession, store: str) -> DataFrame:
    """The incrementally built cell table; empty when no export has been ingested yet."""
    return read_deliveries(spark, store)
