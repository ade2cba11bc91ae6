"""Helpers shared by the corpus operators: reading tables, stored intermediates, word splitting, Arrow batches."""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortlens.session import checkpoint_dir

#: White space that separates words: the ASCII space and the controls from tab to carriage return.
SPACE = r"\x20\x09-\x0D"
WORD = re.compile(f"[^{SPACE}]+")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table `name` under root."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df once to the cluster's shared checkpoint folder and read it back.

    Later plans read the files instead of deriving the rows again, so a lost
    executor costs one task and not the whole lineage; the file sizes also tell
    Spark whether the table is small enough to broadcast.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(
    df: DataFrame, work: Callable[[pa.RecordBatch], dict[str, object] | None], schema: str | StructType
) -> DataFrame:
    """Apply work to each Arrow batch of df; it returns columns named as in schema, or None for no rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = work(batch)
                if columns is not None:
                    yield pa.RecordBatch.from_pydict(columns)
                    del columns
        # Workers are reused: give the memory of this task's batches back.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def text_slices(batches: Iterator[pa.RecordBatch], column: int = 0, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of each part take at most `most` bytes; a longer text stands alone.

    What a task derives from texts then takes memory for one part, not for all
    rows that happen to arrive together.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


class WordHashes(dict):
    """Stable 32-bit hashes of words, remembered for up to `most` words."""

    def __init__(self, most: int = 150_000) -> None:
        super().__init__()
        self.most = most

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most:
            self.clear()
        code = self[word] = zlib.crc32(word.encode("utf-8", "surrogatepass"))
        return code

    def of(self, words: Iterable[str]) -> Iterator[int]:
        return map(self.__getitem__, words)
